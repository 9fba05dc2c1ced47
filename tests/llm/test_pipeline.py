"""The corpus pipeline over a small invented corpus with extra columns."""

import os
import random

import corpus_pipeline
import pyarrow as pa

from roomflow.llm import packing, toxicity


def test_stages_keep_clean_documents_and_columns(spark, scratch_dir):
    rng = random.Random(8)
    text = lambda: " ".join(f"{rng.choice('bdfg')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(60))
    rows = [(i, text() + (" vrakzot" * 3 if i % 5 == 0 else ""), "en", "s", 0, 1.0) for i in range(100)]
    rows += [(100, rows[1][1], "en", "s", 0, 1.0), (101, None, None, None, None, None), (102, "mail me at x@y.org", "en", "s", 18, 1.0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity double").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = before = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == before.columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {i for i in range(100) if i % 5} | {101, 102}
    assert kept[102].text == "mail me at [EMAIL]" and kept[102].n_chars == 18 and kept[101].text is None
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).collect()} == set(kept)


def test_one_copy_stays_when_ids_repeat_or_are_missing(spark, scratch_dir):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(None, a), (4, a), (4, a), (3, a + " more"), (None, b), (None, b), (4, c), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_copies(spark, docs, scratch_dir).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a + " more"), (None, b), (4, c), (None, None), (None, None)], key=str)


def test_all_stay_without_labels_of_both_kinds(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a harmless text"), (2, "another one")], "doc_id long, text string")
    for i, labels in enumerate(([], [(1, 1, 1)], [(1, 1, 0), (2, 1, None)])):
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/{i}/labels.parquet")
        assert corpus_pipeline.without_toxic(spark, docs, f"{scratch_dir}/{i}").count() == 2


def test_removing_copies_moves_no_text(spark, capsys):
    a, b = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    docs = spark.createDataFrame([(1, a), (2, a), (3, b)], "doc_id long, text string")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    # Spark's own choice for tables that it takes for large.
    spark.conf.set(key, -1)
    try:
        kept = corpus_pipeline.without_copies(spark, docs, "")
        capsys.readouterr()
        kept.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert {r.doc_id for r in kept.collect()} == {1, 3}
    finally:
        spark.conf.set(key, before)


def test_stages_hold_a_megabyte_of_text_at_a_time():
    # Many columns of numbers are made for each byte of text, in every worker at once.
    texts = pa.record_batch({"id": list(range(40)), "text": ["red fish swims by " * 5000] * 40})
    counted = list(toxicity._stem_counts(None)(iter([texts])))
    coded = list(packing._coded(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))(iter([texts])))
    assert len(counted) >= 3 and len(coded) >= 3 and max(b.num_rows for b in coded) * 90_000 <= (1 << 20) + 90_000
    assert [i for b in coded for i in b.column("id").to_pylist()] == list(range(40))
