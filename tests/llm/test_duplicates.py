"""Near duplicates of texts and vectors against brute force."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomflow.llm import fingerprints, ngram_join, vector_groups
from roomflow.llm.fingerprints import fingerprint, likeness
from roomflow.llm.vector_groups import similar_vectors


def groups(ids, linked):
    """The lowest id reachable from each id."""
    low = {i: i for i in ids}
    while True:
        new = {i: min([low[i], *(low[j] for j in ids if linked(i, j))]) for i in ids}
        if new == low:
            return low
        low = new


@pytest.mark.parametrize("grams", [300, 3_000_000])
def test_text_groups_equal_brute_force(spark, monkeypatch, grams):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", grams)
    rng = random.Random(6)
    texts = {}
    for g in range(6):
        base = [f"w{rng.randrange(3000)}" for _ in range(60)]
        for k in range(8):
            words = list(base)
            for _ in range(k % 4):
                words[rng.randrange(60)] = f"e{rng.random()}"
            texts[g * 8 + k] = " ".join(words)
    texts |= {100: None, 101: "", 102: "Two Words", 103: "two words", 104: "two", 105: texts[3].upper()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    expected = groups(list(texts), lambda i, j: 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0)
    rows = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc int, body string, id int")
    found = ngram_join.similar_texts(rows, "doc", "body").collect()
    assert {r.doc: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in texts}


def test_texts_with_repeated_or_no_ids_are_linked_by_themselves(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = spark.createDataFrame([(None, a), (7, a), (5, a + " more"), (None, b), (5, b), (5, c), (None, c + " x"), (None, "alone"), (None, None), (9, "no id"), (None, "No id")], "doc long, body string")
    found = sorted(((r.doc or 0, r.n_shingles, r.component_id) for r in ngram_join.similar_texts(rows, "doc", "body").collect()), key=str)
    assert found == sorted([(0, 26, 5), (7, 26, 5), (5, 27, 5), (0, 26, 5), (5, 26, 5), (5, 26, 5), (0, 27, 5), (0, 1, None), (0, 0, None), (9, 1, 9), (0, 1, 9)], key=str)
    none = spark.createDataFrame([(None, a), (None, a), (3, b)], "doc long, body string")
    assert {(r.doc, r.component_id) for r in ngram_join.similar_texts(none, "doc", "body").collect()} == {(None, None), (3, 3)}


def test_queries_of_a_dense_list_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "TASK_VECTORS", 500)
    placed = spark.range(3000).selectExpr("array(1f) vector", "id", "1L copies", "int(id % 30 = 0) home", "array(0, 1) visits")
    groups = vector_groups.dealt(placed).groupBy("list", "part", "block", "held").count().collect()
    assert max(r["count"] for r in groups) < 700
    size = {(r.list, r.part, r.block, r.held): r["count"] for r in groups}
    assert sum(n * size.get((*key, False), 0) for (*key, held), n in size.items() if held) == 3000 * 3000
    assert vector_groups.list_count(10**8) > 5 * vector_groups.list_count(10**6)


@pytest.mark.parametrize("most", [40, 4000])
def test_vector_groups_find_the_links_of_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(vector_groups, "TASK_VECTORS", most)
    rng = np.random.default_rng(7)
    vectors = [v for base in rng.normal(size=(120, 32)) for v in (base, base + rng.normal(size=32) * 0.15, base + rng.normal(size=32) * 0.3)]
    vectors = [[float(np.float32(x)) for x in v] for v in vectors]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 5, vectors[0], vectors[0]]
    rows = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors + odd)], "key long, v array<float>, label long")
    found = {r.key: r for r in similar_vectors(rows, "key", "v").collect()}
    x = np.array(vectors + [vectors[0]] * 2)
    x /= np.linalg.norm(x, axis=1)[:, None]
    true = (x @ x.T >= 0.95).sum(1) - 1
    keys = [*range(len(vectors)), len(vectors) + 6, len(vectors) + 7]
    got = np.array([found[k].n_links for k in keys])
    assert len(found) == len(vectors) + len(odd) and (got <= true).all() and got.sum() >= 0.9 * true.sum()
    assert all(found[len(vectors) + i].n_links == 0 and found[len(vectors) + i].kept for i in range(6))
    assert found[len(vectors) + 7].component_id == found[0].component_id == 0


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(400)]
    rows = spark.createDataFrame([(" ".join(words), " ".join(words[100:])), ("a b", "A  b"), (None, ""), ("", "x"), (" ".join(words[:40]), " ".join(words[300:]))], "a string, b string")
    near = [r[0] for r in rows.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert near[0] == pytest.approx(296 / 396, abs=0.15)
    assert near[1:4] == [1.0, 1.0, 0.0] and near[4] < 0.1


@pytest.mark.parametrize("ids", [
    [7], [], [3, 9], [None, 5, 5, -2], range(40),
    # Far apart, with one dense stretch.
    [k**11 for k in range(-30, 30)] + list(range(100_000, 100_040)),
])
def test_edited_texts_take_their_end_from_the_next_document(spark, tmp_path, monkeypatch, ids):
    monkeypatch.setattr(fingerprints, "SPAN_ROWS", 6)
    texts = {i: "" if k % 7 == 3 else f"é{k} " * (k % 9 + 1) for k, i in enumerate(ids)}
    rows = [(i, texts[i] or None, "other") for i in ids]
    spark.createDataFrame(rows, "doc_id long, text string, id string").write.parquet(f"{tmp_path}/documents.parquet")
    order = sorted(ids, key=lambda i: (i is not None, i or 0))
    expected = []
    for here, after in zip(order, [*order[1:], *order[:1]], strict=True):
        cut = len(texts[here]) // 4
        edited = texts[here][: len(texts[here]) - cut] + texts[after][:cut]
        expected.append((here, len(texts[here]), hashlib.sha256(edited.encode()).hexdigest()))
    found = fingerprints.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted([(r.doc_id, r.n_chars, r.edited_sha256) for r in found], key=str) == sorted(expected, key=str)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
