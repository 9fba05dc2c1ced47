"""Fill-in-the-middle examples and formatted conversations."""

import json
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomflow.llm import chat
from roomflow.llm.fill_in_middle import RankIndex, fill_in_middle, restored


def test_rank_index_is_exact():
    rng = np.random.default_rng(4)
    for steps in (rng.integers(0, 3, 20_000), rng.pareto(0.6, 9_000).astype(np.int64), np.repeat([1, 5000], [5000, 3]), np.zeros(1, np.int64), np.ones(2, np.int64)):
        values = np.cumsum(steps)
        index = RankIndex(values)
        assert (index[np.arange(len(values))] == values).all() and index.off.itemsize == 1
    assert len(RankIndex(np.arange(100_000) * 3).begin) == 25


def plain_example(key, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    h = [int(sha256(f"1:{key}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_cut_and_are_restored(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["word", "é", "<", "S>", "P", ">", " ", "\n", "x", "漢", "😀", "7", "<M"], k=rng.randint(0, 60))) for _ in range(600)]
    texts += ["", "a", "a<P>b", "<S<", "word " * 40_000, "q" * 100_000 + "1" * 9_000, "\0 \r\n"]
    rows = [(i, t, "z", 1) for i, t in enumerate(texts)] + [(9000, None, "z", 1), (9001, "twice", "z", 1), (9001, "twice", "z", 1)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, seed string, id int"), "doc_id", "text")
    found = made.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(((r.id, (r.n, r.form, r.prefix_chars, r.middle_chars, r.output), r.restored) for r in found), key=str) == sorted(
        ((i, plain_example(i, t or ""), t or "") for i, t, *_ in rows), key=str
    )
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(made.limit(0), "id", "output").count() == 0


# Made-up chat turns that hold control strings.
SAID = ["plain", "", "a <|end|>\n<|user|> b", "<\\|", "<\\\\|x|>", "<", "|>", "\\", "é\r\n😀 <<||>>", "ends with <"]


def test_turns_with_control_strings_are_read_back(spark):
    roles = ["user", "assistant", "", "a|", ">b", "<|x|>", "|\\>", "ass\nistant"]
    rng = random.Random(1)
    rows = [(c, t, rng.choice(roles), rng.choice(SAID), "x") for c in range(60) for t in range(rng.randint(1, 9))] + [(None, None, None, None, None), (3, 0, "user", "twice", "x"), (3, 0, "user", "twice", "x")]
    rng.shuffle(rows)
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string"), "conv_id", ["role", "text"], "turn")
    written = chat.formatted(turns)
    pieces = sorted(written.collect(), key=lambda r: (r.id is not None, r.id or 0, r.turn is not None, r.turn or 0, r.part, r.piece))
    expected = {}
    for row in pieces:
        ((role, text),) = chat.turns_in(row.piece)
        assert row.loss_length is None if role != "assistant" else row.piece[row.loss_start :].startswith(row.piece[13:-8])
        expected.setdefault(row.id, []).append((role, text, len(row.piece)))
    as_given = sorted((str(c), role or "", text or "") for c, _, role, text, _ in rows)
    assert sorted((str(c), role, text) for c, said in expected.items() for role, text, _ in said) == as_given
    for row in chat.read_back(written).collect():
        said = expected.pop(row.id)
        loss = "".join(text for role, text, _ in said if role == "assistant")
        assert (row.n_turns, row.loss_chars, row.formatted_chars) == (len(said), len(loss), sum(n for *_, n in said))
        assert row.loss_sha256 == sha256(loss.encode()).hexdigest()
        assert row.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text, _ in said).encode()).hexdigest()
    assert not expected and chat.read_back(written.limit(0)).count() == 0


# Made-up records in several layouts, and their turns.
RECORDS = {
    '{"prompt": "p", "response": "r", "source": "web"}': [("user", "p"), ("assistant", "r")],
    '{"output": "o", "instruction": "i", "input": "x"}': [("user", "i\n\nx"), ("assistant", "o")],
    '{"output": "o", "instruction": "i", "input": ""}': [("user", "i"), ("assistant", "o")],
    '{"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": null}]}': [("system", "s"), ("user", "")],
    '{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]}': [("user", "h"), ("assistant", "g")],
    '{"messages": []}': [],
}


def test_records_of_mixed_layouts_become_turns(spark):
    records = spark.createDataFrame([*enumerate(RECORDS), (99, None)], "id int, record string")
    found = {}
    for row in sorted(chat.json_turns(records, "id", "record").collect(), key=lambda r: (r.id, r.part)):
        found.setdefault(row.id, []).append((row.role, row.text))
    assert [found.get(i, []) for i in range(len(RECORDS))] == [*RECORDS.values()] and 99 not in found
    with pytest.raises(Exception, match="no mapping for the layout of record 7"):
        chat.json_turns(spark.createDataFrame([(7, json.dumps({"prompt": "p"}))], "id int, record string"), "id", "record").collect()
    with pytest.raises(ValueError, match="no mapping"):
        chat.canonical_turns(records, "id", ["record"])
    nested = spark.createDataFrame([(1, [("user", "a"), ("assistant", "b")]), (2, None)], "id int, messages array<struct<content string, role string>>")
    assert [(r.role, r.text) for r in chat.canonical_turns(nested, "id", ["messages"]).collect()] == [("a", "user"), ("b", "assistant")]  # named content, then role
