"""Token counts, byte ids and packing against the tokenizer libraries."""

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from roomflow.llm.byte_codec import codec, encode_texts
from roomflow.llm.packing import curve_positions, pack_texts, tokenizer
from roomflow.llm.pieces import SPLIT_PATTERN
from roomflow.llm.token_count import count_tokens, counter

# Made-up texts with runs of white space, special strings, look-alikes and long words.
PARTS = [" ", " ", "\n", "\t", "a", "b", "A", "É", "the", "<|endoftext|>", "<|startoftext|>", "'s", "1", "\x1c", "\x85", "　", "​", "日本", "!?", "😀", "́", "  ", "\x00"]
ROWS = [(1, "one two  three\n"), (2, None), (3, ""), (4, "same"), (4, "same"), (None, "no id"), (7, "word " * 5000)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(4000)] + ["a" * 3001, "ab" * 2000, " " * 999]


def test_counts_equal_the_library(folder, texts):
    path = f"{folder}/byte_bpe_50k.json"
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counter(path).counts(texts) == expected


def test_byte_ids_equal_the_library_and_decode(folder, texts):
    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = codec(path).encode(texts)
    assert [x.tolist() for x in ids] == [library.encode_ordinary(t) for t in texts]
    assert [codec(path).decode(x) for x in ids] == [t.encode() for t in texts]


def test_packing_ids_equal_the_library(folder, texts):
    path = f"{folder}/word_bpe_49k.json"
    ids = [np.frombuffer(x, "<u2").tolist() for x in tokenizer(path).ids_of(pa.array(texts))]
    assert ids == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = curve_positions(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_odd_rows_count_and_encode(spark, folder):
    rows = spark.createDataFrame(ROWS, "key int, body string").selectExpr("*", "1 AS id", "'x' AS text")
    counts = count_tokens(rows, "key", "body", f"{folder}/byte_bpe_50k.json", 1024).collect()
    assert sorted((r.key or 0, r.n_bytes, r.over_limit) for r in counts) == [(0, 5, False), (1, 15, False), (2, 0, False), (3, 0, False), (4, 4, False), (4, 4, False), (7, 25000, True)]
    coded = encode_texts(rows, "key", "body", f"{folder}/byte_bpe_multi_50k.tiktoken").collect()
    assert sorted(bytes(r.decoded) for r in coded) == sorted((t or "").encode() for _, t in ROWS)
    assert count_tokens(rows.limit(0), "key", "body", f"{folder}/byte_bpe_50k.json", 1024).count() == 0


def test_packed_sequences_are_full_and_hold_every_id_once(spark, folder):
    path = f"{folder}/word_bpe_49k.json"
    rows = spark.createDataFrame(ROWS, "key int, body string").selectExpr("*", "1 AS id", "2 AS n")
    pieces = sorted(pack_texts(rows, "key", "body", path).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for r in pieces:
        assert r.sequence_id * 4096 + r.offset == place
        place += r.length
    long = [r for r in pieces if r.key == 7]
    ids = np.array([*Tokenizer.from_file(path).encode(ROWS[-1][1], add_special_tokens=False).ids, 2], "<u4")
    assert sum(r.length for r in long) == len(ids) == long[0].doc_tokens
    assert all(zlib.crc32(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in long)
    assert pack_texts(rows.limit(0), "key", "body", path).count() == 0
