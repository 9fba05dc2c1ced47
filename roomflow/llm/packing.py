"""Packs texts into sequences of fixed length, similar texts next to each other.

A text's token counts, hashed into a short vector, are projected to three
dimensions. The Hilbert curve through that cube orders the texts, so that
neighbours in a sequence resemble each other. Texts then fill the sequences in
this order and are cut where a sequence ends, so only the last one has padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomflow.llm.storage import stored
from roomflow.llm.token_count import MergeTable
from roomflow.llm.words import located_words, read_table, slices

#: Tokens of a sequence, and the id that ends each text.
SEQUENCE, END_ID = 4096, 2
#: Length of the hashed count vectors, and bits of the curve in each of three dimensions.
HASHED, CURVE_BITS = 256, 10
#: Words that a worker remembers before it starts anew; a million take about 35 MB.
MOST_WORDS = 1_000_000
#: Text bytes that are tokenised at a time; the arrays for it take about 60 times as much.
READ_BYTES = 1 << 20

_word_parts = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
_FACTORS = np.random.default_rng(11).standard_normal((HASHED, 3))


def curve_positions(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Where whole-number points of a cube lie on its Hilbert curve."""
    x = points.T.astype(np.int64).copy()
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns of each sub-cube, from the largest on
        for i in range(len(x)):
            inverted = (x[i] & q) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(inverted, q - 1, swapped)
            x[i] ^= swapped
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


class WordTokenizer:
    """Token ids of texts, for a vocabulary that tokenises each lower-case word by itself.

    Words met before are found by hash in a sorted array; new ones are merged together.
    """

    def __init__(self, path: str) -> None:
        self.library, self.table = Tokenizer.from_file(path), MergeTable(path)
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add new words; `keys` are their hashes in ascending order."""
        normal = self.library.normalizer.normalize_str
        tokens = _word_parts("\n".join(w.lower() if w.isascii() else normal(w) for w in words))
        ids, sizes = self.table.merge([t.encode() for t in tokens if t != "\n"])
        word = np.cumsum([t == "\n" for t in tokens])[[t != "\n" for t in tokens]]
        per_word = np.bincount(word, weights=sizes, minlength=len(words)).astype(np.int64)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(per_word) - per_word)
        self.sizes = np.insert(self.sizes, at, per_word)
        self.ids = np.concatenate([self.ids, ids.astype(np.uint16)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        hashes, per_text, places, raw = located_words(texts)
        words, first, word_of = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > MOST_WORDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.keys, words), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[at] != words) if len(self.keys) else np.arange(len(words))
        if len(new):
            held, begins = raw.tobytes(), places[first[new]]
            text_ends = np.append(places[np.minimum(first[new] + 1, len(places) - 1)], 0)[:-1]
            ends = np.where(first[new] + 1 < len(places), text_ends, len(held))
            self._learn(words[new], [held[a:b].split(None, 1)[0].decode() for a, b in zip(begins.tolist(), ends.tolist(), strict=True)])
        at = np.searchsorted(self.keys, words)[word_of]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        ends = np.append(0, ends)[np.append(0, np.cumsum(per_text))]
        return ids, np.diff(ends)

    def ids_of(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as 16-bit numbers; the library takes texts that may hold special tokens."""
        ids, sizes = self.encode(texts)
        packed, ends = ids.astype("<u2").tobytes(), (np.cumsum(sizes) * 2).tolist()
        out = [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if ends else []
        for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, "<|"), False).to_numpy(zero_copy_only=False)).tolist():
            out[i] = np.array(self.library.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u2").tobytes()
        return out


@cache
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker and vocabulary."""
    return WordTokenizer(path)


def _coded(vocabulary: str):
    end = np.array([END_ID], "<u2").tobytes()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, most=READ_BYTES):
                ids = [x + end for x in tokenizer(vocabulary).ids_of(batch.column("text"))]
                sizes = np.array([len(x) // 2 for x in ids], np.int64)
                factors = _FACTORS[np.frombuffer(b"".join(ids), "<u2") * np.int64(40503) % 65521 % HASHED]
                vectors = np.add.reduceat(factors, np.cumsum(sizes) - sizes) / sizes[:, None]
                points = np.clip((vectors + 1) / 2 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary()), pa.array(sizes), pa.array(curve_positions(points))], ["id", "ids", "n", "key"])

    return code


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the tokens of a partition: each row gets those before it."""
    from pyspark import TaskContext

    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch.column("n").to_numpy()
        before = total + np.cumsum(sizes) - sizes
        total += int(sizes.sum())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("ids"), pa.array(before), pa.array(np.full(len(sizes), part, np.int32))], ["id", "ids", "before", "part"])


def _pieces(first: dict[int, int]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, ids, before, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, place, start = np.frombuffer(ids, "<u2").astype("<u4"), first[part] + before, 0
                while start < len(ids):
                    length = min(len(ids) - start, SEQUENCE - place % SEQUENCE)
                    rows.append((key, start, length, zlib.crc32(ids[start : start + length]), len(ids), place // SEQUENCE, place % SEQUENCE))
                    start, place = start + length, place + length
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [batch.schema.field("id").type, *[pa.int64()] * 6], strict=True)], ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return cut


def pack_texts(texts: DataFrame, id_column: str, text_column: str, vocabulary: str) -> DataFrame:
    """Where each piece of each text lies in the packed sequences.

    `vocabulary` is the path of a tokenizer file, readable on every worker. Each
    text ends with an end id, so a null or empty text is that id alone. Repeated
    rows are packed each. Other columns are not read, whatever their names. An
    empty table gives no sequences.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(_coded(vocabulary), f"id {kind}, ids binary, n long, key long")
    along = stored(coded, "coded-texts").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    placed = stored(along.mapInArrow(_counted, f"id {kind}, ids binary, before long, part int"), "ordered-texts")
    totals = placed.groupBy("part").agg(F.max(F.col("before") + F.octet_length("ids") / 2).cast("long")).collect()
    first, total = {}, 0
    for part, size in sorted(totals):
        first[part], total = total, total + size
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.select("id", "ids", "before", "part").mapInArrow(_pieces(first), schema).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_texts(read_table(spark, base, "documents"), "doc_id", "text", path)
