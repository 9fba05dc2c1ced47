"""Encodes texts as byte-level BPE ids with a queue of merge ranks, and decodes them.

The queue keeps the positions of mergeable pairs in one bucket for each rank.
Bitmaps in two levels mark the buckets in use, so the lowest rank is found by
looking for the first set bit twice, whatever the length of the pre-token.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.pieces import PieceCache, split_pieces
from roomflow.llm.words import read_table, slices

#: Text bytes whose new words are merged together: more share the cost of each rank but take more memory.
TEXT_BYTES = 5 << 20


class RankQueue:
    """List positions by merge rank, and which ranks have any, in bitmaps of two levels."""

    def __init__(self, ranks: int) -> None:
        self.used, self.marks, self.buckets = 0, [0] * (ranks // 256 + 1), {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for a, b, rank in zip(cuts, [*cuts[1:], len(ranks)], ranks[cuts].tolist(), strict=True):
            if rank in self.buckets:
                self.buckets[rank].append(positions[a:b])
            else:
                self.buckets[rank] = [positions[a:b]]
                self.marks[rank >> 8] |= 1 << (rank & 255)
                self.used |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions."""
        group = (self.used & -self.used).bit_length() - 1
        bits = self.marks[group]
        rank = group << 8 | (bits & -bits).bit_length() - 1
        self.marks[group] = bits & bits - 1
        if not self.marks[group]:
            self.used &= self.used - 1
        return rank, np.concatenate(self.buckets.pop(rank))


class ByteCodec:
    """Encodes and decodes with the ranks of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]] << 20 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs, self.merged = np.array(sorted(pairs), np.int64).T.copy()
        self.none = max(self.tokens) + 1
        self.byte_pairs = self.rank_of(self.first[:, None], self.first).ravel()
        self.pieces = PieceCache(self._encode_pieces)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of two neighbours as one token; `none` where there is no such token."""
        wanted = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], self.none).astype(np.int32)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens one after another, and how many each has.

        The words share one linked list and one queue: a pair of the lowest rank
        in the queue is the lowest of its own word too.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters, n, none = np.frombuffer(b"".join(words), np.uint8), int(lengths.sum()), self.none
        ids = self.first[letters]
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        last = np.zeros(n + 1, bool)  # of a word; the extra place stands before the first word
        last[np.cumsum(lengths) - 1] = last[n] = True
        pair = np.full(n + 1, none, np.int32)
        pair[: n - 1] = self.byte_pairs[letters[:-1].astype(np.uint16) << 8 | letters[1:]]
        pair[:n][last[:n]] = none
        queue, changed = RankQueue(none), np.arange(n, dtype=np.int32)
        while True:
            changed = changed[pair[changed] < none]
            if len(changed):
                queue.push(pair[changed], changed)
            if not queue.used:
                break
            rank, at = queue.pop()
            at = at[pair[at] == rank]  # the others were merged or changed since
            if len(at) > 1:
                at = np.unique(at)
                begins = np.flatnonzero(np.concatenate([[True], after[at[:-1]] != at[1:]]))
                if len(begins) < len(at):  # pairs overlap, as in a run of one letter: take every second
                    at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
            gone = after[at]
            ids[at], ids[gone], pair[at], pair[gone] = rank, -1, none, none
            after[at], last[at] = after[gone], last[gone]
            inner = at[~last[at]]
            before[after[inner]] = inner
            left = before[at]
            left = left[~last[left]]
            changed = np.concatenate([inner, left])
            pair[changed] = self.rank_of(ids[changed], ids[after[changed]])
        alive = ids >= 0
        return ids[alive], np.add.reduceat(alive, np.cumsum(lengths) - lengths, dtype=np.int64)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        tokens, starts = split_pieces(pieces)
        words = list(set(tokens))
        if not words:
            return [b""] * len(pieces)
        ids, sizes = self.merge(list(map(str.encode, words)))
        packed, ends = ids.astype("<u4").tobytes(), (np.cumsum(sizes) * 4).tolist()
        known = dict(zip(words, map(packed.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        parts, starts = list(map(known.__getitem__, tokens)), starts.tolist()
        return [parts[a] if b == a + 1 else b"".join(parts[a:b]) for a, b in zip(starts, [*starts[1:], len(parts)], strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.frombuffer(b"".join(ids), "<u4") for ids in self.pieces.results(texts)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def codec(path: str) -> ByteCodec:
    """One codec for each worker and vocabulary."""
    return ByteCodec(path)


def encode_texts(texts: DataFrame, id_column: str, text_column: str, vocabulary: str) -> DataFrame:
    """Every text as its token ids, and the bytes that they decode to.

    The ids are packed as files of training data hold them: unsigned 32-bit
    integers, little-endian, one after another.
    `vocabulary` is the path of a file of ranks, readable on every worker. A null
    or empty text gives no ids; repeated rows each give a row; other columns are
    not read, whatever their names.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for whole in batches:
            for batch in slices(whole, most=TEXT_BYTES):
                ids = own.encode([t or "" for t in batch.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([own.decode(x) for x in ids], pa.binary())], ["id", "ids", "decoded"])

    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)


def document_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded: number of tokens, and digests of ids and bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_texts(read_table(spark, base, "documents"), "doc_id", "text", path)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
