"""Counts the tokens of texts under byte-level BPE by merging many words at once.

Pre-tokens of a batch lie one after another in one array of symbols. In each
round every pre-token applies its own lowest-ranked pair, at all places where it
occurs, until no pair has a rank; the symbols left are its tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.pieces import PieceCache, split_pieces
from roomflow.llm.words import read_table, slices

#: Symbols merged in one array at a time.
MOST_SYMBOLS = 1 << 21


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeTable:
    """The merges of a vocabulary file, as arrays to look up pairs of symbols in."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        vocabulary = whole["model"]["vocab"]
        letters = byte_letters()
        self.first = np.array([vocabulary[letters[b]] for b in range(256)], np.int64)
        self.suffix = whole["model"]["end_of_word_suffix"] or ""
        self.final = np.array([vocabulary[letters[b] + self.suffix] for b in range(256)], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in whole["model"]["merges"]]
        keys = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a.removesuffix(self.suffix) + b] for a, b in pairs], np.int64)
        self.special = [t["content"] for t in whole["added_tokens"]]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; the number of merges where there is none."""
        wanted = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], len(self.keys))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that remain of all words after all merges, and how many each word has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        symbols, last = self.first[letters], np.cumsum(lengths) - 1
        symbols[last] = self.final[letters[last]]
        owner = np.repeat(np.arange(len(words)), lengths)
        none = len(self.keys)
        ranks = np.full(len(symbols), none)
        changed, done = np.arange(len(symbols) - 1), []
        while len(symbols):
            ranks[changed] = np.where(owner[changed] == owner[changed + 1], self.rank_of(symbols[changed], symbols[changed + 1]), none)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(ranks, starts)
            chosen = (ranks == np.repeat(lowest, sizes)) & (ranks < none)
            at = np.flatnonzero(chosen)
            # Equal pairs may overlap, as in a run of one letter: take every second from its start.
            begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.repeat(lowest < none, sizes)
            done.append((owner[~keep], symbols[~keep]))
            keep[at + 1] = False
            place = (np.cumsum(keep) - 1)[at]
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            changed = np.concatenate([place[place + 1 < len(symbols)], place[place > 0] - 1])
            ranks[-1:] = none
        owner, symbols = map(np.concatenate, zip(*done, strict=True))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


class TokenCounter:
    """Counts tokens of texts; remembers the counts of words it has met."""

    def __init__(self, path: str) -> None:
        self.table = MergeTable(path)
        self.pieces = PieceCache(self._count)

    def _count(self, pieces: list[str]) -> list[int]:
        tokens, starts = split_pieces(pieces)
        words = list(set(tokens))
        known, group, held = {}, [], 0
        for i, word in enumerate(words):
            group.append(word)
            held += len(word)
            if held > MOST_SYMBOLS or i == len(words) - 1:
                known.update(zip(group, self.table.merge([w.encode() for w in group])[1].tolist(), strict=True))
                group, held = [], 0
        sums = np.concatenate([[0], np.cumsum(np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens)))])
        return np.diff(sums[starts], append=sums[-1]).tolist()

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's own string counts as one."""
        parts, owner, out = [], [], [0] * len(texts)
        for i, text in enumerate(texts):
            cut = [text]
            for special in self.table.special:
                cut = [p for c in cut for p in c.split(special)]
            out[i] = len(cut) - 1
            parts += cut
            owner += [i] * len(cut)
        for i, values in zip(owner, self.pieces.results(parts), strict=True):
            out[i] += sum(values)
        return out


@cache
def counter(path: str) -> TokenCounter:
    """One counter for each worker and vocabulary."""
    return TokenCounter(path)


def count_tokens(texts: DataFrame, id_column: str, text_column: str, vocabulary: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than `limit` tokens.

    `vocabulary` is the path of a byte-level BPE file in JSON, readable on every
    worker. A null or empty text has no tokens; repeated rows each give a row;
    other columns are not read, whatever their names.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                strings = [t or "" for t in batch.column("text").to_pylist()]
                tokens = np.array(counter(vocabulary).counts(strings), np.int64)
                sizes = np.array([len(t.encode()) for t in strings], np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, flagged where they exceed a context of 1024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, base, "documents"), "doc_id", "text", path, limit=1024)
