"""Turns texts into fill-in-the-middle examples, cut at tokens found through a learned index.

A token is a run of ASCII letters or any other character. The places where the tokens
of many texts begin are one ascending list. Straight segments, fitted so that none is
off by more than a bound, predict where the token of a given rank begins; the stored
difference, one byte each, makes the prediction exact. Cutting a text takes two
look-ups in that index.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.words import read_table, slices

#: Marks of the three parts; a text that holds one of them stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts in a hundred that stay plain, and of the others those that begin with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class RankIndex:
    """An ascending list of whole numbers, held as straight segments and what these are off by."""

    #: Entries of a segment before it is split, and how far a segment may be off.
    LONGEST, BOUND = 4096, 127

    def __init__(self, values: np.ndarray) -> None:
        self.off = np.zeros(len(values), np.int8)
        begin = np.arange(0, len(values), self.LONGEST)
        end = np.append(begin[1:], len(values))[: len(begin)]
        done = []
        while len(begin):
            size = end - begin
            slope = (values[end - 1] - values[begin]) / np.maximum(size - 1, 1)
            first = np.cumsum(size) - size
            step = np.arange(size.sum()) - np.repeat(first, size)
            ranks = np.repeat(begin, size) + step
            off = values[ranks] - self._line(np.repeat(values[begin], size), np.repeat(slope, size), step)
            good = np.maximum.reduceat(np.abs(off), first) <= self.BOUND
            fits = np.repeat(good, size)
            self.off[ranks[fits]] = off[fits]
            done.append((begin[good], values[begin[good]], slope[good]))
            begin, end = begin[~good], end[~good]
            middle = (begin + end) // 2
            begin, end = np.concatenate([begin, middle]), np.concatenate([middle, end])
        self.begin, self.base, self.slope = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.zeros(0, np.int64),) * 3
        order = np.argsort(self.begin)
        self.begin, self.base, self.slope = self.begin[order], self.base[order], self.slope[order]

    @staticmethod
    def _line(base: np.ndarray, slope: np.ndarray, step: np.ndarray) -> np.ndarray:
        return base + np.floor(slope * step).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The values of these ranks."""
        segment = np.searchsorted(self.begin, ranks, "right") - 1
        return self._line(self.base[segment], self.slope[segment], ranks - self.begin[segment]) + self.off[ranks]


def token_starts(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where tokens begin in the UTF-8 bytes of texts that end at `ends[1:]`."""
    letter = _LETTER[raw]
    starts = (raw & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[ends[:-1][ends[:-1] < ends[1:]]] = True
    return np.flatnonzero(starts)


def _examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    starts = token_starts(raw, ends)
    first = np.searchsorted(starts, ends)
    counts = np.diff(first)
    index = RankIndex(np.append(starts, len(raw)))

    seeds = [sha256((seed or "").encode()).hexdigest() for seed in batch.column("seed").to_pylist()]
    drawn = np.array([[int(s[i : i + 8], 16) for i in (0, 8, 16, 24)] for s in seeds], np.int64).reshape(-1, 4)
    places = np.sort(drawn[:, :2] % (counts + 1)[:, None], axis=1)
    cuts = index[first[:-1, None] + places] - ends[:-1, None]
    plain, turned = drawn[:, 2] % 100 >= 100 - PLAIN, drawn[:, 3] % 100 < SUFFIX_FIRST

    rows = []
    for text, (a, b), stays, suffix_first in zip(texts, cuts.tolist(), plain.tolist(), turned.tolist(), strict=True):
        held = text.as_buffer().to_pybytes()
        if stays or not held or any(mark.encode() in held for mark in (PREFIX, SUFFIX, MIDDLE)):
            rows.append(("plain", None, None, held.decode()))
            continue
        prefix, middle, suffix = held[:a].decode(), held[a:b].decode(), held[b:].decode()
        parts = [SUFFIX, suffix, PREFIX, prefix] if suffix_first else [PREFIX, prefix, SUFFIX, suffix]
        rows.append(("spm" if suffix_first else "psm", len(prefix), len(middle), "".join([*parts, MIDDLE, middle])))
    form, before, inside, output = zip(*rows, strict=True)
    columns = {"id": batch.column("id"), "n": pa.array(counts), "form": pa.array(form), "prefix_chars": pa.array(before, pa.int64()), "middle_chars": pa.array(inside, pa.int64()), "output": pa.array(output)}
    return pa.RecordBatch.from_pydict(columns)


def fill_in_middle(texts: DataFrame, id_column: str, text_column: str, seed: int = 1) -> DataFrame:
    """An example of every text: id, n (its tokens), form, prefix_chars, middle_chars and output.

    The form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain, the
    text itself; plain texts have no lengths. Empty and null texts and those that hold a
    mark are plain. Cuts and form follow from `seed` and the id alone, so rows with the
    same id and text get the same example. Other columns are not read.
    """
    rows = texts.select(F.col(id_column).alias("id"), F.concat_ws(":", F.lit(seed), F.col(id_column).cast("string")).alias("seed"), F.col(text_column).alias("text"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_examples, slices(batch))

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(examples, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    before = lambda text, mark: F.substring_index(text, mark, 1)
    after = lambda text, mark: F.substring_index(text, mark, -1)
    prefix_first = F.concat(after(before(output, SUFFIX), PREFIX), after(output, MIDDLE), before(after(output, SUFFIX), MIDDLE))
    suffix_first = F.concat(before(after(output, PREFIX), MIDDLE), after(output, MIDDLE), after(before(output, PREFIX), SUFFIX))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def document_examples(spark: SparkSession, base: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, base, "documents"), "doc_id", "text")
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return made.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", *digests)
