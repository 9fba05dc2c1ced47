"""Helpers shared by the text operators: tables, words as hashes, packed arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

#: Text bytes that a worker turns into numpy arrays at a time; the arrays take about 30 times as much.
BLOCK_BYTES = 4 << 20

#: Stands for a null id while rows are numbers in arrays.
NO_ID = -(1 << 63)

_SEED = np.random.default_rng(20_240_229)
_LETTERS = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_SPACES = np.array([32, 9, 10, 11, 12, 13])
_LETTERS[_SPACES] = 0
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table `name` in the folder `base`."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; kept for the next call while short."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(-(-n >> 20) << 20, base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 2 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `most` bytes of text, and one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // most
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(int(a), int(b - a))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of `texts`, and how many words each text has."""
    hashes, per_text, _, _ = located_words(texts)
    return hashes, per_text


def located_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, words per text, where each word starts, and the bytes of all texts.

    Words are runs of bytes other than space and 09-0D; A-Z count as a-z. Null
    counts as empty. Equal words get equal hashes in every task.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    n, none, places = len(texts), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if not n:
        return none, np.zeros(0, np.int64), places, np.zeros(0, np.uint8)
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    if data is None or ends[-1] == ends[0]:
        return none, np.zeros(n, np.int64), places, np.zeros(0, np.uint8)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    letters = _LETTERS[raw]
    inside = letters != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begin = ends[:-1][ends[:-1] < ends[1:]]
    first[begin] = inside[begin]
    starts = np.flatnonzero(first)
    if not len(starts):
        return none, np.zeros(n, np.int64), places, raw
    letters *= _power(_STEP, len(raw))
    sums = np.add.reduceat(letters, starts)
    return mix(sums * _power(_BACK, len(raw))[starts]), np.diff(np.searchsorted(starts, ends)), starts, raw


def pack(values: np.ndarray) -> bytes:
    """An array of numbers as compressed bytes, its byte planes apart as they compress better."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The array that `pack` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()
