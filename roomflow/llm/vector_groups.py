"""Finds near-duplicate vectors with inverted lists and product quantisation.

Vectors are scaled to length 1 and put into the list of their nearest coarse
centre; what remains is coded by parts with small codebooks. A query visits its
own list and every list whose border is within reach. There, distances looked up
in tables for the query rule out what cannot be near, with the coding error of
each vector allowed for, and the exact cosine decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.components import components
from roomflow.llm.storage import stored
from roomflow.llm.words import NO_ID, read_table

#: Vectors that centres and codebooks are fitted on, and for each list if that is more; all vectors are indexed.
SAMPLE, LIST_SAMPLE = 20_000, 20
#: Vectors for each list, up to so many lists; from there on lists grow with the square root of the vectors.
LIST_SIZE, MANY_LISTS = 200, 1024
#: Parts of a vector that are coded apart, and codes of each part.
PARTS, CODES = 8, 64
#: A partner lies at most this many standard deviations beyond the border between two lists, for a random direction.
REACH = 4.0
#: Vectors of one list, and queries to it, that a task compares at once.
TASK_VECTORS = 4000


def centres(x: np.ndarray, k: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Centres of k clusters by Lloyd's method."""
    rng = np.random.default_rng(seed)
    c = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = nearest(x, c)
        sums = np.zeros_like(c)
        np.add.at(sums, near, x)
        counts = np.bincount(near, minlength=len(c))
        c[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return c


def nearest(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    size, step = (c**2).sum(1), 1 + 20_000_000 // len(c)
    return np.concatenate([np.argmin(size - 2 * x[i : i + step] @ c.T, axis=1) for i in range(0, max(1, len(x)), step)])


def list_count(vectors: int) -> int:
    """Lists for so many vectors."""
    return max(min(MANY_LISTS, 1 + vectors // LIST_SIZE), isqrt(vectors) if vectors > MANY_LISTS**2 else 1)


def _rows(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1)[:, None]


class VectorIndex:
    """Coarse centres and codebooks."""

    def __init__(self, sample: np.ndarray, lists: int, cosine: float) -> None:
        self.cosine, self.radius = cosine, np.sqrt(2 - 2 * cosine)
        self.coarse = centres(sample, lists)
        rest = sample - self.coarse[nearest(sample, self.coarse)]
        self.cuts = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
        self.books = [centres(rest[:, a:b], CODES) for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True)]

    def _parts(self, x: np.ndarray) -> list[np.ndarray]:
        return [x[:, a:b] for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True)]

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Home list of each vector, and which lists it visits."""
        apart = (x**2).sum(1)[:, None] + (self.coarse**2).sum(1) - 2 * x @ self.coarse.T
        home = np.argmin(apart, axis=1)
        size = (self.coarse**2).sum(1)
        between = np.sqrt(np.maximum(size[home][:, None] + size - 2 * self.coarse[home] @ self.coarse.T, 0))
        border = (apart - apart[np.arange(len(x)), home][:, None]) / (2 * np.maximum(between, 1e-12))
        return home, border <= REACH * self.radius / np.sqrt(x.shape[1])

    def codes(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each coded residual is off."""
        codes = [nearest(part, book) for part, book in zip(self._parts(rest), self.books, strict=True)]
        off = sum(((part - book[code]) ** 2).sum(1) for part, book, code in zip(self._parts(rest), self.books, codes, strict=True))
        return np.stack(codes), np.sqrt(off)

    def pairs(self, queries: np.ndarray, held: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector of list `home` whose cosine is high enough."""
        codes, off = self.codes(held - self.coarse[home])
        tables = [((part[:, None] - book[None]) ** 2).sum(2) for part, book in zip(self._parts(queries - self.coarse[home]), self.books, strict=True)]
        distance = sum(table[:, code] for table, code in zip(tables, codes, strict=True))
        q, v = np.nonzero(distance <= (self.radius + off + 1e-6) ** 2)
        near = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 100_000]], held[v[i : i + 100_000]]) for i in range(0, max(1, len(q)), 100_000)])
        return q[near >= self.cosine], v[near >= self.cosine]


def _placed(index: VectorIndex):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = min(1000, 1 + 4_000_000 // len(index.coarse))
            for i in range(0, whole.num_rows, step):
                batch = whole.slice(i, step)
                home, visits = index.visits(_rows(batch.column("vector")))
                lists = pa.array([np.flatnonzero(row) for row in visits], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home.astype(np.int32)), lists], [*batch.schema.names, "home", "visits"])

    return place


def _compared(index: VectorIndex):
    def compare(rows: pa.Table) -> pa.Table:
        """Linked vectors of each query, and edges that connect what the links connect here."""
        rows = rows.combine_chunks()
        held = rows.filter(rows["held"])
        queries = rows.filter(pa.compute.invert(rows["held"]))
        none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        if not held.num_rows or not queries.num_rows:
            return none
        x, copies = _rows(held["vector"].combine_chunks()), held["copies"].to_numpy()
        ids, own = held["id"].to_numpy(), queries["id"].to_numpy()
        low, out = ids.copy(), []
        for i in range(0, len(own), 256):
            part = queries.slice(i, 256)
            q, v = index.pairs(_rows(part["vector"].combine_chunks()), x, rows["list"][0].as_py())
            key = own[i : i + 256]
            lowest = key.copy()
            while True:  # what hangs together through these queries gets one label
                before = lowest.sum() + low.sum()
                np.minimum.at(lowest, q, low[v])
                np.minimum.at(low, v, lowest[q])
                if lowest.sum() + low.sum() == before:
                    break
            out.append((key, lowest, np.bincount(q, weights=copies[v], minlength=len(key)).astype(np.int64)))
            hung = np.unique(v)
            out.append((ids[hung], low[hung], np.zeros(len(hung), np.int64)))
        a, b, n = (np.concatenate(c) for c in zip(*out, strict=True))
        useful = (a != b) | (n > 0)
        return pa.table({"a": a[useful], "b": b[useful], "n": n[useful]})

    return compare


def dealt(placed: DataFrame) -> DataFrame:
    """Held vectors and queries of each list, dealt out so that every pair meets in one group of (list, part, block).

    A list's vectors are split into parts and its queries into blocks, so no group grows with the list.
    """
    groups = lambda name: F.ceil(F.count("*") / TASK_VECTORS).cast("int").alias(name)
    parts = placed.groupBy(F.col("home").alias("list")).agg(groups("parts"))
    blocks = placed.select(F.explode("visits").alias("list")).groupBy("list").agg(groups("blocks"))
    shares = F.broadcast(parts.join(blocks, "list"))
    share = lambda of, name: F.pmod(F.xxhash64("id"), of).cast("int").alias(name)
    each = lambda of, name: F.explode(F.sequence(F.lit(0), F.col(of) - 1)).alias(name)
    held = placed.withColumnRenamed("home", "list").join(shares, "list").select("list", share("parts", "part"), each("blocks", "block"), "id", "vector", "copies", F.lit(True).alias("held"))
    queries = placed.select(F.explode("visits").alias("list"), "id", "vector").join(shares, "list")
    return held.union(queries.select("list", each("parts", "part"), share("blocks", "block"), "id", "vector", F.lit(0).cast("long").alias("copies"), F.lit(False).alias("held")))


def similar_vectors(vectors: DataFrame, id_column: str, vector_column: str, cosine: float = 0.95) -> DataFrame:
    """Link vectors with at least this cosine and group what the links connect.

    Returns the id column (unique whole numbers), n_links, component_id (the lowest id
    reachable) and kept (whether that is the row itself). Vectors that are null, zero,
    of another length than most, or hold a null or non-finite number link with nothing.
    Equal vectors are compared once and count each. Other columns are not read.
    """
    rows = vectors.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(vector_column).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    length = rows.where(sound).agg(F.mode(F.size("vector"))).first()[0]
    if length is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    rows = rows.withColumn("vector", F.when(sound & (F.size("vector") == length), F.transform("vector", lambda x: x + F.lit(0.0).cast("float"))))
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    total = distinct.count()
    lists = list_count(total)
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(max(SAMPLE, LIST_SAMPLE * lists)).select("vector").toArrow()
    index = VectorIndex(_rows(sample["vector"].combine_chunks()), lists, cosine)
    placed = stored(distinct.mapInArrow(_placed(index), "vector array<float>, id long, copies long, home int, visits array<int>"), "placed-vectors")
    found = stored(dealt(placed).groupBy("list", "part", "block").applyInArrow(_compared(index), "a long, b long, n long"), "vector-links")
    joined = components(found.select("a", "b")).withColumnsRenamed({"node": "same", "component": "joined"})
    counts = found.groupBy(F.col("a").alias("same")).agg(F.sum("n").alias("n"))
    same = distinct.select("vector", F.col("id").alias("same")).join(counts, "same", "left").join(joined, "same", "left")
    out = rows.join(same, "vector", "left").withColumn("component_id", F.coalesce("joined", "same", "id"))
    links = F.greatest(F.coalesce(F.col("n") - 1, F.lit(0)), F.lit(0)).cast("long")
    return out.select(F.col("id").alias(id_column), links.alias("n_links"), "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding with its near-duplicates at a cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, base, "embeddings"), "vec_id", "embedding")
