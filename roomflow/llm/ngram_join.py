"""Joins texts that share most of their word n-grams, with a prefix tree of n-gram sets.

The steps, for the sets of distinct n-grams of all texts:

1. Count in how many texts each n-gram occurs. Texts are read in chunks; a chunk
   sends each n-gram once to the bucket of its hash and gets the count back.
2. Order every set from rare to frequent n-grams. Two sets as similar as asked for
   share one of their first n-grams, so a text whose n-grams are mostly its own has
   no partner. Texts with equal sets go on as one.
3. Texts connected through such first n-grams form a block. In a block, sets are
   kept in prefix trees, one for each component found so far. A set walks down a
   tree, nodes share the overlap counted above them, and subtrees are left out
   once the n-grams that remain cannot reach the similarity.
4. Links are joined into components.

A block of more texts than one task should hold is dealt out: first in parts, then
one text for each component, and last all pairs of parts for what is still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.components import components
from roomflow.llm.storage import briefly_stored, stored
from roomflow.llm.words import NO_ID, mix, pack, read_table, slices, unpack, word_hashes

#: Words of an n-gram, and the least similarity of linked texts in percent.
WORDS, PERCENT = 5, 75
#: N-grams that a chunk holds before the text that passes this number, and text bytes read at a time.
CHUNK_GRAMS, READ_BYTES = 1_000_000, 1 << 20
#: Buckets for each so many bytes of text.
BUCKETS, BUCKETS_BYTES = 256, 8 << 30
#: N-grams of a block that one task takes.
BLOCK_GRAMS = 3_000_000

_WEIGHTS = np.random.default_rng(5).integers(1, 1 << 63, WORDS + 1, dtype=np.uint64) | np.uint64(1)


def gram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of all texts, text by text, and how many each text has.

    A text with fewer words than an n-gram has one for its whole sequence, if it has words.
    """
    words, per_text = word_hashes(texts)
    if not len(words):
        return words, np.zeros(len(per_text), np.int64)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    owner = np.repeat(np.arange(len(per_text)), per_text)
    rest = np.repeat(np.cumsum(per_text), per_text) - np.arange(len(words))
    grams = np.full(len(words), _WEIGHTS[WORDS])
    for i in range(WORDS):
        grams += np.where(rest > i, padded[i : i + len(words)], 0) * _WEIGHTS[i]
    first = np.zeros(len(words), bool)
    first[(np.cumsum(per_text) - per_text)[per_text > 0]] = True
    keep = (rest >= WORDS) | first
    grams, owner = mix(grams[keep]), owner[keep]
    _, once = np.unique(grams ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    once.sort()
    return grams[once], np.bincount(owner[once], minlength=len(per_text))


_CHUNK_SCHEMA = "chunk long, bucket int, grams binary, ids binary, sizes binary, marks binary"


def _chunk_rows(chunk: int, parts: list, buckets: int) -> pa.RecordBatch:
    ids, grams, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
    starts = np.minimum(np.cumsum(sizes) - sizes, max(0, len(grams) - 1))
    total = lambda values: np.where(sizes > 0, np.add.reduceat(values, starts), 0) if len(values) else np.zeros(len(ids), np.uint64)
    marks = np.concatenate([total(grams), total(mix(grams * np.uint64(3)))])
    distinct, gram_of = np.unique(grams, return_inverse=True)
    bucket = (distinct % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(distinct), np.uint32)
    rank[order] = np.arange(len(distinct), dtype=np.uint32)
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    counts = np.bincount(gram_of, minlength=len(distinct))[order]
    keys = (distinct >> np.uint64(32)).astype(np.uint32)[order]
    rows = [(chunk, -1, pack(rank[gram_of]), pack(ids), pack(sizes), pack(marks))]
    rows += [(chunk, b, pack(keys[x:y]), None, pack(np.minimum(counts[x:y], 65535).astype(np.uint16)), None) for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["chunk", "bucket", "grams", "ids", "sizes", "marks"])


def _chunks(buckets: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # A chunk has the number of its first row, so every row has a number of its own.
        chunk, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for whole in batches:
            for batch in slices(whole, most=READ_BYTES):
                grams, sizes = gram_sets(batch.column("text"))
                parts.append((batch.column("id").to_numpy(), grams, sizes))
                held += len(grams)
                if held >= CHUNK_GRAMS:
                    yield _chunk_rows(chunk, parts, buckets)
                    chunk, parts, held = chunk + sum(len(ids) for ids, _, _ in parts), [], 0
        if parts:
            yield _chunk_rows(chunk, parts, buckets)

    return read


def _texts_with_gram(rows: pa.Table) -> pa.Table:
    """For each chunk's n-grams of a bucket, in how many texts of all chunks each occurs."""
    rows = rows.select(["chunk", "bucket", "grams", "sizes"]).to_pylist()
    keys = [unpack(r["grams"], np.uint32) for r in rows]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.minimum(np.bincount(at, weights=np.concatenate([unpack(r["sizes"], np.uint16) for r in rows])), 65535).astype(np.uint16)[at] if len(at) else at.astype(np.uint16)
    ends = np.cumsum([len(k) for k in keys])
    counts = [pack(total[b - len(k) : b]) for k, b in zip(keys, ends, strict=True)]
    return pa.table({"chunk": [r["chunk"] for r in rows], "bucket": pa.array([r["bucket"] for r in rows], pa.int32()), "grams": [r["grams"] for r in rows], "sizes": pa.array(counts, pa.binary())})


def _ordered_sets(rows: pa.Table) -> pa.Table:
    """Each text of a chunk with its row number as `id`, the id it was given, its size, marks of its set and, if it may have partners, its shared n-grams, rare ones first."""
    rows = sorted(rows.to_pylist(), key=lambda r: r["bucket"])
    texts, answers = rows[0], rows[1:]
    keys = np.concatenate([unpack(r["grams"], np.uint32) | np.uint64(r["bucket"] << 32) for r in answers])
    counts = np.concatenate([unpack(r["sizes"], np.uint16) for r in answers])
    ids, sizes = unpack(texts["ids"], np.int64), unpack(texts["sizes"], np.int64)
    at, marks = unpack(texts["grams"], np.uint32), unpack(texts["marks"], np.uint64).view(np.int64)
    owner = np.repeat(np.arange(len(ids)), sizes)
    shared = counts[at] > 1
    n_shared = np.bincount(owner[shared], minlength=len(ids))
    maybe = (100 * n_shared >= PERCENT * sizes) & (sizes > 0)
    take = shared & maybe[owner]
    owner, at = owner[take], at[take]
    order = np.lexsort((keys[at], counts[at], owner))
    grams, ends = keys[at][order], np.cumsum(np.where(maybe, n_shared, 0))
    sets = [pack(grams[b - n : b]) if m else None for b, n, m in zip(ends.tolist(), n_shared.tolist(), maybe.tolist(), strict=True)]
    return pa.table({"id": texts["chunk"] + np.arange(len(ids)), "given": ids, "n": sizes, "mark": marks[: len(ids)], "other_mark": marks[len(ids) :], "grams": pa.array(sets, pa.binary())})


def _first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shared n-grams among which any partner has one too."""
    for batch in batches:
        ids, sizes, sets = (batch.column(c).to_pylist() for c in ("id", "n", "grams"))
        first = [g[: prefix_length(n, len(g))] for n, g in zip(sizes, (unpack(g, np.uint64) for g in sets), strict=True)]
        if first:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(first).astype(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), [len(g) for g in first]))], ["gram", "id"])


def prefix_length(n: int, n_shared: int) -> int:
    """How many of a set's shared n-grams, rare ones first, a partner cannot all lack."""
    return max(0, n_shared - -(-PERCENT * n // 100) + 1)


class PrefixTree:
    """Ordered sets as paths; a node holds the run of n-grams up to the next fork."""

    __slots__ = ("run", "held", "children", "size", "longest", "ends")

    def __init__(self, run: list[int], size: int, ends: int = 0) -> None:
        self.run, self.held, self.children = run, frozenset(run), {}
        #: Least size of a set below, longest path from here, and least size of a set that ends here or 0.
        self.size, self.longest, self.ends = size, len(run), ends

    def add(self, path: list[int], size: int) -> None:
        node = self
        while True:
            run = node.run
            if path[: len(run)] != run:
                same = next((i for i, (a, b) in enumerate(zip(run, path, strict=False)) if a != b), min(len(run), len(path)))
                below = PrefixTree(run[same:], node.size, node.ends)
                below.children, below.longest = node.children, node.longest - same
                node.run, node.held, node.ends = run[:same], frozenset(run[:same]), 0
                node.children = {run[same]: below}
            node.size, node.longest = min(node.size, size), max(node.longest, len(path))
            path = path[len(node.run) :]
            if not path:
                node.ends = min(node.ends or size, size)
                return
            if path[0] not in node.children:
                node.children[path[0]] = PrefixTree(path, size, size)
                return
            node = node.children[path[0]]

    def has_partner(self, grams: frozenset[int], n: int) -> bool:
        """Whether a set in the tree is similar enough to one of `n` n-grams, `grams` of them shared."""
        walk = [(self, 0)]
        while walk:
            node, overlap = walk.pop()
            if (100 + PERCENT) * (overlap + min(node.longest, len(grams) - overlap)) < PERCENT * (n + node.size):
                continue
            overlap += len(node.held & grams)
            if node.ends and (100 + PERCENT) * overlap >= PERCENT * (n + node.ends):
                return True
            walk += [(child, overlap) for child in node.children.values()]
        return False


def _links(rows: pa.Table) -> pa.Table:
    """Links that join the components of a group's texts; `component` says what is joined already."""
    ids, sizes, known = (rows.column(c).to_pylist() for c in ("id", "n", "component"))
    packed = [unpack(g, np.uint64) for g in rows.column("grams").to_pylist()]
    _, at = np.unique(np.concatenate(packed), return_inverse=True)
    names = list(range(int(at.max()) + 1 if len(at) else 0))  # one object for each n-gram, however many sets hold it
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while above.get(x, x) != x:
            above[x] = above.get(above[x], above[x])
            x = above[x]
        return x

    trees: dict[int, list[PrefixTree]] = {}
    holders: dict[int, set[int]] = {}
    links, end = [], 0
    for key, n, component, grams in zip(ids, sizes, known, packed, strict=True):
        path = [names[i] for i in at[end : end + len(grams)].tolist()]
        end += len(grams)
        held, first, own = frozenset(path), path[: prefix_length(n, len(path))], top(component)
        for other in {top(c) for g in first for c in holders.get(g, ())} - {own}:
            if any(tree.has_partner(held, n) for tree in trees[other]):
                links.append((own, other))
                low, high = sorted((own, other))
                above[high], own = low, low
                trees[low] = trees.pop(low, []) + trees.pop(high, [])
        if trees.get(own):
            trees[own][0].add(path, n)
        else:
            trees[own] = [PrefixTree(path, n, n)]
        for g in first:
            members = holders.setdefault(g, set())
            members.add(own)
            if len(members) > 8:
                holders[g] = {top(c) for c in members}
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _linked(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets of each block into their components."""
    join = lambda groups, *keys: stored(groups.groupBy(*keys).applyInArrow(_links, "a long, b long"), "links")
    sizes = sets.groupBy("block").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).cast("int").alias("parts"))
    sets = stored(sets.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn("component", F.col("id")), "blocks")
    links = join(sets, "block", "part")
    large = sets.where("parts > 1")
    if large.isEmpty():
        return links
    # One set for each component found in the parts, as far as a task can take them.
    for one_each in (True, False):
        found = components(links).withColumnsRenamed({"node": "id", "component": "joined"})
        now = stored(large.join(found, "id", "left").withColumn("component", F.coalesce("joined", "id")).drop("joined"), "blocks")
        apart = now.groupBy("block").agg(F.count_distinct("component").alias("apart"), F.sum(F.when(F.col("id") == F.col("component"), F.col("n"))).alias("size")).where("apart > 1")
        now = now.join(apart, "block")
        if one_each:
            links = links.union(join(now.where(f"id = component and size <= {BLOCK_GRAMS}"), "block"))
        else:
            pairs = now.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("other != part")
            pairs = pairs.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            links = links.union(join(pairs, "block", "low", "high"))
    return links


def similar_texts(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Group texts connected by links; two texts link when their n-gram sets have a Jaccard similarity of 75 percent or more.

    Returns for each row the id column (whole numbers), n_shingles (distinct n-grams of
    the text) and component_id, the lowest id that links lead to. Null texts and texts
    without words have no n-grams and link with nothing. Ids may repeat or be null, each
    row is linked by itself; component_id is null only where no linked row has an id.
    Other columns are not read.
    """
    rows = texts.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = BUCKETS * (1 + size // BUCKETS_BYTES)
    with briefly_stored(rows.mapInArrow(_chunks(buckets), _CHUNK_SCHEMA), "text-grams") as chunks:
        counts = chunks.where("bucket >= 0").groupBy("bucket").applyInArrow(_texts_with_gram, "chunk long, bucket int, grams binary, sizes binary")
        answered = chunks.where("bucket < 0").unionByName(counts, allowMissingColumns=True)
        sets = stored(answered.groupBy("chunk").applyInArrow(_ordered_sets, "id long, given long, n long, mark long, other_mark long, grams binary"), "gram-sets")

    marks = ["n", "mark", "other_mark"]
    equal = sets.where("n > 0").groupBy(*marks).agg(F.min("id").alias("same"), F.count("*").alias("copies"))
    same = sets.select("id", *marks).join(equal.where("copies > 1"), marks).select("id", "same")
    alone = stored(sets.where("grams is not null").join(same.where("id != same"), "id", "left_anti").select("id", "n", "grams"), "distinct-sets")

    first = stored(alone.mapInArrow(_first_grams, "gram long, id long"), "first-grams")
    lowest = first.groupBy("gram").agg(F.min("id").alias("low"), F.count("*").alias("texts")).where("texts > 1")
    blocks = components(first.join(lowest, "gram").select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = _linked(alone.join(blocks.withColumnsRenamed({"node": "id", "component": "block"}), "id"))
    joined = components(links.union(same.select("id", "same"))).withColumnRenamed("node", "id")
    sets = sets.select("id", F.nullif("given", F.lit(NO_ID)).alias("given"), F.col("n").alias("n_shingles"))
    lowest = joined.join(sets, "id").groupBy("component").agg(F.min("given").alias("lowest"))
    named = joined.join(lowest, "component").select("id", "lowest", F.lit(True).alias("linked"))
    return sets.join(named, "id", "left").select(F.col("given").alias(id_column), "n_shingles", F.when(F.col("linked"), F.col("lowest")).otherwise(F.col("given")).alias("component_id"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return similar_texts(read_table(spark, base, "documents"), "doc_id", "text")
