"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are leaves. The leaves of a group, in order, are hashed together three at a
time, level by level, until one digest is left for the group; the digests of all
groups are joined the same way into the root. A parent keeps a copy of its hash as it
was before each child. To fold a changed leaf into the root, each parent above it
resumes from the copy at that child's place and reads only the replacement and the
children to its right.

A tree is built in blocks that span several levels, each block in one task, so a
group may hold any share of the rows. The tops of the blocks are the leaves of the
next round. On the way back each block gets the steps above its top.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.llm.storage import stored

#: Children of a node, and levels that a block of the tree spans.
CHILDREN, LEVELS = 3, 8

_NODES = "tree long, block long, n long, digest string"
_STEPS = "array<struct<place:int,children:array<string>>>"


def row_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a row in hexadecimal: "-" for null, else the value's length in bytes, a colon and the value as text."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


class Parent:
    """A node's digest, its children, and its hash as it was before each child."""

    __slots__ = ("children", "before", "digest")

    def __init__(self, children: list[bytes]) -> None:
        self.children, self.before, state = children, [], sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, place: int, child: bytes) -> bytes:
        """The digest with another child at `place`."""
        state = self.before[place].copy()
        state.update(child)
        for right in self.children[place + 1 :]:
            state.update(right)
        return state.hexdigest().encode()

    def others(self, place: int) -> bytes:
        """The siblings of the child at `place`, from left to right."""
        return b"".join(self.children[:place] + self.children[place + 1 :])


def grow(digests: list[bytes], levels: int | None = None) -> list[list[Parent]]:
    """The parents of all levels above the digests: of so many levels, or of all until one node is left."""
    tree: list[list[Parent]] = []
    while len(digests) > 1 if levels is None else len(tree) < levels:
        tree.append([Parent(digests[i : i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests = [parent.digest for parent in tree[-1]]
    return tree


def _block(rows: pa.Table, levels: int) -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    """The nodes of a block in order, their digests, and the tree above them as far as the block reaches."""
    rows = rows.sort_by("at")
    digests = [d.encode() for d in rows.column("digest").to_pylist()]
    return rows, digests, grow(digests, levels if rows.column("n")[0].as_py() > CHILDREN**levels else None)


def _path(tree: list[list[Parent]], at: int) -> Iterable[tuple[Parent, int]]:
    """The parents above a block's node, each with the place of the child that leads there."""
    for level in tree:
        yield level[at // CHILDREN], at % CHILDREN
        at //= CHILDREN


def _placed(leaves: DataFrame, levels: int) -> DataFrame:
    """Add to leaves (group, id, digest, ...) the group's number `tree`, its size `n`, the place `at` in it and the block."""
    rows = stored(leaves.orderBy("group", "id", "digest").withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    rows = rows.withColumn("part", F.shiftrightunsigned("row", 33))
    runs = rows.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    group = Window.partitionBy("group")  # one row for each partition of the sort
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("group").alias("of"), F.col("part").alias("in"), F.min("first").over(group).alias("tree"), F.sum("size").over(group).alias("n"),
        (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    placed = rows.join(runs, (F.col("part") == F.col("in")) & F.col("group").eqNullSafe(F.col("of"))).withColumn("at", F.col("row") + F.col("shift"))
    return placed.withColumn("block", F.floor(F.col("at") / CHILDREN**levels)).drop("row", "part", "of", "in", "shift")


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves of all trees, the tops of their blocks, the tops of blocks of these, and so on to one node for each tree."""

    def tops(rows: pa.Table) -> pa.Table:
        rows, digests, tree = _block(rows, levels)
        top = tree[-1][0].digest if tree else digests[0]
        first = rows.slice(0, 1)
        n = -(-first.column("n")[0].as_py() // CHILDREN**levels)
        return pa.table({"tree": first.column("tree"), "block": first.column("block"), "n": pa.array([n], pa.int64()), "digest": [top.decode()]})

    rounds, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while True:
        above = rounds[-1].select("tree", "block", "at", "n", "digest").groupBy("tree", "block").applyInArrow(tops, _NODES)
        above = above.withColumnRenamed("block", "at").withColumn("block", F.floor(F.col("at") / CHILDREN**levels))
        rounds.append(stored(above, "tree-nodes"))
        most = -(-most // CHILDREN**levels)
        if most <= 1:
            return rounds


def _with_steps(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Nodes (tree, at) with their steps to the root, given those (tree, at, steps, subroot, root) of the tops of their blocks."""

    def steps(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows, _, tree = _block(rows, levels)
        own = [[{"place": place, "children": [c.decode() for c in parent.children]} for parent, place in _path(tree, i)] for i in range(len(rows))]
        end = top.to_pylist()[0]
        kind = top.schema.field("steps").type
        return pa.table({
            "tree": rows.column("tree"), "at": rows.column("at"), "steps": pa.array([s + end["steps"] for s in own], kind),
            "subroot": pa.array([end["subroot"]] * len(own), pa.string()), "root": pa.array([end["root"]] * len(own), pa.string()),
        })

    groups = nodes.select("tree", "block", "at", "n", "digest").groupBy("tree", "block").cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block"))
    return groups.applyInArrow(steps, f"tree long, at long, steps {_STEPS}, subroot string, root string")


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Prove every leaf, and fold its present digest into the root.

    `leaves` has the columns group (text), id, digest, the digest on record, and
    present, that of the row as it is now; others are not read. Leaves of a group stand
    in order of id, those with the same id in order of digest; null comes first, also
    as a group. Returns for each leaf id, leaf (its digest on record), subroot (of its
    group), root, proof_sha256 (digest of all siblings on the way up), folded_root and
    verified: whether the present row leads to the same root. An empty table gives an
    empty table.
    """
    placed = stored(_placed(leaves.select("group", "id", "digest", "present"), levels), "placed-leaves")
    rounds = _rounds(placed, levels)
    groups = rounds[-1].select(F.lit(None).cast("string").alias("group"), F.col("tree").alias("id"), "digest")
    groups = stored(_placed(groups, levels), "placed-groups")
    upper = _rounds(groups, levels)

    above = upper[-1].select("tree", "at", F.expr(f"cast(array() as {_STEPS})").alias("steps"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = _with_steps(nodes, above, levels)
    subroots = groups.select("tree", "at", F.col("id").alias("group_tree"), "digest")
    above = above.join(subroots, ["tree", "at"]).select(F.col("group_tree").alias("tree"), F.lit(0).cast("long").alias("at"), "steps", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(rounds[1:-1]):
        above = _with_steps(nodes, above, levels)

    def proofs(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows, _, tree = _block(rows, levels)
        end = top.to_pylist()[0]
        steps = [(Parent([c.encode() for c in s["children"]]), s["place"]) for s in end["steps"]]
        rest, found, folded = b"".join(parent.others(place) for parent, place in steps), [], []
        for i, present in enumerate(rows.column("present").to_pylist()):
            path, digest = [*_path(tree, i)], present.encode()
            found.append(sha256(b"".join(parent.others(place) for parent, place in path) + rest).hexdigest())
            for parent, place in path + steps:
                digest = parent.fold(place, digest)
            folded.append(digest.decode())
        same = [digest == end["root"] for digest in folded]
        fixed = {name: pa.array([end[name]] * len(same), pa.string()) for name in ("subroot", "root")}
        return pa.table({"id": rows.column("id"), "leaf": rows.column("digest"), **fixed, "proof_sha256": found, "folded_root": folded, "verified": same})

    kind = placed.schema["id"].dataType.simpleString()
    blocks = placed.groupBy("tree", "block").cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block"))
    return blocks.applyInArrow(proofs, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
