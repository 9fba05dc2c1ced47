"""The dataset manifest against a plain tree of digests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roomflow.llm.manifest import manifest, row_digest

H = lambda parts: sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """Root, and the siblings on the way up for each leaf."""
    proofs, holds = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 3)
        for run in runs:
            for i in range(run, min(run + 3, len(digests))):
                for leaf in holds[i]:
                    proofs[leaf] += [digests[j] for j in range(run, min(run + 3, len(digests))) if j != i]
        holds = [sum(holds[r : r + 3], []) for r in runs]
        digests = [H(digests[r : r + 3]) for r in runs]
    return digests[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_roots_and_proofs_equal_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    sizes = {None: 5, "": 1, "a": 28, "b": 9, "é": 3, "z": 10, "zz": 2}
    rows = [(g, rng.randrange(10**6), H([g or "", str(i)])) for g, n in sizes.items() for i in range(n)] + [("a", None, H("x")), ("b", 7, H("y")), ("b", 7, H("y"))]
    changed = {rows[4][2], rows[20][2]}
    rng.shuffle(rows)
    leaves = spark.createDataFrame([(*r, H("changed") if r[2] in changed else r[2], "extra") for r in rows], "group string, id long, digest string, present string, tree string")
    found = manifest(leaves, levels).collect()

    groups = {}
    for g, i, d in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(g, []).append((i, d))
    trees = [plain_tree([d for _, d in leaves]) for leaves in groups.values()]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    expected = sorted(
        (str(i), d, subroot, root, H(proof + above), d not in changed)
        for leaves, (subroot, proofs), above in zip(groups.values(), trees, upper, strict=True)
        for (i, d), proof in zip(leaves, proofs, strict=True)
    )
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == expected
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_folding_equals_building_anew(spark):
    digests = [H(str(i)) for i in range(14)]
    for changed in (0, 4, 13):
        now = [H("new") if i == changed else d for i, d in enumerate(digests)]
        leaves = spark.createDataFrame([("g", i, d, n) for i, (d, n) in enumerate(zip(digests, now, strict=True))], "group string, id int, digest string, present string")
        folded = {r.id: r.folded_root for r in manifest(leaves, 2).collect()}
        assert folded[changed] == plain_tree(now)[0] and folded[(changed + 1) % 14] == plain_tree(digests)[0]


def test_row_digests_and_odd_tables(spark):
    rows = spark.createDataFrame([(1, "é\n", None), (None, "", "x")], "id long, text string, other string")
    assert [r[0] for r in rows.select(row_digest([F.col("id"), F.col("text"), F.col("other")])).collect()] == [H("1:13:é\n-"), H("-0:1:x")]
    leaves = spark.createDataFrame([("g", 1, H("a"), H("a"))], "group string, id long, digest string, present string")
    only = manifest(leaves).first()
    assert (only.root, only.subroot, only.proof_sha256, only.verified) == (H("a"), H("a"), H(""), True)
    assert manifest(leaves.limit(0)).count() == 0
