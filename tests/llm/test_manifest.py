"""The manifest against one built in plain Python, on parts of one to many rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starledger.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top of the nodes, and each node's siblings from the bottom up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf].append((i - run[0], [nodes[j] for j in run if j != i]))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def test_proofs_match_a_plain_tree(spark):
    sizes = {None: 1, "": 2, "b": 16, "é": 17, "big": 4200, "c": 257}
    rows = [(i, part, f"text {i}") for part, n in sizes.items() for i in range(n)]
    rows += [(None, "b", "odd"), (None, "b", None), (3, "b", "text 3")]  # null keys and a repeated row
    table = spark.createDataFrame(rows, "k long, part string, text string").repartition(5)
    leaves = table.withColumn("leaf", manifest.row_digest(F.col("k"), F.col("part"), F.col("text")))
    proven = manifest.prove(leaves.withColumn("tree", F.lit(1)), "part", "k", "leaf", keep=("part",))
    found = proven.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    parts = {}
    for k, part, text in rows:
        parts.setdefault(part, []).append((k is not None, k or 0, digest(value(k), value(part), value(text))))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    leaves = {p: [leaf for *_, leaf in sorted(parts[p])] for p in order}
    trees = {p: plain_tree(leaves[p]) for p in order}
    root, above = plain_tree([trees[p][0] for p in order])
    expected = sorted(
        (leaf, trees[p][0], root, repr(proof + upper))
        for p, upper in zip(order, above)
        for leaf, proof in zip(leaves[p], trees[p][1])
    )
    got = sorted((r.leaf, r.subroot, r.root, repr([(x.before, x.siblings) for x in r.proof])) for r in found)
    assert got == expected
    assert all(r.folded == root for r in found)


@pytest.mark.parametrize("rows", [[], [(1, "a", "x")]])
def test_small_tables(spark, rows):
    table = spark.createDataFrame(rows, "k long, part string, leaf string")
    found = manifest.prove(table, "part", "k", "leaf").collect()
    assert [(r.k, r.leaf, r.subroot, r.root, r.proof) for r in found] == [(1, "x", "x", "x", [])] * len(rows)


def test_changed_values_change_the_digest(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("abc", None), (None, "abc"), ("-", None), (None, "-"), ("", ""), (None, None)]
    table = spark.createDataFrame(pairs, "a string, b string")
    assert table.select(manifest.row_digest(F.col("a"), F.col("b"))).distinct().count() == len(pairs)
