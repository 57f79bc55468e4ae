"""Merkle manifest of a dataset: a digest of each row, one for all, and the path between them.

Whoever holds the root digest can check any row with its own values and its proof, without the rest
of the table. Rows are leaves, ranked within their part (such as a source). Every ``FAN`` neighbours
make a node, up to one node a part; the parts, in order, make the root the same way.

Ranks are written as digits to the base ``FAN``. Within blocks of ``FAN ** DIGITS`` leaves, digits
are grouped away one after the other, each time nesting the children in their parent's struct. The
nodes on top of the blocks are few and go through the same again, until one is left. On the way
down, a nest takes in the proof of its top, transforms hand it on to the children, and exploding
gives one row per leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.tables import written

FAN = 16
DIGITS = 3
#: Of each level, from the leaf up: how many siblings stand before the node, and their digests.
PROOF = "array<struct<before:int,siblings:array<string>>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after the other, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, ``:`` and its text, or ``-`` for null.

    Lengths keep values apart, so that no other row of as many columns has the same input.
    """
    texts = [v.cast("string") for v in values]
    return digest(
        *[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def parent(node: Column, level: Column) -> Column:
        before, siblings = level["before"], level["siblings"]
        after = F.slice(siblings, before + 1, F.size(siblings))
        run = F.concat(F.slice(siblings, F.lit(1), before), F.array(node), after)
        return digest(F.array_join(run, ""))

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's to the root's."""
    return digest(F.array_join(F.flatten(F.transform(proof, lambda level: level["siblings"])), ""))


def _ranked(rows: DataFrame, part: list[str], order: list[str]) -> DataFrame:
    """Adds ``rank`` (from 0) and ``n`` (rows) within ``part``; ties are equal rows.

    Rows are sorted over all tasks and stored, so a part may be of any size. What each task has of
    each part is counted; the counts number no more than tasks and parts together.
    """
    keys = [*part, *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = written(
        ranged.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place"))
    )
    runs = placed.groupBy("task", *part).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(*part)
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("task").alias("t"),
        "first",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"),
        F.sum("rows").over(whole).alias("n"),
        *[F.col(c).alias(f"{c}_of_run") for c in part],
    )
    same = F.col("task") == F.col("t")
    for c in part:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_of_run"))
    rank = F.col("place") - F.col("first") + F.col("offset")
    return placed.join(runs, same).select(*rows.columns, rank.alias("rank"), "n")


def _level_size(digit: int) -> Column:
    """Nodes of a tree on the level that ``digit`` counts, for ``n`` on the lowest one."""
    return F.ceil(F.col("n") / FAN**digit)


def _nested(nodes: DataFrame) -> DataFrame:
    """Blocks (tree, block, n, top, nest) of nodes (tree, rank, n, node, of).

    A level with a single node is the top of its tree already, and its digest passes on unchanged.
    """
    digits = [F.pmod(F.floor(F.col("rank") / FAN**i), F.lit(FAN)).cast("int").alias(f"d{i}") for i in range(DIGITS)]
    block = F.floor(F.col("rank") / FAN**DIGITS).alias("block")
    nest = nodes.select("tree", "n", block, *digits, F.col("node").alias("top"), F.col("of").alias("nest"))
    nest = nest.repartition("tree", "block")  # all groupings below are finer, so nothing moves again
    for i in range(DIGITS):
        above = [f"d{j}" for j in range(i + 1, DIGITS)]
        children = F.sort_array(F.collect_list(F.struct(F.col(f"d{i}").alias("digit"), "top", "nest")))
        nest = nest.groupBy("tree", "block", "n", *above).agg(children.alias("nest"))
        tops = F.col("nest.top")
        joined = F.when(_level_size(i) > 1, digest(F.array_join(tops, ""))).otherwise(tops[0])
        nest = nest.withColumn("top", joined)
    return nest


def _unnested(blocks: DataFrame) -> DataFrame:
    """Nodes (of, node, proof, subroot, root) of blocks (n, nest, proof, subroot, root)."""
    for i in reversed(range(DIGITS)):
        opened = blocks.select(
            "n", "proof", "subroot", "root", F.col("nest.top").alias("tops"), F.posexplode("nest").alias("before", "child")
        )
        after = F.slice("tops", F.col("before") + 2, F.lit(FAN))
        siblings = F.concat(F.slice("tops", F.lit(1), F.col("before")), after).alias("siblings")
        proof = F.concat(F.array(F.struct("before", siblings)), "proof")
        blocks = opened.select(
            "n",
            F.when(_level_size(i) > 1, proof).otherwise(F.col("proof")).alias("proof"),
            "subroot",
            "root",
            F.col("child.top").alias("node"),
            F.col("child.nest").alias("nest"),
        )
    return blocks.select(F.col("nest").alias("of"), "node", "proof", "subroot", "root")


def _proven(nodes: DataFrame, parts: bool) -> DataFrame:
    """(of, node, proof, subroot, root) of nodes (tree, rank, n, node, of).

    With ``parts``, each tree is a part of the dataset, and their tops make one more tree.
    """
    if (nodes.agg(F.max("n")).first()[0] or 1) == 1:
        if not parts:
            top = F.col("node").alias("root")
            return nodes.select("of", "node", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"), top)
        tops = _ranked(nodes.select("tree", "node", "of"), [], ["tree"])
        return _proven(tops.withColumn("tree", F.lit(0)), False).withColumn("subroot", F.col("node"))
    blocks = written(_nested(nodes))
    tops = blocks.select(
        "tree",
        F.col("block").alias("rank"),
        _level_size(DIGITS).alias("n"),
        F.col("top").alias("node"),
        F.struct("tree", "block").alias("of"),
    )
    above = _proven(tops, parts).select("of.*", "proof", "subroot", "root")
    # Each block meets the one row about its top in a grouping of both.
    both = blocks.select("tree", "block", "n", "nest").unionByName(above, allowMissingColumns=True)
    whole = [F.any_value(c, F.lit(True)).alias(c) for c in ("n", "nest", "proof", "subroot", "root")]
    return _unnested(both.groupBy("tree", "block").agg(*whole))


def prove(rows: DataFrame, part: str, order: str, leaf: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(order, leaf, *keep, subroot, root, proof) for every row.

    ``leaf`` names the column with each row's digest (see ``row_digest``). Within a ``part``, rows
    go by ``order``, null first; rows that tie go by their digests, so equal rows are exchangeable.
    Parts go by their value, null first. A part's only row is its own top, as is a dataset's only
    part. ``proof`` has the siblings on each level from the row up to ``root`` (see ``folded``).
    Columns that are not named are left out; an empty table gives no rows.
    """
    leaves = rows.select(
        F.col(part).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("node"), F.struct(order, *keep).alias("of")
    )
    ranked = _ranked(leaves, ["tree"], ["key", "node"]).drop("key")
    proven = _proven(ranked, True)
    return proven.select("of.*", F.col("node").alias(leaf), "subroot", "root", "proof")
