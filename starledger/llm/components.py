"""Connected components of a link table, by alternating stars.

Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node it
sees, until every component is one star around its smallest node. Only links and minima are
shuffled; the minimum of a busy node is combined before the shuffle and its links can be split
over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import materialize


def _star(links: DataFrame) -> DataFrame:
    """One round over links (hi, lo), hi > lo."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = (
        both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    least = larger.groupBy("u").agg(F.min("v").alias("m"))
    hung = larger.join(least, "u").where("v <> m").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    return hung.unionAll(least.select(F.col("u").alias("hi"), F.col("m").alias("lo"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): every node named in ``links`` and the smallest node it can reach.

    ``a`` and ``b`` name two long columns. Rows with a null end, repeated links and links of a
    node to itself add nothing; a node named in no other link is not returned.
    """
    state = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        state = materialize(_star(state))
    return state.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        state.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
