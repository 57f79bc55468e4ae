"""Key checks between tables: references, orphans and skew-safe outer joins.

Dimension keys are broadcast only behind a measured bound: the parent table is counted
(from file footers where it is a Parquet table; an upper bound on its distinct keys), and the keys go out as a broadcast only when they fit. Otherwise the join
shuffles and adaptive execution handles skew on the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import stored

# Largest key set shipped to every executor: 2 million 8-byte keys, about 16 MB on the wire.
MAX_BROADCAST_ROWS = 2_000_000


def distinct_keys(parent: DataFrame, key: str, alias: str) -> DataFrame:
    """One row per non-NULL key of ``parent``, renamed to ``alias``."""
    return parent.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def bounded_broadcast(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, as-is otherwise.

    ``bound`` is a DataFrame with at least as many rows as ``df`` (such as the table ``df`` was
    derived from by projection, filter or distinct).
    """
    probe = df if bound is None else bound
    if probe.count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_keys(
    parent: DataFrame, key: str, alias: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """The distinct keys of ``parent``, ready to be looked up by rows with hot keys.

    Few keys are broadcast. More are stored first: adaptive execution splits the rows of a hot key
    over several tasks only where both sides of the join come straight from a shuffle, which the
    result of a distinct does not.
    """
    keys = distinct_keys(parent, key, alias)
    if parent.select(key).count() <= max_broadcast_rows:
        return F.broadcast(keys)
    return stored(keys)


def flag_references(
    rows: DataFrame,
    column: str,
    parent: DataFrame,
    parent_key: str,
    flag: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add boolean ``flag``: whether ``rows[column]`` is a key of ``parent``.

    NULL references are never found. When the parent is too large to broadcast, rows shuffle by
    their reference, and adaptive execution splits those of a hot or NULL one (see ``lookup_keys``).
    """
    keys = lookup_keys(parent, parent_key, "_ref_key", max_broadcast_rows).withColumn(flag, F.lit(True))
    joined = rows.join(keys, rows[column] == keys["_ref_key"], "left").drop("_ref_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orphans(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Child rows whose ``column`` is NULL or names no parent key (repeats kept)."""
    keys = lookup_keys(parent, parent_key, "_ref_key", max_broadcast_rows)
    known = child.where(F.col(column).isNotNull())
    missing = known.join(keys, known[column] == keys["_ref_key"], "left_anti")
    return missing.unionByName(child.where(F.col(column).isNull()))


def left_join_many(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    right_columns: list[str],
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` for a right side with hot keys.

    A left outer join can only split skewed partitions of its left side, but here the hot keys
    (busy accounts) sit on the right. So it is written as an inner join, which adaptive
    execution can split on either side, plus the left rows that have no partner, found with an
    anti join against the right side's distinct keys (no skew after the distinct).
    """
    r = right.select(F.col(right_key).alias("_rk"), *right_columns)
    matched = left.join(r, left[left_key] == r["_rk"], "inner").drop("_rk")
    partner_keys = right.select(F.col(right_key).alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    unmatched = left.join(partner_keys, left[left_key] == partner_keys["_rk"], "left_anti")
    schema = {f.name: f.dataType for f in right.schema.fields}
    for c in right_columns:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(schema[c]))
    return matched.unionByName(unmatched)
