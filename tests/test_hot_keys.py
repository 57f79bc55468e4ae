"""Key checks on rows of which most cite one account: no task may get most of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger.operators.keys import flag_references, orphans

ADAPTIVE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
ROWS = 200_000
HOT, UNKNOWN_HOT = 7, -7


@pytest.fixture()
def small_partitions(spark):
    before = {k: spark.conf.get(k) for k in ADAPTIVE}
    for k, v in ADAPTIVE.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _citing(spark, hot: int | None):
    """Rows of which four fifths cite ``hot``; the others cite accounts 0 to 1999, of which 1000 exist."""
    account = F.when(F.col("id") % 5 > 0, F.lit(hot)).otherwise(F.col("id") % 2000)
    return spark.range(ROWS, numPartitions=16).select("id", account.alias("account"), F.xxhash64("id").alias("more"))


def _largest_task(df) -> int:
    """Rows of the task with most; all columns are read, so that rows keep their size."""
    sizes = df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.max(F.hash(*df.columns)))
    return max(r.rows for r in sizes.collect())


@pytest.mark.parametrize("hot", [HOT, UNKNOWN_HOT, None])
def test_rows_of_a_hot_reference_are_split(spark, small_partitions, hot):
    accounts = spark.range(1000).withColumnRenamed("id", "account_id")
    flagged = flag_references(_citing(spark, hot), "account", accounts, "account_id", "known", max_broadcast_rows=10)
    assert _largest_task(flagged) < ROWS / 4
    counts = {r.known: r["count"] for r in flagged.groupBy("known").count().collect()}
    known = ROWS // 5 // 2 + (ROWS * 4 // 5 if hot == HOT else 0)
    assert counts == {True: known, False: ROWS - known}


def test_orphans_of_a_hot_reference_are_split(spark, small_partitions):
    accounts = spark.range(1000).withColumnRenamed("id", "account_id")
    found = orphans(_citing(spark, UNKNOWN_HOT), "account", accounts, "account_id", max_broadcast_rows=10)
    assert _largest_task(found) < ROWS / 4
    assert found.count() == ROWS * 4 // 5 + ROWS // 5 // 2
