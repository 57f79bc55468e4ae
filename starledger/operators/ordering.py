"""Global ordering with 1-based positions, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition. Here the
rows are range-partitioned and sorted by Spark's distributed sort, checkpointed so the
partitioning is fixed, and each row's position is its index inside its partition plus the row
count of all earlier partitions. The per-partition counts table has one row per partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.session import materialize


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` in ``order`` (partition by partition) with a BIGINT ``name`` counting from 1.

    ``order`` should be a total order (end it with a unique key) for positions to be stable.
    """
    ranked = materialize(df.orderBy(*order))
    tagged = ranked.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    positioned = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    )
    return positioned.drop("_part", "_seq", "_first", "_offset")
