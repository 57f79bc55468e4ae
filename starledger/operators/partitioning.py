"""Spreading narrow inputs over every core before row-heavy work.

A small source stored as one file scans as one partition, so per-row parsing would run on one
core. An input of fewer bytes than one file opening costs per core is cut into fewer scan
partitions than there are cores; it is redistributed by the hash of a unique column
(deterministic, with no local sort). Larger inputs scan as enough partitions and are left alone,
so this adds no shuffle at scale. Only the planned size is looked at: no job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, unique_column: str) -> DataFrame:
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    open_cost = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size < target * open_cost:
        return df.repartition(target, unique_column)
    return df
