"""Small helpers: names for new columns, and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starledger.session import workspace


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared workspace, and read back.

    Later steps agree on its rows even where computing them twice would not give the same order,
    and a lost executor costs no more than the tasks it ran.
    """
    path = f"{workspace(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Step:
    """The state of an iteration, written to a folder of its own and dropped once it is replaced."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self.path = f"{workspace(spark)}/intermediate/{uuid.uuid4().hex}"
        df.write.parquet(self.path)
        self.rows = spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the folder that this step wrote."""
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
