"""The landing area: raw source tables stored as Parquet under one root folder.

Each table is ``<root>/<name>.parquet`` and is read with its declared schema, so a drifting
file fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starledger import contracts as C


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` under ``root`` with its declared schema."""
    contract = C.SOURCES[name]
    return spark.read.schema(contract.schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class TransactionExtracts:
    """The three transaction sources of one load.

    ``workbook``: decoded workbook rows (file_name, row_num and six typed cells);
    ``csv_lines``: CSV extract lines (file_name, line_no, line);
    ``database``: the database transaction table.
    """

    workbook: DataFrame
    csv_lines: DataFrame
    database: DataFrame


def read_extracts(spark: SparkSession, root: str) -> TransactionExtracts:
    return TransactionExtracts(
        workbook=read_source(spark, root, "txn_workbook"),
        csv_lines=read_source(spark, root, "txn_csv_lines"),
        database=read_source(spark, root, "txn_db"),
    )


def landing_state(spark: SparkSession, root: str, names: list[str]) -> str:
    """What tells one delivery of the named tables from another: time, size and number of files."""
    jvm, state = spark._jvm, []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = files.getContentSummary(path)
        changed = files.getFileStatus(path).getModificationTime()
        state.append(f"{path}:{changed}:{summary.getLength()}:{summary.getFileCount()}")
    return " ".join(state)
