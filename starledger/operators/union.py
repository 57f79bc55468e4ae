"""Stacking the three transaction sources into one row set, aligned by column name.

Every extracted row keeps where it came from: ``source`` (workbook, csv, database), its
``source_rank`` (0, 1, 2: the order in which copies of one transaction win), ``file_name`` and
``position`` (sheet row or line number; NULL for the database, which has no order). The six
transaction fields are carried as text, written plainly: integers as digits, workbook dates as
``yyyy-MM-dd HH:mm:ss``, workbook amounts rounded half away from zero to cents, database
amounts with two decimals and database dates as stored.

The internal form (``extracted_rows``) also keeps the numbers as numbers (``TYPED_NUMBERS``), the
typed workbook date, the typed database columns used to order database copies, a row identity taken
at the scan, and the malformed CSV lines (``corrupt``), which the load must account for even though
they carry no fields. Numbers of the workbook and the database are taken as they are; only those of
CSV lines are read from text. The values are equal to what the plain text reads as.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.contracts import TRANSACTION_FIELDS
from starledger.functions.values import double_to_cents, double_to_text, text_to_cents, to_whole_number
from starledger.operators.dedup import ROW_ID, with_row_id
from starledger.operators.partitioning import spread_if_narrow
from starledger.sources.csv_extract import parse_csv_lines
from starledger.sources.landing import TransactionExtracts

WORKBOOK, CSV, DATABASE = "workbook", "csv", "database"
SOURCE_RANK = {WORKBOOK: 0, CSV: 1, DATABASE: 2}

UNION_COLUMNS = ["source", "source_rank", "file_name", "position", *TRANSACTION_FIELDS]

# Typed database values that break ties between database copies of one ID.
DB_TIE_COLUMNS = ["_db_account", "_db_date", "_db_amount", "_db_type", "_db_branch"]

# Date text still to be read: none where the source has typed dates.
UNREAD_DATE = "_unread_date"

# Whole numbers, and the amount rounded to cents (DECIMAL(38,2)); NULL where a value is none.
TYPED_NUMBERS = ["TransactionID", "AccountID", "BranchID", "_cents"]


def text_numbers() -> list[Column]:
    """``TYPED_NUMBERS`` as read from the text of the transaction fields."""
    return [
        to_whole_number(F.col("transaction_id")).alias("TransactionID"),
        to_whole_number(F.col("account_id")).alias("AccountID"),
        to_whole_number(F.col("branch_id")).alias("BranchID"),
        text_to_cents(F.col("amount")).alias("_cents"),
    ]


def _numbers(cents: Column) -> list[Column]:
    """``TYPED_NUMBERS`` of a source that has its IDs as numbers."""
    return [
        F.col("transaction_id").alias("TransactionID"),
        F.col("account_id").alias("AccountID"),
        F.col("branch_id").alias("BranchID"),
        cents.cast("decimal(38,2)").alias("_cents"),
    ]


def _tag(source: str) -> list:
    return [F.lit(source).alias("source"), F.lit(SOURCE_RANK[source]).alias("source_rank")]


def _no_db_ties() -> list:
    return [
        F.lit(None).cast("bigint").alias("_db_account"),
        F.lit(None).cast("string").alias("_db_date"),
        F.lit(None).cast("decimal(15,2)").alias("_db_amount"),
        F.lit(None).cast("string").alias("_db_type"),
        F.lit(None).cast("bigint").alias("_db_branch"),
    ]


def _prepared(df: DataFrame, spread: bool) -> DataFrame:
    """Row identity taken at the scan, before any shuffle, so it is the same on every
    evaluation of the plan; with ``spread``, narrow inputs then go out over all cores."""
    df = with_row_id(df)
    return spread_if_narrow(df, ROW_ID) if spread else df


def workbook_rows(workbook: DataFrame, spread: bool = False) -> DataFrame:
    amount = F.col("amount")
    cents = double_to_cents(amount).cast("decimal(38,2)")
    huge = F.when(amount.isNotNull() & cents.isNull(), text_to_cents(double_to_text(amount)))
    return _prepared(workbook, spread).select(
        *_tag(WORKBOOK),
        F.col("file_name"),
        F.col("row_num").cast("int").alias("position"),
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("account_id").cast("string").alias("account_id"),
        F.date_format("transaction_date", "yyyy-MM-dd HH:mm:ss").alias("transaction_date"),
        double_to_text(F.col("amount")).alias("amount"),
        F.col("transaction_type"),
        F.col("branch_id").cast("string").alias("branch_id"),
        F.col("transaction_date").cast("timestamp_ntz").alias("typed_date"),
        F.lit(False).alias("corrupt"),
        *_no_db_ties(),
        *_numbers(F.coalesce(cents, huge)),
        F.lit(None).cast("string").alias(UNREAD_DATE),
        F.col(ROW_ID),
    )


def csv_rows(csv_lines: DataFrame, spread: bool = False) -> DataFrame:
    parsed = parse_csv_lines(_prepared(csv_lines, spread))
    return parsed.select(
        *_tag(CSV),
        F.col("file_name"),
        F.col("line_no").cast("int").alias("position"),
        *[F.col(c) for c in TRANSACTION_FIELDS],
        F.lit(None).cast("timestamp_ntz").alias("typed_date"),
        F.col("corrupt"),
        *_no_db_ties(),
        *text_numbers(),
        F.col("transaction_date").alias(UNREAD_DATE),
        F.col(ROW_ID),
    )


def database_rows(database: DataFrame, spread: bool = False) -> DataFrame:
    return _prepared(database, spread).select(
        *_tag(DATABASE),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("position"),
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("account_id").cast("string").alias("account_id"),
        F.col("transaction_date"),
        F.col("amount").cast("string").alias("amount"),
        F.col("transaction_type"),
        F.col("branch_id").cast("string").alias("branch_id"),
        F.lit(None).cast("timestamp_ntz").alias("typed_date"),
        F.lit(False).alias("corrupt"),
        F.col("account_id").alias("_db_account"),
        F.col("transaction_date").alias("_db_date"),
        F.col("amount").alias("_db_amount"),
        F.col("transaction_type").alias("_db_type"),
        F.col("branch_id").alias("_db_branch"),
        *_numbers(F.col("amount")),
        F.col("transaction_date").alias(UNREAD_DATE),
        F.col(ROW_ID),
    )


def extracted_rows(extracts: TransactionExtracts, spread: bool = False) -> DataFrame:
    """Every extracted row of the three sources, malformed CSV lines included.

    ``spread`` redistributes sources that scan as fewer partitions than there are cores before
    they are parsed (see ``operators.partitioning``); callers that materialise the result use
    it, so that optimiser push-downs cannot move the parsing back before the redistribution.
    """
    return (
        workbook_rows(extracts.workbook, spread)
        .unionByName(csv_rows(extracts.csv_lines, spread))
        .unionByName(database_rows(extracts.database, spread))
    )


# Together these identify an extracted row: the identity is unique within each source.
ROW_IDENTITY = ["source_rank", ROW_ID]


def union_sources(extracts: TransactionExtracts) -> DataFrame:
    """The well-formed extracted rows as text, tagged with source, rank and position."""
    return extracted_rows(extracts).where(~F.col("corrupt")).select(*UNION_COLUMNS)
