"""The fact load on planted rows: every reason, the first-copy rule, counters and skew."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import fixture_bank as B
from starledger import contracts as C
from starledger.plans import fact as FT
from starledger.sources.landing import TransactionExtracts


def _load(spark, ex=None):
    return FT.load(ex or B.extracts(spark), B.accounts(spark), B.branches(spark))


def test_planted_outcomes(spark):
    load = _load(spark)
    fact = {r["TransactionID"]: r for r in load.fact.collect()}
    assert {k: v["Amount"] for k, v in fact.items()} == B.EXPECTED_LOADED
    assert fact[1]["TransactionDate"] == dt.datetime(2024, 1, 18, 9, 0)
    assert fact[5]["TransactionType"] is None
    rejects = sorted((tuple(r) for r in load.rejects.collect()), key=str)
    assert rejects == B.EXPECTED_REJECTS


def test_counters_reconcile(spark):
    metrics = {r["Metric"]: r["Value"] for r in _load(spark).metrics.collect()}
    extracted = sum(metrics[f"extracted_{s}"] for s in ("workbook", "csv", "database"))
    rejected = sum(metrics[f"rejected_{r}"] for r in FT.REJECT_REASONS)
    assert extracted == 2 + 4 + 4
    assert extracted == rejected + metrics["loaded"]
    assert metrics["loaded"] == 3
    assert metrics["rejected_duplicate"] == 2


def test_transform_keeps_unknown_keys(spark):
    ids = {r["TransactionID"] for r in FT.transform(B.extracts(spark)).collect()}
    assert ids == {1, 3, 4, 5, 6}


def test_hot_key_and_exact_repeats(spark):
    """One ID repeated thousands of times in every source still yields one fact."""
    ex = B.extracts(spark)
    copies = spark.range(5000).select(
        F.lit(9).cast("bigint").alias("transaction_id"),
        F.lit(12).cast("bigint").alias("account_id"),
        F.lit("2024-01-21 10:00:00").alias("transaction_date"),
        F.lit(Decimal("1.00")).cast("decimal(15,2)").alias("amount"),
        F.lit("Deposit").alias("transaction_type"),
        F.lit(1).cast("bigint").alias("branch_id"),
    )
    hot = TransactionExtracts(ex.workbook, ex.csv_lines, ex.database.unionByName(copies))
    load = _load(spark, hot)
    assert load.fact.where("TransactionID = 9").count() == 1
    assert load.rejects.where("transaction_id = '9'").count() == 4999


def test_result_does_not_depend_on_partitioning(spark):
    ex = B.extracts(spark)
    spread = TransactionExtracts(ex.workbook.repartition(7), ex.csv_lines.repartition(5), ex.database.repartition(3))
    a = sorted(tuple(r) for r in _load(spark).fact.collect())
    b = sorted(tuple(r) for r in _load(spark, spread).fact.collect())
    assert a == b


def test_workbook_beats_later_csv_copy_with_good_date(spark):
    """The first copy wins even when its date is bad; the ID is then lost (no fallback)."""
    ex = B.extracts(spark)
    load = _load(spark, ex)
    assert load.fact.where("TransactionID = 2").count() == 0


def test_empty_sources(spark):
    empty = TransactionExtracts(
        spark.createDataFrame([], C.TXN_WORKBOOK.schema),
        spark.createDataFrame([], C.TXN_CSV_LINES.schema),
        spark.createDataFrame([], C.TXN_DB.schema),
    )
    load = _load(spark, empty)
    assert load.fact.count() == 0
    assert {r["Value"] for r in load.metrics.collect()} == {0}


def test_load_keeps_no_rows_in_memory(spark, monkeypatch):
    """Extracts can be far larger than the executors' memory."""

    def refuse(*_):
        raise AssertionError("rows are kept")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    assert _load(spark).tagged.count() == 2 + 4 + 4


def test_only_rejected_rows_are_stored_with_their_origin(spark):
    tagged = _load(spark).tagged
    loaded, rejected = tagged.where("reject_reason is null"), tagged.where("reject_reason is not null")
    assert loaded.where("source is null or coalesce(file_name, position, transaction_id) is not null").isEmpty()
    assert not loaded.isEmpty() and not rejected.isEmpty()
    assert rejected.where("source <> 'database' and (file_name is null or position is null)").isEmpty()
