"""Every job with reference SQL returns the same multiset of rows as DuckDB on the sample data."""

from __future__ import annotations

import pytest

from compare import differences, duck_over
from starledger import jobs
from starledger.jobs_sql import oracle_queries

ALIASES = {"rename_pascal_case": "rename_pascal_case_columns"}
LIBRARY_JOBS = sorted(
    name for name in oracle_queries() if hasattr(jobs, ALIASES.get(name, name))
)


@pytest.fixture(scope="module")
def con(sf_small):
    return duck_over(sf_small)


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_reference_sql(spark, sf_small, con, name):
    job = getattr(jobs, ALIASES.get(name, name))
    only_spark, only_sql = differences(job(spark, sf_small), con, oracle_queries()[name])
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])


def test_daily_report_is_ordered(spark, sf_small):
    dates = [r["Date"] for r in jobs.report_daily_transaction(spark, sf_small).collect()]
    assert dates == sorted(dates)


def test_ledger_is_ordered(spark, sf_small):
    types = [r["AccountType"] for r in jobs.report_account_ledger(spark, sf_small).collect()]
    key = [(t is not None, t) for t in types]
    assert key == sorted(key)


def test_sort_rows_positions(spark, sf_small):
    rows = jobs.sort_rows(spark, sf_small).collect()
    positions = sorted(r["position"] for r in rows)
    assert positions == list(range(1, len(rows) + 1))
    ordered = [r for r in sorted(rows, key=lambda r: r["position"])]

    def key(r):
        t = r["AccountType"]
        return (t is not None, (t or "").rstrip(" ").lower(), t or "", r["Balance"] is not None, r["Balance"] or 0, r["AccountID"])

    assert ordered == sorted(rows, key=key)


def test_limit_preview_rows_come_from_the_table(spark, sf_small, con):
    preview = jobs.limit_preview(spark, sf_small).collect()
    assert len(preview) == 5
    table = {tuple(r) for r in con.execute("SELECT * FROM txn_db").fetchall()}
    assert all(tuple(r) in table for r in preview)


def test_full_refresh_publishes_the_star(spark, sf_small):
    summary = {r["TableName"]: (r["RowsLoaded"], r["RowsRejected"]) for r in jobs.etl_full_refresh(spark, sf_small).collect()}
    wh = jobs.warehouse_for(spark, sf_small)
    for table, (loaded, _) in summary.items():
        assert wh.read(table).count() == loaded
    again = {r["TableName"]: (r["RowsLoaded"], r["RowsRejected"]) for r in jobs.etl_full_refresh(spark, sf_small).collect()}
    assert again == summary
