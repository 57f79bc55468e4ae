"""Plan checks: filters reach the scan, the load stays in the JVM, the dedup has no window."""

from __future__ import annotations

import fixture_bank as B
from starledger import jobs
from starledger.plans import fact as FT


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_reads_only_its_days_and_columns(spark, sf_small):
    plan = _plan(jobs.report_daily_transaction(spark, sf_small))
    assert "PushedFilters: [IsNotNull(TransactionDate), GreaterThanOrEqual(TransactionDate," in plan
    assert "ReadSchema: struct<Amount:decimal(15,2),TransactionDate:timestamp_ntz>" in plan or (
        "ReadSchema: struct<TransactionDate:timestamp_ntz,Amount:decimal(15,2)>" in plan
    )


def test_fact_tagging_runs_without_python(spark):
    tagged = FT.tag_all(B.extracts(spark), B.accounts(spark), B.branches(spark))
    plan = _plan(tagged)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_first_copy_rule_uses_an_aggregate_not_a_window(spark):
    plan = _plan(FT.tag_first_copies(B.extracts(spark)))
    assert "Window" not in plan
    assert "Aggregate" in plan


def test_typed_dates_are_not_written_out_and_read_again(spark):
    loaded = FT.tag_first_copies(B.extracts(spark)).select("reject_reason", *FT.FACT_COLUMNS)
    assert "date_format" not in _plan(loaded)
