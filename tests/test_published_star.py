"""The published star: names switch together, reports share one stored fact and open few files."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest

from starledger import contracts as C
from starledger import jobs
from starledger.operators.validate import ContractViolation
from starledger.plans import refresh as R
from starledger.sinks.warehouse import Warehouse


@pytest.fixture()
def landing(sf_small, scratch):
    """A landing area of its own, whose files a test may replace."""
    root = f"{scratch}/landing"
    shutil.copytree(sf_small, root)
    Path(root).chmod(0o755)
    for path in Path(root).rglob("*"):
        path.chmod(0o755 if path.is_dir() else 0o644)
    return root


def _publish(spark, wh, value):
    run = wh.new_run()
    for table in ("One", "Two"):
        wh.write(run, table, spark.createDataFrame([(value,)], "v string"))
    wh.publish(run, ["One", "Two"])


def _by_name(spark, wh):
    query = f"SELECT a.v, b.v FROM {wh.database}.One a CROSS JOIN {wh.database}.Two b"
    return tuple(spark.sql(query).first())


class Watched(Warehouse):
    """Looks at the tables by name after each name was replaced and before all of them switch."""

    seen = None
    stop = False

    def _show(self, version):
        if self.spark.catalog.tableExists(f"{self.database}.PublishedVersion"):
            self.seen = _by_name(self.spark, self)
        if self.stop:
            raise OSError("stopped")
        super()._show(version)


def test_names_switch_in_one_step(spark, scratch):
    wh = Watched(spark, scratch, database="wh_names")
    _publish(spark, wh, "old")
    assert _by_name(spark, wh) == ("old", "old")
    _publish(spark, wh, "new")
    assert wh.seen == ("old", "old")
    assert _by_name(spark, wh) == ("new", "new")
    shown = spark.table("wh_names.One")
    assert shown.inputFiles() and all(f.split("/One/")[0].endswith(wh.payload()["run"]) for f in shown.inputFiles())


def test_a_stop_before_the_switch_leaves_the_old_tables(spark, scratch):
    wh = Watched(spark, scratch, database="wh_stopped")
    _publish(spark, wh, "old")
    wh.stop = True
    with pytest.raises(OSError):
        _publish(spark, wh, "lost")
    assert _by_name(spark, wh) == ("old", "old")
    wh.stop = False
    _publish(spark, wh, "new")
    assert wh.seen == ("old", "old") and _by_name(spark, wh) == ("new", "new")


def test_reports_share_the_stored_fact(spark, landing):
    wh = jobs.warehouse_for(spark, landing)
    report = jobs.report_daily_transaction(spark, landing)
    document = wh.payload()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = report._jdf.queryExecution().explainString(mode)
    (filters,) = re.findall(r"PartitionFilters: (.*)", plan)
    assert "_month#" in filters and ">= 202401" in filters and "<= 202401" in filters
    first = sorted(map(tuple, report.collect()))
    jobs.report_balance_per_customer(spark, landing).collect()
    jobs.agg_load_metrics(spark, landing).collect()
    assert wh.payload() == document  # nothing was loaded again
    assert sum(r.Value for r in jobs.agg_load_metrics(spark, landing).collect() if r.Metric == "loaded") == (
        wh.read(C.FACT_TRANSACTION.name).count()
    )
    assert wh.read(C.FACT_TRANSACTION.name).columns == C.FACT_TRANSACTION.columns
    assert wh.read(R.REJECTS_TABLE).columns == C.FACT_REJECTS.columns

    database = spark.read.parquet(f"{landing}/txn_db.parquet").collect()
    shutil.move(f"{landing}/txn_db.parquet", f"{landing}/earlier_db.parquet")
    schema = C.SOURCES["txn_db"].schema
    spark.createDataFrame(database[:10], schema).write.parquet(f"{landing}/txn_db.parquet")
    again = sorted(map(tuple, jobs.report_daily_transaction(spark, landing).collect()))
    assert wh.payload() != document and again != first


def test_a_bad_dimension_leaves_all_tables(spark, landing):
    wh = jobs.warehouse_for(spark, landing)
    jobs.etl_full_refresh(spark, landing)
    before = wh.payload()
    branches = spark.read.parquet(f"{landing}/branches.parquet").collect()
    shutil.move(f"{landing}/branches.parquet", f"{landing}/earlier_branches.parquet")
    twice = spark.createDataFrame(branches + branches[:1], C.SOURCES["branches"].schema)
    twice.write.parquet(f"{landing}/branches.parquet")
    with pytest.raises(ContractViolation):
        jobs.etl_full_refresh(spark, landing)
    assert wh.payload() == before
