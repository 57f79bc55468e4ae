"""Publication: tables replace together, a failed validation leaves the old contents."""

from __future__ import annotations

import pytest

from starledger import contracts as C
from starledger.operators.validate import ContractViolation, check_contract
from starledger.plans import refresh as R
from starledger.sinks.warehouse import Warehouse


def test_publish_and_read_back(spark, scratch):
    wh = Warehouse(spark, scratch, database="wh_test_a")
    rows = spark.createDataFrame([(1, "A", "x"), (2, None, "y")], C.DIM_BRANCH.schema)
    R.load_dimension(spark, rows, C.DIM_BRANCH, wh)
    again = R.load_dimension(spark, rows, C.DIM_BRANCH, wh)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows.collect())
    assert spark.table("wh_test_a.DimBranch").count() == 2
    assert spark.table("WH_TEST_A.dimbranch").count() == 2


def test_failed_validation_keeps_old_contents(spark, scratch):
    wh = Warehouse(spark, scratch, database="wh_test_b")
    good = spark.createDataFrame([(1, "A", "x")], C.DIM_BRANCH.schema)
    R.load_dimension(spark, good, C.DIM_BRANCH, wh)
    bad = spark.createDataFrame([(1, "A", "x"), (1, "B", "y"), (None, "C", "z"), (3, "D" * 101, "w")], C.DIM_BRANCH.schema)
    with pytest.raises(ContractViolation) as err:
        R.load_dimension(spark, bad, C.DIM_BRANCH, wh)
    assert err.value.violations == {"unique:BranchID": 1, "not_null:BranchID": 1, "max_length:BranchName": 1}
    assert [tuple(r) for r in wh.read("DimBranch").collect()] == [(1, "A", "x")]


def test_length_counts_trailing_spaces(spark):
    rows = spark.createDataFrame([(1, "A" * 99 + " ", "x"), (2, "B" * 100 + " ", "x")], C.DIM_BRANCH.schema)
    assert check_contract(rows, C.DIM_BRANCH)["max_length:BranchName"] == 1


def test_unpublished_run_is_invisible(spark, scratch):
    wh = Warehouse(spark, scratch, database="wh_test_c")
    first = spark.createDataFrame([(1, "A", "x")], C.DIM_BRANCH.schema)
    R.load_dimension(spark, first, C.DIM_BRANCH, wh)
    run = wh.new_run()
    wh.write(run, "DimBranch", spark.createDataFrame([(9, "Z", "z")], C.DIM_BRANCH.schema))
    assert [r[0] for r in wh.read("DimBranch").collect()] == [1]
