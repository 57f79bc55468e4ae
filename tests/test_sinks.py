"""Sinks: the typed staging table and its rejects reconcile with the input; dimension
validation sees lengths after upper-casing."""

from __future__ import annotations

import pytest

import fixture_bank as B
from starledger import contracts as C
from starledger import jobs
from starledger.operators.validate import ContractViolation
from starledger.plans import dimensions as D
from starledger.plans import refresh as R
from starledger.sinks.staging import STAGING_REJECTS, STAGING_TABLE
from starledger.sinks.warehouse import Warehouse
from starledger.sources.csv_extract import parse_csv_lines
from starledger.sources.landing import read_source


def test_staging_accepted_plus_rejected_equals_input(spark, sf_small):
    tags = jobs.sink_with_rejects(spark, sf_small)
    wh = jobs.warehouse_for(spark, sf_small)
    accepted, rejected = wh.read(STAGING_TABLE), wh.read(STAGING_REJECTS)
    scanned = parse_csv_lines(read_source(spark, sf_small, "txn_csv_lines")).count()
    assert accepted.count() + rejected.count() == scanned == tags.count()
    assert dict(accepted.dtypes)["amount"] == "decimal(15,2)"
    assert dict(accepted.dtypes)["transaction_date"] == "string"
    assert accepted.where("transaction_id IS NULL OR account_id IS NULL OR branch_id IS NULL").count() == 0
    assert {r[0] for r in rejected.select("reject_reason").distinct().collect()} <= {
        "corrupt_line", "invalid_id", "invalid_value"
    }


def test_upper_casing_that_grows_a_name_past_its_limit_fails_the_load(spark, scratch):
    # Made-up customer whose 100-character name becomes 101 characters once ß turns into SS.
    long_name = "ß" + "a" * 99
    rows = [(9, long_name, "x", 1, 30, "F", "x@example.com")]
    customers = spark.createDataFrame(rows, C.BANK_CUSTOMERS.schema)
    dim = D.dim_customer(customers, B.cities(spark), B.states(spark))
    wh = Warehouse(spark, scratch, database="sink_t")
    with pytest.raises(ContractViolation) as err:
        R.load_dimension(spark, dim, C.DIM_CUSTOMER, wh)
    assert err.value.violations == {"max_length:CustomerName": 1}
    assert wh.manifest() == {}
