"""Audits without reference SQL, checked against brute force on collected rows."""

from __future__ import annotations

import datetime as dt

from starledger import contracts as C
from starledger import jobs
from starledger.plans import dimensions as D
from starledger.plans import quality as Q
from starledger.sources.landing import TransactionExtracts, read_source


def test_case_conformance_matches_python_casing(spark, sf_small):
    dim = D.dim_customer(
        read_source(spark, sf_small, "bank_customers"),
        read_source(spark, sf_small, "cities"),
        read_source(spark, sf_small, "states"),
    )
    rows = dim.collect()
    expected = {}
    for col, rule in Q.CASE_RULES:
        fold = str.upper if rule == "upper" else str.lower
        expected[col] = sum(1 for r in rows if r[col] is not None and r[col] != fold(r[col]))
    got = {r["ColumnName"]: r["Violations"] for r in jobs.dq_case_conformance(spark, sf_small).collect()}
    assert got == expected
    assert got["Email"] > 0


def test_case_conformance_on_made_up_values(spark):
    # Made-up customer values: one lower-case name, an email with capitals, NULLs.
    dim = spark.createDataFrame(
        [(1, "ANA", "JL", "BOGOR", None, 1, "F", "Ana@X.com"), (2, "budi", None, None, None, 2, None, None)],
        C.DIM_CUSTOMER.schema,
    )
    got = {r["ColumnName"]: (r["Rule"], r["Violations"]) for r in Q.case_conformance(dim).collect()}
    assert got["CustomerName"] == ("upper", 1)
    assert got["Email"] == ("lower", 1)
    assert got["StateName"] == ("upper", 0)


def test_column_profile_matches_brute_force(spark, sf_small):
    star = jobs._star(spark, sf_small)
    tables = star.tables()
    profile = {(r["TableName"], r["ColumnName"]): r for r in jobs.dq_column_profile(spark, sf_small).collect()}
    assert len(profile) == sum(len(C.WAREHOUSE[t].columns) for t in tables)
    for name, df in tables.items():
        rows = df.collect()
        contract = C.WAREHOUSE[name]
        for i, field in enumerate(contract.schema.fields, start=1):
            p = profile[(name, field.name)]
            values = [r[field.name] for r in rows]
            texts = [len(v) for v in values if isinstance(v, str)]
            assert p["Ordinal"] == i
            assert p["Nullable"] == (i != 1)
            assert p["Length"] == contract.lengths.get(field.name)
            assert p["NullCount"] == sum(v is None for v in values)
            assert p["MaxLength"] == (max(texts) if texts else None)


def test_late_rows_by_source_and_delay(spark):
    at = lambda day: dt.datetime.fromisoformat(f"2024-01-{day:02}T12:00:00")
    # Week 2 begins on 15 January. The last two rows have no delay and no dated file.
    workbook = [("x/transaksi_2024_w02_.xlsx", at(14)), ("transaksi_2024_w02_b.xlsx", at(7)), ("transaksi_2024_w02_b.xlsx", at(15)), ("other.xlsx", at(1)), ("transaksi_2024_w02.xlsx", at(1)), ("transaksi_2024_w123_.xlsx", at(1))]
    lines = [("transaction_20240301_a.csv", 1, "header"), ("transaction_20240301_a.csv", 2, "1,1,2024-01-01,1,Fee,1"),
             ("transaction_20240110_a.csv", 2, "1,1,2024-01-09,1,Fee,1"), ("transaction_20241399_a.csv", 2, "1,1,2024-01-09,1,Fee,1"), ("transaction_20240110_a.csv", 3, "1,2")]
    extracts = TransactionExtracts(
        spark.createDataFrame(workbook, "file_name string, transaction_date timestamp_ntz"),
        spark.createDataFrame(lines, "file_name string, line_no int, line string"),
        None,
    )
    found = sorted(tuple(r) for r in Q.late_rows(extracts).collect())
    assert found == [("csv", "1", 1), ("csv", "31+", 1), ("workbook", "1", 1), ("workbook", "8-30", 1)]
