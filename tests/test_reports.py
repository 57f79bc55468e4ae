"""Reports on the planted bank: daily totals, balances (merging, sign, patterns) and ledger."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

import fixture_bank as B
from starledger.plans import dimensions as D
from starledger.plans import fact as FT
from starledger.plans import reports as R
from starledger.plans.sql_functions import register_report_functions


@pytest.fixture(scope="module")
def star(spark):
    fact = FT.load(B.extracts(spark), B.accounts(spark), B.branches(spark)).fact
    customer = D.dim_customer(B.customers(spark), B.cities(spark), B.states(spark))
    account = D.dim_account(B.accounts(spark))
    return customer, account, fact


def test_daily_report(star):
    _, _, fact = star
    rows = [tuple(r) for r in R.daily_transactions(fact, "2024-01-18", "2024-01-22").collect()]
    assert rows == [(dt.date(2024, 1, 18), 2, Decimal("400.00")), (dt.date(2024, 1, 20), 1, Decimal("25.50"))]
    assert [tuple(r) for r in R.daily_transactions(fact, "2024-01-20", "2024-01-20").collect()] == [
        (dt.date(2024, 1, 20), 1, Decimal("25.50"))
    ]
    assert R.daily_transactions(fact, "2024-02-01", "2024-02-01").count() == 0
    assert R.daily_transactions(fact, "2024-01-22", "2024-01-18").count() == 0


ANA = [("ANA PUTRI", "checking", Decimal("500.00"), Decimal("500.00")),
       ("ANA PUTRI", "saving", Decimal("1000.00"), Decimal("800.00"))]


@pytest.mark.parametrize("name", ["ana", "putri", "an", "a_a", "ANA"])
def test_balance_matches_pattern(star, name):
    rows = [tuple(r) for r in R.balance_per_customer(*star, name).collect()]
    assert rows == ANA


@pytest.mark.parametrize("name", ["budi", "nobody", None])
def test_balance_empty(star, name):
    assert R.balance_per_customer(*star, name).count() == 0


def test_balance_empty_name_matches_every_named_customer(star):
    rows = [tuple(r) for r in R.balance_per_customer(*star, "").collect()]
    assert rows == ANA


def test_balance_deposit_sign_option(star):
    rows = {r["AccountType"]: r["CurrentBalance"] for r in R.balance_per_customer(*star, "ana", deposits_increase=True).collect()}
    assert rows["saving"] == Decimal("1200.00")


def test_balance_per_account_keeps_accounts_apart(star):
    rows = sorted(r["CurrentBalance"] for r in R.balance_per_customer(*star, "ana", per_account=True).collect())
    assert rows == [Decimal("500.00"), Decimal("700.00"), Decimal("1100.00")]


def test_ledger(star):
    rows = [tuple(r) for r in R.account_ledger(*star, "ana").collect()]
    assert rows == [
        ("ANA PUTRI", "checking", Decimal("500.00"), None, None, None),
        ("ANA PUTRI", "saving", Decimal("1000.00"), "Deposit", Decimal("300.00"), Decimal("300.00")),
        ("ANA PUTRI", "saving", Decimal("1000.00"), "Withdrawal", Decimal("100.00"), Decimal("-100.00")),
    ]


def test_ledger_sums_to_balance_report(star):
    ledger = R.account_ledger(*star, "").collect()
    report = {(r[0], r[1], r[2]): r[3] for r in R.balance_per_customer(*star, "").collect()}
    sums = {}
    for r in ledger:
        k = (r["CustomerName"], r["AccountType"], r["InitialBalance"])
        sums[k] = sums.get(k, Decimal(0)) + (r["BalanceChange"] or 0)
    assert {k: k[2] - v for k, v in sums.items()} == report


def test_balance_all_customers_never_merges(star):
    rows = {r["AccountID"]: r["CurrentBalance"] for r in R.balance_all_customers(*star).collect()}
    assert rows == {10: Decimal("700.00"), 11: Decimal("1100.00"), 12: Decimal("500.00")}


def test_sql_table_functions(spark, star):
    register_report_functions(spark, *star)
    rows = spark.sql(
        "SELECT * FROM DailyTransaction(:s, :e) ORDER BY Date",
        args={"s": dt.date(2024, 1, 18), "e": dt.date(2024, 1, 22)},
    ).collect()
    assert [r["TotalTransactions"] for r in rows] == [2, 1]
    reversed_range = spark.sql(
        "SELECT * FROM DailyTransaction(:s, :e)", args={"s": dt.date(2024, 1, 22), "e": dt.date(2024, 1, 18)}
    )
    assert reversed_range.count() == 0
    balance = spark.sql("SELECT * FROM BalancePerCustomer(:n) ORDER BY AccountType", args={"n": "ana"}).collect()
    assert [tuple(r) for r in balance] == ANA


@pytest.mark.parametrize("name", ["a\\n", "\\", "a\\_", "%\\%"])
def test_backslashes_in_names_are_ordinary(spark, star, name):
    customer, account, fact = star
    # Made-up names around a backslash.
    odd = customer.withColumn("CustomerName", F.concat(F.lit("A\\N \\ a\\_b "), "CustomerName"))
    register_report_functions(spark, odd, account, fact)
    by_sql = spark.sql("SELECT * FROM BalancePerCustomer(:name)", args={"name": name}).collect()
    assert sorted(by_sql, key=str) == sorted(R.balance_per_customer(odd, account, fact, name).collect(), key=str)
    assert by_sql


def test_branches_add_up_to_the_daily_report(star):
    fact = star[2]
    of_branches = R.branch_daily_totals(fact).groupBy("Date").agg(
        F.sum("TotalTransactions").alias("n"), F.sum("TotalAmount").alias("amount")
    )
    daily = R.daily_transactions(fact, "2000-01-01", "2100-01-01").collect()
    assert sorted(map(tuple, of_branches.collect())) == sorted(map(tuple, daily)) != []
