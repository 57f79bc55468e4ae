"""Business reports over the star: daily totals, balances and the account ledger.

* ``daily_transactions``: number and unsigned total of transactions per calendar day in a
  range, both ends included. The day filter is written as a timestamp range so it reaches the
  Parquet scan; where the fact says which month it is stored under, other months are not opened.
* ``balance_per_customer``: for customers whose name contains a pattern and their active
  accounts, the balance minus the sum of signed changes, one row per (name, type, balance).
  Deposits count positive and are **subtracted**, so by default a deposit lowers the current
  balance; ``deposits_increase=True`` flips that.
* ``account_ledger``: the rows behind the balance report, one per account and transaction.
* ``balance_all_customers``: the same balance per account, never merged, for every named
  customer.

Transactions are summed per account *before* they meet the accounts, which gives the same
totals and keeps a busy account (one may hold a large share of all rows) from becoming one
hot join partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.text import name_contains, warehouse_equals
from starledger.operators.keys import bounded_broadcast, left_join_many
from starledger.plans.fact import MONTH

CURRENT_BALANCE = "decimal(26,2)"
CHANGE_SUM = "decimal(25,2)"


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def daily_transactions(fact: DataFrame, start_date, end_date) -> DataFrame:
    """Date, TotalTransactions, TotalAmount for each day in [start, end] that has facts."""
    start, end = _as_date(start_date), _as_date(end_date)
    if start is None or end is None or end < start:
        return fact.where(F.lit(False)).select(
            F.to_date("TransactionDate").alias("Date"),
            F.lit(0).cast("bigint").alias("TotalTransactions"),
            F.col("Amount").cast(CHANGE_SUM).alias("TotalAmount"),
        )
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    if MONTH in fact.columns:
        fact = fact.where(F.col(MONTH).between(start.year * 100 + start.month, end.year * 100 + end.month))
    in_range = fact.where(
        (F.col("TransactionDate") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
        & (F.col("TransactionDate") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
    )
    return (
        in_range.groupBy(F.to_date("TransactionDate").alias("Date"))
        .agg(
            F.count(F.lit(1)).alias("TotalTransactions"),
            F.sum("Amount").cast(CHANGE_SUM).alias("TotalAmount"),
        )
        .orderBy("Date")
    )


def balance_change() -> Column:
    """+Amount for a Deposit (ignoring case and trailing spaces), -Amount otherwise (NULL,
    Fee and any other type included; a leading space makes ' Deposit' negative)."""
    return F.when(warehouse_equals(F.col("TransactionType"), "Deposit"), F.col("Amount")).otherwise(
        -F.col("Amount")
    )


def signed_amounts(fact: DataFrame) -> DataFrame:
    """TransactionID, TransactionType and BalanceChange of every fact."""
    return fact.select(
        "TransactionID", "TransactionType", balance_change().alias("BalanceChange")
    )


def change_per_account(fact: DataFrame) -> DataFrame:
    """AccountID and the sum of its signed changes (map-side combined)."""
    return fact.groupBy("AccountID").agg(
        F.sum(balance_change()).cast(CHANGE_SUM).alias("ChangeSum")
    )


def _active_accounts_of(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    active = accounts.where(warehouse_equals(F.col("Status"), "active"))
    return customers.select("CustomerID", "CustomerName").join(
        active.select("AccountID", "CustomerID", "AccountType", "Balance"), "CustomerID"
    )


def _matching_customers(dim_customer: DataFrame, name: str | None) -> DataFrame:
    return dim_customer.where(name_contains(F.col("CustomerName"), name, brackets=False))


def _current(balance: Column, change: Column, deposits_increase: bool) -> Column:
    total = F.coalesce(change, F.lit(0))
    value = balance + total if deposits_increase else balance - total
    return value.cast(CURRENT_BALANCE)


def balance_per_customer(
    dim_customer: DataFrame,
    dim_account: DataFrame,
    fact: DataFrame,
    name: str | None,
    deposits_increase: bool = False,
    per_account: bool = False,
) -> DataFrame:
    """CustomerName, AccountType, Balance, CurrentBalance, ordered by AccountType.

    Accounts equal in (CustomerName, AccountType, Balance) merge into one row whose change sum
    covers all of them and whose balance counts once; ``per_account=True`` keeps them apart.
    """
    pairs = _active_accounts_of(_matching_customers(dim_customer, name), dim_account)
    with_changes = pairs.join(change_per_account(fact), "AccountID", "left")
    keys = ["CustomerName", "AccountType", "Balance"] + (["AccountID"] if per_account else [])
    grouped = with_changes.groupBy(*keys).agg(F.sum("ChangeSum").alias("_change"))
    return grouped.select(
        "CustomerName",
        "AccountType",
        "Balance",
        _current(F.col("Balance"), F.col("_change"), deposits_increase).alias("CurrentBalance"),
    ).orderBy(F.asc_nulls_first("AccountType"), "CustomerName", "Balance", "CurrentBalance")


def customer_transactions(
    dim_customer: DataFrame, dim_account: DataFrame, fact: DataFrame, name: str | None
) -> DataFrame:
    """The joined rows the balance report aggregates: one per (active account, fact), or one
    with NULL fact fields for an account without facts. Keeps TransactionDate for ordering."""
    pairs = _active_accounts_of(_matching_customers(dim_customer, name), dim_account)
    facts = fact.select(
        F.col("AccountID").alias("_fact_account"),
        "TransactionDate",
        "Amount",
        "TransactionType",
    )
    rows = left_join_many(
        pairs,
        facts,
        "AccountID",
        "_fact_account",
        ["TransactionDate", "Amount", "TransactionType"],
    )
    return rows.withColumn("BalanceChange", balance_change())


def cte_rows(dim_customer: DataFrame, dim_account: DataFrame, fact: DataFrame, name: str | None):
    return customer_transactions(dim_customer, dim_account, fact, name).select(
        "CustomerName", "AccountType", "Balance", "Amount", "TransactionType", "BalanceChange"
    )


def account_ledger(
    dim_customer: DataFrame, dim_account: DataFrame, fact: DataFrame, name: str | None
) -> DataFrame:
    """CustomerName, AccountType, InitialBalance, TransactionType, Amount, BalanceChange,
    ordered by AccountType then TransactionDate."""
    rows = customer_transactions(dim_customer, dim_account, fact, name)
    return rows.orderBy(
        F.asc_nulls_first("AccountType"), F.asc_nulls_first("TransactionDate")
    ).select(
        "CustomerName",
        "AccountType",
        F.col("Balance").alias("InitialBalance"),
        "TransactionType",
        "Amount",
        "BalanceChange",
    )


def balance_all_customers(
    dim_customer: DataFrame, dim_account: DataFrame, fact: DataFrame
) -> DataFrame:
    """One row per active account of a customer with a non-NULL name, never merged."""
    named = dim_customer.where(F.col("CustomerName").isNotNull())
    pairs = _active_accounts_of(named, dim_account)
    joined = pairs.join(change_per_account(fact), "AccountID", "left")
    return joined.select(
        "CustomerID",
        "AccountID",
        "CustomerName",
        "AccountType",
        "Balance",
        _current(F.col("Balance"), F.col("ChangeSum"), False).alias("CurrentBalance"),
    )


def account_change_sums(accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """account_id and ChangeSum (0 for an account without facts) for every account row."""
    joined = accounts.select("account_id", "balance").join(
        change_per_account(fact), accounts["account_id"] == F.col("AccountID"), "left"
    )
    return joined.select(
        "account_id",
        "balance",
        F.coalesce(F.col("ChangeSum"), F.lit(0)).cast(CHANGE_SUM).alias("ChangeSum"),
    )


def rejects_by_source(rejects: DataFrame) -> DataFrame:
    """source, file_name, reject_reason, Rows: where the load's rejects come from, so a bad
    extract file stands out. Database rows have no file (NULL)."""
    return rejects.groupBy("source", "file_name", "reject_reason").agg(
        F.count(F.lit(1)).alias("Rows")
    )


def monthly_account_activity(fact: DataFrame) -> DataFrame:
    """AccountID, Month (first day), Transactions, NetChange (sum of signed changes) and
    Turnover (sum of unsigned amounts) per account and calendar month of its facts.

    Aggregated per (account, month), so a busy account is combined on the map side."""
    return fact.groupBy(
        "AccountID", F.trunc(F.to_date("TransactionDate"), "month").alias("Month")
    ).agg(
        F.count(F.lit(1)).alias("Transactions"),
        F.sum(balance_change()).cast(CHANGE_SUM).alias("NetChange"),
        F.sum("Amount").cast(CHANGE_SUM).alias("Turnover"),
    )


def branch_daily_totals(fact: DataFrame) -> DataFrame:
    """BranchID, Date, TotalTransactions, TotalAmount: what each branch adds to a day's report.

    Amounts are unsigned, so the branches of a day add up to the daily transaction report.
    """
    return fact.groupBy("BranchID", F.to_date("TransactionDate").alias("Date")).agg(
        F.count("*").alias("TotalTransactions"),
        F.sum("Amount").cast("decimal(25,2)").alias("TotalAmount"),
    )


def account_daily_balance(dim_account: DataFrame, fact: DataFrame) -> DataFrame:
    """AccountID, Date, DayChange, ClosingBalance for every day an account had transactions.

    The closing balance is the account's balance minus all its signed changes up to that day, so
    deposits lower it as in the balance report; it is NULL without a balance. Transactions are
    summed per account and day first, so the running sum of a busy account has one row a day.
    """
    days = fact.groupBy("AccountID", F.to_date("TransactionDate").alias("Date")).agg(
        F.sum(balance_change()).cast(CHANGE_SUM).alias("DayChange")
    )
    so_far = Window.partitionBy("AccountID").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(dim_account.select("AccountID", "Balance"), "AccountID").select(
        "AccountID",
        "Date",
        "DayChange",
        (F.col("Balance") - F.sum("DayChange").over(so_far)).cast(CURRENT_BALANCE).alias("ClosingBalance"),
    )


def transaction_mart(
    fact: DataFrame, dim_account: DataFrame, dim_customer: DataFrame, dim_branch: DataFrame
) -> DataFrame:
    """Every fact with its account, that account's customer and place, and its branch.

    The row stays, with NULLs, where the account's customer is NULL or unknown. Accounts meet their
    customers first, so the facts are shuffled once.
    """
    owners = dim_customer.select("CustomerID", "CustomerName", "CityName", "StateName")
    accounts = dim_account.select("AccountID", "AccountType", "Status", "CustomerID").join(
        owners, "CustomerID", "left"
    )
    branches = bounded_broadcast(dim_branch.select("BranchID", "BranchName"))
    return fact.join(accounts, "AccountID", "left").join(branches, "BranchID", "left").select(
        "TransactionID",
        "TransactionDate",
        "Amount",
        "TransactionType",
        "AccountID",
        "AccountType",
        "Status",
        "CustomerID",
        "CustomerName",
        "CityName",
        "StateName",
        "BranchID",
        "BranchName",
    )
