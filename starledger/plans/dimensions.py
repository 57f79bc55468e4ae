"""Dimension loads: branch, account and customer.

Each dimension is a full replacement built from its source: columns are selected, renamed to
the warehouse's PascalCase names and, for customers, joined to city and state names and
upper-cased. The builders here are lazy DataFrames; ``plans.refresh`` validates them against
their contracts (all or nothing) and writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger import contracts as C
from starledger.operators.keys import bounded_broadcast

# Customer columns upper-cased on load (full Unicode rules: ß becomes SS).
UPPER_CASED = ["CustomerName", "Address", "CityName", "StateName", "Gender"]


def dim_branch(branches: DataFrame) -> DataFrame:
    """DimBranch: one row per branch, values unchanged."""
    return branches.select(
        F.col("branch_id").alias("BranchID"),
        F.col("branch_name").alias("BranchName"),
        F.col("branch_location").alias("BranchLocation"),
    )


def dim_account(accounts: DataFrame) -> DataFrame:
    """DimAccount: one row per account, values unchanged (no status filter, no case change)."""
    return accounts.select(
        F.col("account_id").alias("AccountID"),
        F.col("customer_id").alias("CustomerID"),
        F.col("account_type").alias("AccountType"),
        F.col("balance").cast(C.MONEY).alias("Balance"),
        F.col("date_opened").alias("DateOpened"),
        F.col("status").alias("Status"),
    )


def geography(customers: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Customers with ``city_name`` and ``state_name``; a NULL or unknown city nulls both.

    City and state are small lookups; they go out as broadcasts behind a row-count check.
    """
    city = cities.select(
        F.col("city_id").alias("_city_id"), "city_name", F.col("state_id").alias("_city_state")
    ).dropDuplicates(["_city_id"])
    state = states.select(F.col("state_id").alias("_state_id"), "state_name").dropDuplicates(
        ["_state_id"]
    )
    joined = customers.join(
        bounded_broadcast(city, bound=cities.select("city_id")),
        customers["city_id"] == F.col("_city_id"),
        "left",
    )
    joined = joined.join(
        bounded_broadcast(state, bound=states.select("state_id")),
        joined["_city_state"] == F.col("_state_id"),
        "left",
    )
    return joined.drop("_city_id", "_city_state", "_state_id")


def dim_customer(customers: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """DimCustomer: geography attached, five text columns upper-cased, age and email kept."""
    geo = geography(customers, cities, states)
    return geo.select(
        F.col("customer_id").alias("CustomerID"),
        F.upper("customer_name").alias("CustomerName"),
        F.upper("address").alias("Address"),
        F.upper("city_name").alias("CityName"),
        F.upper("state_name").alias("StateName"),
        F.col("age").alias("Age"),
        F.upper("gender").alias("Gender"),
        F.col("email").alias("Email"),
    )
