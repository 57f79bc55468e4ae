"""A tiny hand-made bank: one branch, three customers, six accounts, ten extracted
transaction rows, each planted to exercise one load rule. All names and values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from starledger import contracts as C
from starledger.sources.landing import TransactionExtracts

CSV_HEADER = "transaction_id,account_id,transaction_date,amount,transaction_type,branch_id"


def branches(spark: SparkSession):
    return spark.createDataFrame([(1, "Pusat", "Jl. Satu")], C.BRANCHES.schema)


def customers(spark: SparkSession):
    return spark.createDataFrame(
        [
            (1, "Ana Putri", "jl. mawar 1", 1, 30, "female", "Ana@Example.com"),
            (2, "Budi", "jl. melati 2", 2, 40, "male", "budi@example.com"),
            (3, None, None, None, None, None, None),
        ],
        C.BANK_CUSTOMERS.schema,
    )


def cities(spark: SparkSession):
    return spark.createDataFrame([(1, "Bogor", 1), (2, "Depok", 99)], C.CITIES.schema)


def states(spark: SparkSession):
    return spark.createDataFrame([(1, "jawa barat ")], C.STATES.schema)


def accounts(spark: SparkSession):
    d = dt.date(2020, 1, 1)
    return spark.createDataFrame(
        [
            (10, 1, "saving", Decimal("1000.00"), d, "active"),
            (11, 1, "saving", Decimal("1000.00"), d, "Active "),
            (12, 1, "checking", Decimal("500.00"), d, "active"),
            (13, 2, "saving", Decimal("200.00"), d, "terminated"),
            (14, 99, "saving", Decimal("50.00"), d, "active"),
            (15, 3, "saving", Decimal("70.00"), d, "active"),
        ],
        C.ACCOUNTS.schema,
    )


def extracts(spark: SparkSession) -> TransactionExtracts:
    workbook = spark.createDataFrame(
        [
            ("wb/w1.xlsx", 2, 1, 10, dt.datetime(2024, 1, 18, 9, 0, 0), 300.0, "Deposit", 1),
            ("wb/w1.xlsx", 3, 2, 10, None, 40.0, "Payment", 1),
        ],
        C.TXN_WORKBOOK.schema,
    )
    lines = [
        CSV_HEADER,
        "1,10,18-01-2024 09:00:00,999.00,Deposit,1",
        "3,11,18-01-2024 23:59:59,100.00,Withdrawal,1",
        "4,77,19-01-2024 10:00:00,10.00,Payment,1",
        ",10,19-01-2024 11:00:00,10.00,Payment,1",
    ]
    csv_lines = spark.createDataFrame(
        [("csv/c1.csv", i + 1, line) for i, line in enumerate(lines)], C.TXN_CSV_LINES.schema
    )
    database = spark.createDataFrame(
        [
            (2, 10, "2024-01-19 08:00:00", Decimal("40.00"), "Payment", 1),
            (5, 13, "2024-01-20", Decimal("25.50"), None, 1),
            (6, 10, "2024-01-20 12:00:00", Decimal("5.00"), "Payment", 8),
            (7, 10, "2024-01-20 13:00:00", None, "Payment", 1),
        ],
        C.TXN_DB.schema,
    )
    return TransactionExtracts(workbook, csv_lines, database)


EXPECTED_LOADED = {1: Decimal("300.00"), 3: Decimal("100.00"), 5: Decimal("25.50")}
EXPECTED_REJECTS = sorted(
    [
        ("workbook", "wb/w1.xlsx", 3, "2", "invalid_date"),
        ("csv", "csv/c1.csv", 2, "1", "duplicate"),
        ("csv", "csv/c1.csv", 4, "4", "missing_account"),
        ("csv", "csv/c1.csv", 5, None, "invalid_id"),
        ("database", None, None, "2", "duplicate"),
        ("database", None, None, "6", "missing_branch"),
        ("database", None, None, "7", "invalid_value"),
    ],
    key=str,
)
