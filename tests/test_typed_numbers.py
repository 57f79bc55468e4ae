"""Numbers that extracted rows carry as numbers equal what their plain text reads as."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import fixture_bank as B
from starledger import contracts as C
from starledger.operators.union import TYPED_NUMBERS, extracted_rows, text_numbers
from starledger.plans import fact as FT
from starledger.sources.landing import TransactionExtracts

AMOUNTS = [2.675, -0.005, 0.0, 1.25e14, 1e19, 1e25, -1e40, float("nan"), float("inf"), None]


def _extracts(spark) -> TransactionExtracts:
    day, given = dt.datetime(2024, 1, 18), B.extracts(spark)
    workbook = [("wb/a.xlsx", i + 2, i - 3, None if i == 1 else 10, day, a, "Deposit", 1) for i, a in enumerate(AMOUNTS)]
    database = [
        (-7, None, "2024-01-19", Decimal("-0.01"), "Payment", 1),
        (None, 10, "2024-01-19", Decimal("9999999999999.99"), "Payment", None),
    ]
    return TransactionExtracts(
        given.workbook.union(spark.createDataFrame(workbook, C.TXN_WORKBOOK.schema)),
        given.csv_lines,
        given.database.union(spark.createDataFrame(database, C.TXN_DB.schema)),
    )


def test_numbers_equal_those_read_from_text(spark):
    rows = extracted_rows(_extracts(spark))
    typed = rows.select("source", "transaction_id", *TYPED_NUMBERS)
    read = rows.drop(*TYPED_NUMBERS).select("source", "transaction_id", *text_numbers())
    assert sorted(map(str, typed.collect())) == sorted(map(str, read.collect()))


def test_transform_keeps_one_row_of_each_valid_id(spark):
    # Accounts and branches are not looked up here, so 4 and 6 stay.
    assert sorted(r["TransactionID"] for r in FT.transform(B.extracts(spark)).collect()) == [1, 3, 4, 5, 6]
