"""Date rules, value coercion and text helpers, checked on small hand-written inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starledger.functions.dates import parse_rule, parse_timestamp
from starledger.functions.text import like_to_regex, name_contains, pascal_case, warehouse_equals
from starledger.functions.values import (
    double_to_money,
    double_to_text,
    null_tokens,
    text_to_money,
    to_whole_number,
)

T = dt.datetime

DATE_CASES = [
    (None, None, "missing"),
    ("", None, "missing"),
    ("09-03-2023 07:05:00", T(2023, 3, 9, 7, 5), "dd-MM-yyyy HH:mm:ss"),
    ("2023-03-09 07:05:00", T(2023, 3, 9, 7, 5), "yyyy-MM-dd HH:mm:ss"),
    ("2023-03-09", T(2023, 3, 9), "yyyy-MM-dd"),
    ("09/03/2023 07:05:00", T(2023, 3, 9, 7, 5), "dd/MM/yyyy HH:mm:ss"),
    ("03/25/2023 07:05:00", T(2023, 3, 25, 7, 5), "MM/dd/yyyy HH:mm:ss"),
    ("2023-03-09T07:05:00", T(2023, 3, 9, 7, 5), "fallback"),
    ("2023-03-09 07:05:00.123", T(2023, 3, 9, 7, 5, 0, 123000), "fallback"),
    ("9-3-2023 7:05:00", T(2023, 9, 3, 7, 5), "fallback"),
    ("09-03-2023", T(2023, 9, 3), "fallback"),
    ("09/03/2023", T(2023, 9, 3), "fallback"),
    ("25-03-2023", T(2023, 3, 25), "fallback"),
    ("25/03/2023", T(2023, 3, 25), "fallback"),
    ("2023/03/09", T(2023, 3, 9), "fallback"),
    ("20230309", T(2023, 3, 9), "fallback"),
    ("Mar 9, 2023", T(2023, 3, 9), "fallback"),
    ("31-02-2023 00:00:00", None, "unparsed"),
    ("junk", None, "unparsed"),
    ("45312", None, "unparsed"),
    ("2024-01-05\r", None, "unparsed"),
    ("2024-01-05\n", None, "unparsed"),
    ("05-01-2024 10:00:00\n", None, "unparsed"),
    ("Mar 9, 2023\n", None, "unparsed"),
    ("2023-13-01", None, "unparsed"),
    ("2023-03-09 24:00:00", None, "unparsed"),
]


def test_date_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in DATE_CASES], "raw string")
    got = {
        r["raw"]: (r["parsed"], r["rule"])
        for r in df.select(
            "raw", parse_timestamp(F.col("raw")).alias("parsed"), parse_rule(F.col("raw")).alias("rule")
        ).collect()
    }
    for raw, parsed, rule in DATE_CASES:
        assert got[raw] == (parsed, rule), raw


def test_fallback_list_can_be_replaced(spark):
    from starledger.functions.dates import DateRule

    day_first_dots = DateRule("d.M.yyyy", r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", "$3-$2-$1 0:0:0")
    df = spark.createDataFrame([("9.3.2023",), ("2023/03/09",), ("2023-03-09",)], "raw string")
    rows = df.select(parse_timestamp(F.col("raw"), [day_first_dots]).alias("p")).collect()
    assert [r["p"] for r in rows] == [T(2023, 3, 9), None, T(2023, 3, 9)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("7000000000123", 7000000000123),
        ("7000000000123.0", 7000000000123),
        ("-5", -5),
        ("12.5", None),
        ("1,2", None),
        (" 12", None),
        ("12.00", None),
        ("99999999999999999999", None),
        (None, None),
    ],
)
def test_whole_numbers(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(to_whole_number(F.col("t"))).first()
    assert row[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1250", Decimal("1250.00")),
        ("2.675", Decimal("2.68")),
        ("-2.675", Decimal("-2.68")),
        ("2.674999", Decimal("2.67")),
        ("0.005", Decimal("0.01")),
        ("1,250.00", None),
        ("9999999999999.99", Decimal("9999999999999.99")),
        ("9999999999999.995", None),
        ("125000000000000.00", None),
        ("abc", None),
        (".5", None),
        (None, None),
    ],
)
def test_text_to_money(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(text_to_money(F.col("t"))).first()
    assert row[0] == expected


def test_double_to_money_and_text(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (1.25e14,), (None,), (104.15,)], "d double")
    rows = df.select(double_to_money(F.col("d")).alias("m"), double_to_text(F.col("d")).alias("t")).collect()
    assert [r["m"] for r in rows] == [Decimal("2.68"), Decimal("-2.68"), None, None, Decimal("104.15")]
    assert [r["t"] for r in rows] == ["2.68", "-2.68", "125000000000000.00", None, "104.15"]


def test_null_tokens(spark):
    values = ["", "NA", "N/A", "null", "NULL", "NaN", "None", "na", " NA", "x"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(null_tokens(F.col("t"))).collect()]
    assert got == [None] * 7 + ["na", " NA", "x"]


def test_warehouse_equality(spark):
    values = ["active", "Active", "ACTIVE", "active ", " active", "dormant", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(warehouse_equals(F.col("s"), "active")).collect()]
    assert got == [True, True, True, True, False, False, None]


def test_like_patterns(spark):
    names = ["Maria Ilse", "MARIA", "anita", "a_i", "Ada\\Li", None, "abi", "axi"]
    df = spark.createDataFrame([(n,) for n in names], "n string")

    def matches(pattern, brackets=True):
        return {
            r[0] for r in df.where(name_contains(F.col("n"), pattern, brackets)).collect()
        }

    assert matches("a_i") == {"Maria Ilse", "MARIA", "anita", "a_i", "abi", "axi"}
    assert matches("") == set(n for n in names if n is not None)
    assert matches(None) == set()
    assert matches("a[bx]i") == {"abi", "axi"}
    assert matches("a\\l") == {"Ada\\Li"}
    assert matches("%ria%") == {"Maria Ilse", "MARIA"}
    assert like_to_regex("50%").endswith("50.*")


def test_pascal_case():
    assert pascal_case("customer_id") == "CustomerID"
    assert pascal_case("city_id") == "CityID"
    assert pascal_case("address") == "Address"
    assert pascal_case("transaction_date") == "TransactionDate"


def test_full_unicode_upper(spark):
    df = spark.createDataFrame([("straße ıi é",)], "s string")
    assert df.select(F.upper("s")).first()[0] == "STRASSE II É"
