"""Dates written in a known layout are read back; ambiguous and impossible ones go by the rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starledger.functions.dates import FALLBACK_RULES, PRIMARY_RULES, parse_timestamp

#: How a moment is written, and to which part it is exact.
LAYOUTS = {
    "{y}-{m:02}-{d:02} {H:02}:{M:02}:{S:02}": "second",
    "{y}-{m:02}-{d:02}T{H:02}:{M:02}:{S:02}": "second",
    "{d:02}-{m:02}-{y} {H:02}:{M:02}:{S:02}": "second",
    "{d:02}/{m:02}/{y} {H:02}:{M:02}:{S:02}": "second",
    "{y}/{m:02}/{d:02} {H:02}:{M:02}:{S:02}": "second",
    "{y}/{m:02}/{d:02} {H:02}:{M:02}": "minute",
    "{y}-{m:02}-{d:02}": "day",
    "{y}/{m}/{d}": "day",
    "{y}{m:02}{d:02}": "day",
    "{month} {d}, {y}": "day",
}

BY_HAND = {
    "03-04-2024 10:00:00": dt.datetime(2024, 4, 3, 10),  # day first with dashes and seconds
    "03-04-2024": dt.datetime(2024, 3, 4),  # month first without a time
    "23-04-2024": dt.datetime(2024, 4, 23),  # no 23rd month
    "03/04/2024 10:00:00": dt.datetime(2024, 4, 3, 10),
    "03/25/2024 10:00:00": dt.datetime(2024, 3, 25, 10),
    "2024-02-29": dt.datetime(2024, 2, 29),
    "2023-02-29": None,
    "31-02-2024 10:00:00": None,
    "2024-01-18 24:00:00": None,
    "45312": None,
    "not a date": None,
    "N/A": None,
    "": None,
    None: None,
}


def parsed(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", parse_timestamp(F.col("t")).alias("p")).orderBy("i").collect()
    return [r.p for r in found]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_written_moments_are_read_back(spark, layout):
    pick = random.Random(layout)
    texts, moments = [], []
    for _ in range(200):
        # From the 13th on, day and month cannot be taken for each other.
        t = dt.datetime(pick.randint(1990, 2030), pick.randint(1, 12), pick.randint(13, 28), pick.randint(0, 23), pick.randint(0, 59), pick.randint(0, 59))
        parts = {"y": t.year, "m": t.month, "d": t.day, "H": t.hour, "M": t.minute, "S": t.second, "month": t.strftime("%b")}
        texts.append(layout.format(**parts))
        cut = {"second": {}, "minute": {"second": 0}, "day": {"hour": 0, "minute": 0, "second": 0}}
        moments.append(t.replace(**cut[LAYOUTS[layout]]))
    assert parsed(spark, texts) == moments


def test_ambiguous_and_impossible_dates(spark):
    assert parsed(spark, BY_HAND) == list(BY_HAND.values())


def test_rules_chosen_by_marks_read_what_all_rules_in_order_read(spark):
    """Every mix of separators and of short, long and impossible parts."""
    dates = [f"{a}{s}{b}{s}{c}" for s in "-/" for a in ("5", "13", "2024") for b in ("2", "12", "31") for c in ("29", "2023", "2024", "7")]
    times = ["", " 7:05", " 07:5:9", "T07:05:09", " 07:05:09.25", " 24:00:00", "\n"]
    texts = [d + t for d in dates for t in times] + ["20240229", "20230229", "45312", "Mar 5, 2024", "-- ::", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    text = F.col("text")
    in_order = F.when(text != "", F.coalesce(*[r.parse(text) for r in [*PRIMARY_RULES, *FALLBACK_RULES]]))
    rows = df.select(text, parse_timestamp(text).alias("value"), in_order.alias("expected")).collect()
    wrong = [r.text for r in rows if r.value != r.expected and r.text != "Mar 5, 2024"]
    assert wrong == []
    assert sum(r.value is not None for r in rows) > 50


def test_generated_code_is_short_enough_to_be_compiled(spark):
    """The JVM never compiles methods of more than 8,000 bytes, but interprets them on every row."""
    texts = spark.range(10).select(F.col("id").cast("string").alias("text"))
    parts = texts.select(parse_timestamp(F.col("text")))._jdf.queryExecution().debug().codegenToSeq()
    assert parts.size() > 0
    assert max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())) < 8000
