"""The CSV line parser agrees with Python's csv module on generated lines (quoted fields with
commas, empty fields, missing-value tokens, CR endings, wrong field counts)."""

from __future__ import annotations

import csv
import random

from starledger.functions.values import NULL_TOKENS
from starledger.sources.csv_extract import parse_csv_lines

HEADER = "transaction_id,account_id,transaction_date,amount,transaction_type,branch_id"


def _field(rng: random.Random) -> str:
    choice = rng.random()
    if choice < 0.15:
        return ""
    if choice < 0.25:
        return rng.choice(["NA", "N/A", "null", "NULL", "NaN", "None", "na", " NA"])
    if choice < 0.45:
        return '"' + rng.choice(["1,250.00", "Payment, batch", "x", "", "a,b,c"]) + '"'
    return rng.choice(["7000000000123", "12.5", "Deposit ", "18-01-2024 09:00:00", "-3", " x "])


def _expected(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    fields = next(csv.reader([text]))
    if len(fields) != 6:
        return (True, [None] * 6)
    return (False, [None if f in NULL_TOKENS else f for f in fields])


def test_generated_lines_match_python_csv(spark):
    rng = random.Random(7)
    lines = [HEADER]
    for _ in range(3000):
        n = rng.choice([6, 6, 6, 6, 4, 5, 7])
        line = ",".join(_field(rng) for _ in range(n))
        lines.append(line + ("\r" if rng.random() < 0.3 else ""))
    lines.append("")
    staged = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string"
    )
    got = {
        r["line_no"]: (r["corrupt"], [r[c] for c in HEADER.split(",")])
        for r in parse_csv_lines(staged).collect()
    }
    for i, line in enumerate(lines[1:], start=2):
        want = _expected(line)
        if want is None:
            assert i not in got
        else:
            assert got[i] == want, (line, got[i], want)


def test_quotes_inside_fields(spark):
    fields = {
        'Fee "late"': 'Fee "late"',
        '"a ""b"" c"': 'a ""b"" c',
        'Pay"a,b"x': 'Pay"a,b"x',
        '"a" ': '"a" ',
        '"never, closed': None,  # takes the rest of the line with it
    }
    lines = [("f.csv", i, f"1,2,3,4,{field},6") for i, field in enumerate(fields, 2)]
    staged = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = [r.transaction_type for r in parse_csv_lines(staged).orderBy("line_no").collect()]
    assert got == list(fields.values())
