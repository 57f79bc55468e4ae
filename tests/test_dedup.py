"""First copies: repeated keys are settled by order, single ones without a join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger.operators.dedup import first_copies, first_copy_flags, repeated_key_marks

SCHEMA = "id bigint, key bigint, place int, usable boolean"


def _rows(spark):
    """600 keys of one row, one key of 300 rows, pairs, exact ties and rows that cannot win."""
    rows = [(i, i, 1, True) for i in range(600)]
    rows += [(1000 + i, 7000, 300 - i, True) for i in range(300)]
    rows += [(2000 + i, 8000 + i // 2, None if i % 2 else 5, True) for i in range(40)]
    rows += [(3000, 9000, 1, True), (3001, 9000, 1, True)]
    rows += [(4000, None, 1, False), (4001, None, 1, False), (4002, 5, 0, False), (4003, 9500, 1, None)]
    return spark.createDataFrame(rows, SCHEMA)


def _expected(rows) -> dict[int, bool]:
    best = {}
    for r in rows:
        rank = (r.place is not None, r.place or 0, r.id)
        if r.usable and (r.key not in best or rank < best[r.key]):
            best[r.key] = rank
    return {r.id: bool(r.usable) and best[r.key][2] == r.id for r in rows}


# With one word of 64 marks nearly every key seems repeated, so nearly all rows take the join.
@pytest.mark.parametrize("words", [1, 2**21])
def test_flags_match_a_plain_loop(spark, words):
    df = _rows(spark)
    flagged = first_copy_flags(
        df, "key", ["place"], identity=["id"], competing=F.col("usable"), words=words
    )
    assert flagged.columns == [*df.columns, "_is_first"]
    result = [(r.id, r._is_first) for r in flagged.collect()]
    assert len(result) == df.count()
    assert dict(result) == _expected(df.collect())


def test_only_repeated_keys_are_marked(spark):
    df = _rows(spark).where("usable")
    marks = repeated_key_marks(df, "key").agg(F.sum(F.bit_count("_marks"))).first()[0]
    assert marks == 22
    assert repeated_key_marks(df, "key", words=4).count() <= 4


def test_first_copies_return_one_row_a_key(spark):
    df = _rows(spark).where("usable")
    firsts = first_copies(df, "key", ["place"], ["id", "place"])
    assert firsts.columns == ["key", "id", "place"]
    expected = {i for i, first in _expected(df.collect()).items() if first}
    assert {r.id for r in firsts.collect()} == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert first_copy_flags(empty, "key", ["place"], identity=["id"]).count() == 0
    assert first_copies(empty, "key", ["place"], ["id"]).count() == 0
