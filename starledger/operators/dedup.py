"""Keeping the first copy of each key under an explicit, total order.

The usual ``row_number() over (partition by key order by ...)`` sends every copy of a key to
one task, so a key that holds a large share of the rows stalls the job. Here the winner of each
key is found with an aggregation (``min`` of the ordering struct, which Spark combines on the
map side before the shuffle), and each row learns whether it won through a join on a unique
row identity, which has no hot keys at all. Exact copies still get exactly one winner because
the row identity ends the ordering.

Most keys have one copy, and their rows need neither step. A first pass over the keys alone marks
those with several copies in a compact set (``repeated_key_marks``); rows whose key is not marked
are first copies at once. Only the others are written to the workspace, aggregated and joined, so
nothing that grows with all rows has to be kept in memory or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import stored

ROW_ID = "_row_id"

# Words of 64 marks that the set of repeated keys has at most: about 100 MB when broadcast. One mark
# in eight is set with 17 million repeated keys. With many more, most rows take part in the join.
MARK_WORDS = 2**21


def with_row_id(df: DataFrame) -> DataFrame:
    """Attach a unique row identity.

    Assigned right at the scan, before any shuffle, so it is the same on every evaluation of
    the same input files.
    """
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def first_copies(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """The first row of each ``key`` under ``order``: ``key`` and ``columns`` only.

    One aggregation, without a join, for callers that do not need the other copies. ``order``
    compares ascending with NULLs first; rows that tie on it are told apart by ``columns``.
    """
    kept = [c for c in columns if c not in order]
    first = rows.groupBy(key).agg(F.min(F.struct(*order, *kept)).alias("_first"))
    return first.select(key, *[F.col("_first")[c].alias(c) for c in columns])


def _mark(key: str, words: int) -> tuple[Column, Column]:
    """The word of a key's mark, and its place in the word."""
    mark = F.pmod(F.xxhash64(key), F.lit(64 * words))
    return F.shiftright(mark, 6), F.pmod(mark, F.lit(64)).cast("int")


def repeated_key_marks(rows: DataFrame, key: str, words: int = MARK_WORDS) -> DataFrame:
    """A set of marks that holds every ``key`` of more than one row: ``_word`` and its ``_marks``.

    Other keys may share a mark with one of these. Never more than ``words`` rows.
    """
    return key_marks(rows.groupBy(key).agg(F.count("*").alias("_copies")).where("_copies > 1"), key, words)


def key_marks(rows: DataFrame, key: str, words: int = MARK_WORDS) -> DataFrame:
    """A set of marks that holds every ``key`` of ``rows``: ``_word`` and its ``_marks``."""
    word, place = _mark(key, words)
    marked = rows.select(word.alias("_word"), place.alias("_place"))
    return marked.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_marks"))


def split_by_marks(
    rows: DataFrame, marks: DataFrame, key: str, words: int = MARK_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` is not in the set, and those whose key may be."""
    word, place = _mark(key, words)
    looked_up = rows.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    found = F.coalesce(F.getbit("_marks", place) == 1, F.lit(False))
    return looked_up.where(~found).select(*rows.columns), looked_up.where(found).select(*rows.columns)


def first_copy_flags(
    rows: DataFrame,
    key: str,
    order: list[str],
    flag: str = "_is_first",
    identity: list[str] | None = None,
    competing: Column | None = None,
    words: int = MARK_WORDS,
) -> DataFrame:
    """Add boolean ``flag``: true for the first row of each ``key`` under ``order``.

    ``order`` columns compare ascending with NULLs first. ``identity`` (default ``[ROW_ID]``)
    names columns that together identify a row uniquely; they end the ordering and carry the
    winner back to its row. Only rows where ``competing`` holds can win (the others, such as
    rows without a usable key, keep ``flag`` false and never form a group). ``rows`` are read
    three times: for their keys, for the copies of repeated keys, which are stored, and by the caller.
    """
    identity = identity or [ROW_ID]
    competes = F.lit(True) if competing is None else F.coalesce(competing, F.lit(False))
    word, place = _mark(key, words)
    # Other rows count as one key, NULL: a filter would move into the sources and read each key twice.
    keys = rows.select(F.when(competes, F.col(key)).alias(key))
    marks = F.broadcast(stored(repeated_key_marks(keys, key, words)))
    looked_up = rows.withColumn("_word", F.when(competes, word)).join(marks, "_word", "left")
    contested = F.coalesce(F.getbit("_marks", place) == 1, F.lit(False))

    settled = looked_up.where(~contested).select(*rows.columns, competes.alias(flag))
    # A semi join can run on the sources of ``rows``, before the other columns of a row are made.
    found = (F.when(competes, word) == F.col("_word")) & (F.getbit("_marks", place) == 1)
    contenders = stored(rows.join(marks, found, "left_semi"))
    ordering = F.struct(
        *[F.col(c) for c in order], *[F.col(c).alias(f"_id{i}") for i, c in enumerate(identity)]
    )
    winners = (
        contenders.groupBy(key)
        .agg(F.min(ordering).alias("_winner"))
        .select(
            *[F.col(f"_winner._id{i}").alias(c) for i, c in enumerate(identity)],
            F.lit(True).alias(flag),
        )
    )
    decided = contenders.join(winners, identity, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )
    return settled.unionByName(decided)
