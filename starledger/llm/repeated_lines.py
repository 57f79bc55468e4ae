"""Removal of line runs that documents repeat, found by prefix doubling over line sequences.

Every document is a sequence of its non-blank lines, and every line starts a suffix of it.
Suffixes that begin with the same 1, 2, 4, ... lines form intervals of the suffix array; each
round doubles the common prefix by pairing a suffix's interval with that of the suffix as many
lines further on. A suffix whose interval holds nothing else drops out, so rounds shrink to what
is really repeated. Only the intervals are needed, not the order of suffixes, so a round is two
joins and an aggregation, with no global sort.

A run of lines counts from ``min_words`` words. The shortest such run from every line onwards
and up to every line is named by the two intervals that cover it; all runs named alike are
copies, and together they make up the maximal repeated runs. The first copy stays, in order of
document id and line, and the lines of later copies are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.tables import fresh_name
from starledger.session import materialize

MIN_WORDS = 50
LINES_AT_ONCE = 200_000


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines that have ``min_words`` words from each line on, and up to each line; 0 for none."""
    total = np.concatenate([[0], np.cumsum(words)])
    n = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + min_words, side="left")
    start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    return np.where(end <= len(words), end - n, 0), np.where(start >= 0, n + 1 - start, 0)


def _lines(min_words: int):
    columns = ["row", "at", "line", "ahead", "behind"]

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, size = [], 0
            for row, doc, text in batch.itertuples(index=False):
                found = [line for raw in text.encode().split(b"\n") if (line := raw.strip())]
                words = np.fromiter((len(line.split()) for line in found), np.int64, len(found))
                if words.sum() < min_words:
                    continue
                names = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
                ahead, behind = shortest_runs(words, min_words)
                ids = np.full(len(found), row), np.arange(len(found))
                part = pd.DataFrame(dict(zip(columns, [*ids, names.view(np.int64), ahead, behind])))
                part["doc"] = pd.array([None if pd.isna(doc) else int(doc)] * len(found), "Int64")
                parts.append(part)
                size += len(found)
                if size >= LINES_AT_ONCE:
                    yield pd.concat(parts)
                    parts, size = [], 0
            if parts:
                yield pd.concat(parts)

    return lines


def repeated_runs(docs: DataFrame, row: Column, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, start, end): runs of non-blank lines, by number, that have an earlier copy.

    ``row`` names the rows of ``docs`` (doc_id, text) by a number; rows of one number count once.
    """
    texts = docs.select(row.alias("row"), docs["doc_id"].cast("long").alias("doc"), "text")
    lines = texts.where("text is not null").mapInPandas(
        _lines(min_words), "row long, at long, line long, ahead long, behind long, doc long"
    )
    lines = materialize(lines)
    common = lines.groupBy("line").count().where("count > 1").select("line")
    suffixes = materialize(lines.join(common, "line").withColumnRenamed("line", "name").distinct())
    longest = suffixes.agg(F.max(F.greatest("ahead", "behind"))).first()[0] or 0

    runs = (
        suffixes.where("ahead > 0")
        .select("row", "doc", F.col("at").alias("start"), F.col("ahead").alias("size"))
        .unionAll(
            suffixes.where("behind > 0").select(
                "row", "doc", F.expr("at - behind + 1").alias("start"), F.col("behind").alias("size")
            )
        )
        .distinct()
    )
    interval = suffixes.select("row", "at", "name")
    named, reach = None, 1
    while reach <= longest:
        covered = runs.where(f"size >= {reach} and size < {2 * reach}")
        second = interval.select("row", F.col("at").alias("at2"), F.col("name").alias("name2"))
        covered = (
            covered.join(interval.withColumnRenamed("at", "start"), ["row", "start"])
            .withColumn("at2", F.expr(f"start + size - {reach}"))
            .join(second, ["row", "at2"])
            .select("row", "doc", "start", "size", "name", "name2")
        )
        named = covered if named is None else named.unionAll(covered)
        if 2 * reach > longest:
            break
        pairs = interval.join(second.withColumn("at", F.expr(f"at2 - {reach}")), ["row", "at"])
        again = pairs.groupBy("name", "name2").count().where("count > 1").drop("count")
        interval = materialize(
            pairs.join(again, ["name", "name2"]).select(
                "row", "at", F.xxhash64("name", "name2").alias("name")
            )
        )
        reach *= 2
    if named is None:
        named = runs.withColumns({"name": F.lit(0), "name2": F.lit(0)})

    place = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "row", "start")
    named = materialize(named.withColumn("place", place))
    first = named.groupBy("size", "name", "name2").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    later = named.join(first.where("copies > 1"), ["size", "name", "name2"]).where("place > first")
    # A copy that overlaps the first one loses only what lies behind it.
    behind_first = F.when(
        F.col("first.row") == F.col("row"), F.greatest("start", F.expr("first.start + size"))
    ).otherwise(F.col("start"))
    return later.select("row", behind_first.alias("start"), F.expr("start + size").alias("end"))


def _without_runs(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, runs):
        if found is None or not len(found):
            rows.append((text, 0))
            continue
        gone = {at for run in found for at in range(run["start"], run["end"])}
        kept, number = [], 0
        for line in text.split("\n"):
            if line.encode().strip():
                number += 1
                if number - 1 in gone:
                    continue
            kept.append(line)
        rows.append(("\n".join(kept) if number > len(gone) else "", len(gone)))
    return pd.DataFrame(rows, columns=["text", "n_removed"])


def without_repeated_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, count_column: str = "n_removed"
) -> DataFrame:
    """``docs`` with the lines of later copies deleted from ``text``, and their number.

    Lines are compared without ASCII white space at their ends. Blank lines and texts that are
    null stay; a text that loses all its lines becomes empty. Rows with the same ``doc_id`` and text are
    one document and stay alike. Documents without an id come last in the order of copies. If
    ``docs`` has ``count_column``, it is replaced.
    """
    name = fresh_name(docs, "row_key")
    key = F.xxhash64(docs["doc_id"], docs["text"])
    runs = (
        repeated_runs(docs, key, min_words)
        .distinct()
        .groupBy(F.col("row").alias(name))
        .agg(F.collect_list(F.struct("start", "end")).alias(f"{name}_runs"))
    )
    cut = fresh_name(docs, "without_runs")
    return (
        docs.withColumn(name, key)
        .join(runs, name, "left")
        .withColumn(cut, F.pandas_udf(_without_runs, "text string, n_removed int")("text", f"{name}_runs"))
        .withColumns({"text": F.col(cut)["text"], count_column: F.col(cut)["n_removed"]})
        .drop(name, f"{name}_runs", cut)
    )
