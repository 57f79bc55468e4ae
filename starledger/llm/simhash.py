"""Near-duplicate documents by SimHash fingerprints, found through a covering code.

A fingerprint sums up a text's word shingles in 64 bits; documents whose fingerprints differ in
few bits are near copies. To find such pairs without comparing all, each 32-bit half is sent to
anchors: the words of the perfect [31, 26] Hamming code, each with both values of the spare bit.
Every half lies within one bit of exactly one anchor, its home. Two fingerprints with at most
three differing bits have a half with at most one, so the home of one is an anchor within the
code's radius plus that one bit of the other. Each fingerprint goes to all those anchors (34
at most), and is compared there with the fingerprints at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.components import connected_components
from starledger.llm.grouped import spanning_links, whole_groups
from starledger.llm.tables import fresh_name
from starledger.session import materialize

#: The anchors reach pairs with at most this many differing bits.
MAX_DISTANCE = 3
SEED = 42
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text, as an unsigned number; 0 if it has no words.

    Words are runs without ASCII white space after lower-casing A-Z; a text with fewer words
    than a shingle counts as one shingle. Repeated shingles count repeatedly.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(width)))),
        np.uint64,
        len(words) - width + 1,
    )
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):  # bounds the unpacked bits of a very long text
        part = hashes[start : start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text, shingle_words: int = 3):
    """Column of fingerprints as signed 64-bit numbers, for a text column."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return prints(text)


# Syndrome bit j of a 31-bit word is the parity of the bits whose position (from 1) has bit j.
_CHECKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)]
_SPARE = np.uint64(1 << 31)


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, at home) for 32-bit numbers: the anchors of all numbers within one bit."""
    syndrome = np.zeros(len(halves), np.int64)
    for j, mask in enumerate(_CHECKS):
        syndrome |= (np.bitwise_count(halves & np.uint64(mask)).astype(np.int64) & 1) << j
    bit = np.concatenate([[0], 1 << np.arange(31)]).astype(np.uint64)
    home = halves ^ bit[syndrome]
    every = np.arange(len(halves))
    rows, found, at_home = [every, every], [home, home ^ _SPARE], [every >= 0, every < 0]
    for first in range(1, 32):
        second = syndrome ^ first
        own = np.flatnonzero((syndrome > 0) & (first < second))  # each pair of flips once
        rows.append(own)
        found.append(halves[own] ^ bit[first] ^ bit[second[own]])
        at_home.append(np.zeros(len(own), bool))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(at_home)


def _send_to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for half, shift in enumerate((0, 32)):
            row, anchor, home = anchors(prints >> np.uint64(shift) & np.uint64(0xFFFFFFFF))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((anchor | np.uint64(half << 32)).view(np.int64)),
                    pa.array(prints[row].view(np.int64)),
                    pa.array(home),
                ],
                names=["anchor", "print", "home"],
            )


def _compare_at_anchors(max_distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            keys = table.column("anchor").to_numpy()
            prints = table.column("print").to_numpy()
            homes = np.flatnonzero(table.column("home").to_numpy())
            start = np.searchsorted(keys, keys[homes], side="left")
            size = np.searchsorted(keys, keys[homes], side="right") - start
            homes, start, size = (x[size > 1] for x in (homes, start, size))
            ends = np.cumsum(size)
            left, right = [], []
            low = 0
            while low < len(homes):  # a bounded number of comparisons at a time
                done = ends[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE)))
                n = size[low:high]
                at = np.repeat(start[low:high] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                a, b = np.repeat(prints[homes[low:high]], n), prints[at]
                near = (a != b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
                a, b = spanning_links(a[near], b[near])
                left.append(a)
                right.append(b)
                low = high
            if left:
                a, b = spanning_links(np.concatenate(left), np.concatenate(right))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return compare


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has distinct fingerprints in column ``print``. Chains of links stand for the
    links of a dense group, so n near fingerprints give about n links, not n squared.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors cover distances up to {MAX_DISTANCE}, not {max_distance}")
    sent = prints.select("print").mapInArrow(
        _send_to_anchors, "anchor long, print long, home boolean"
    )
    return (
        sent.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare_at_anchors(max_distance), "a long, b long")
    )


def _row_key(docs: DataFrame, id_column: str, text_column: str):
    return F.xxhash64(docs[id_column], docs[text_column])


def _fingerprinted(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """(id, key, print) of each row, and (print, least) where ``least`` is the row of the
    fingerprint's group that comes first: with an id before without, by id, then by key."""
    rows = materialize(
        docs.select(
            docs[id_column].alias("id"),
            _row_key(docs, id_column, text_column).alias("key"),
            fingerprint_column(docs[text_column], shingle_words).alias("print"),
        )
    )
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    firsts = materialize(rows.groupBy("print").agg(F.min(row).alias("first")))
    links = near_fingerprints(firsts.select("print"), max_distance)
    groups = connected_components(links, "a", "b")
    named = firsts.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    return rows, named.join(least, "component").select("print", "least")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(id, fingerprint, component_id): each row's near-duplicate group.

    ``fingerprint`` is 16 hexadecimal digits, ``component_id`` the smallest id in the group.
    Texts that are null, empty or blank have fingerprint zero and form a group like any other.
    Repeated rows are returned as often as they occur; null ids are kept but never name a group
    that has another id. Other columns of ``docs`` are ignored.
    """
    rows, named = _fingerprinted(docs, id_column, text_column, shingle_words, max_distance)
    return rows.join(named, "print").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("least.id").alias("component_id"),
    )


def keep_one_of_each_group(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``docs`` without near copies: of each group, the row with the smallest id stays.

    Exactly one row stays, also where rows are repeated or ids are null. Columns are those of
    ``docs``.
    """
    _, named = _fingerprinted(docs, id_column, text_column, shingle_words, max_distance)
    kept = named.select(F.col("least.key").alias("kept_key")).distinct()
    key = fresh_name(docs, "row_key")
    keyed = docs.withColumn(key, _row_key(docs, id_column, text_column))
    return (
        keyed.join(kept, keyed[key] == kept["kept_key"], "left_semi").dropDuplicates([key]).drop(key)
    )
