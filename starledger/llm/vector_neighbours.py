"""Near-duplicate vectors: every link among the vectors of a label.

Equal vectors are merged first. The rest of each label is dealt over blocks, and every two blocks
are compared in full by one task, so no link is left to chance. A pair of blocks reports how many
links each vector has in it, and only as many links as keep connected what it found connected; a
dense group thus never writes out its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.components import connected_components
from starledger.llm.grouped import spanning_links, whole_groups
from starledger.session import materialize

COMPARED = 1_000_000  # cosines held at once


def unit_rows(packed: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed 32-bit vectors of one length as rows of length one, in double precision."""
    values = packed.to_pylist()
    rows = np.frombuffer(b"".join(values), np.float32).reshape(len(values), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, part, packed): label and length as ``part``; null for vectors that link to none."""
    for batch in batches:
        parts, packed = [], []
        for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector").to_pylist()):
            usable = label is not None and vector and None not in vector
            row = np.array(vector, np.float32) if usable else np.zeros(0, np.float32)
            usable = usable and np.isfinite(row).all() and row.any()
            parts.append(f"{label}/{len(row)}" if usable else None)
            packed.append((row + np.float32(0)).tobytes() if usable else None)  # no minus zero
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(parts, pa.string()), pa.array(packed, pa.binary())],
            names=["vec_id", "part", "packed"],
        )


def _block_pairs(classes: DataFrame) -> DataFrame:
    """(pair, side, id, copies, packed): every two blocks of a part under one ``pair``.

    ``side`` tells the two blocks apart as 1 and 2; it is 0 for a block that meets itself. Blocks
    and their number both grow with the root of the part's size.
    """
    sizes = classes.groupBy("part").agg(F.ceil(F.sqrt(F.count("*")) / 8).cast("int").alias("blocks"))
    met = (
        classes.join(sizes, "part")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    pair = F.xxhash64("part", F.least("block", "other"), F.greatest("block", "other"))
    return met.select(pair.alias("pair"), side.alias("side"), "id", "copies", "packed")


def links_between(
    ids: np.ndarray, copies: np.ndarray, sides: np.ndarray, units: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies of each vector on the other side, and the first vector it is connected with."""
    left, right = np.flatnonzero(sides != 2), np.flatnonzero(sides != 1)
    every = np.arange(len(ids))
    links, root = np.zeros(len(ids), np.int64), every.copy()
    step = max(1, COMPARED // max(1, len(right)))
    for at in range(0, len(left), step):
        a, b = np.nonzero(units[left[at : at + step]] @ units[right].T >= threshold)
        a, b = left[at + a], right[b]
        a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
        np.add.at(links, a, copies[b])
        if sides[0]:  # a block that meets itself names each link from both ends already
            np.add.at(links, b, copies[a])
        # One link of each vector connects most of a dense group; few others are left to follow.
        for some in (np.flatnonzero(np.diff(a, prepend=-1)), slice(None)):
            apart = root[a[some]] != root[b[some]]
            if apart.any():
                moved, low = spanning_links(
                    np.concatenate([every, a[some][apart]]), np.concatenate([root, b[some][apart]])
                )
                root[moved] = low
    return links, root


def _compare(threshold: float) -> Callable:
    """(id, other, links) of each vector that has links in a pair of blocks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair", 20_000):
            pairs, sides = table.column("pair").to_numpy(), table.column("side").to_numpy()
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(pairs)) + 1), len(pairs)]
            for a, b in zip(starts, starts[1:]):
                units = unit_rows(table.column("packed").slice(a, b - a))
                links, root = links_between(ids[a:b], copies[a:b], sides[a:b], units, threshold)
                has = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a:b][has]), pa.array(ids[a:b][root[has]]), pa.array(links[has])],
                    names=["id", "other", "links"],
                )

    return compare


def linked_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept): near duplicates among vectors with equal labels.

    Two vectors are linked if their cosine is ``threshold`` or more. ``n_links`` counts the other
    rows linked with a row, ``component_id`` is the smallest id reachable by links, and ``kept``
    marks the row that has it. Vectors that are null, empty or zero, or have null or non-finite
    components, and rows without a label are linked with nothing. Repeated rows count as
    separate vectors. Other columns are ignored.
    """
    rows = materialize(
        vectors.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(label_column).cast("string").alias("label"),
            F.col(vector_column).cast("array<float>").alias("vector"),
        ).mapInArrow(_pack, "vec_id long, part string, packed binary")
    )
    grouped = rows.where("part is not null").groupBy("part", "packed")
    classes = materialize(grouped.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).where("id is not null"))
    found = materialize(
        _block_pairs(classes)
        .repartition("pair")
        .sortWithinPartitions("pair")
        .mapInArrow(_compare(threshold), "id long, other long, links long")
    )
    components = connected_components(found, "id", "other")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (
        classes.join(components, F.col("node") == F.col("id"), "left")
        .join(links, "id", "left")
        .select(
            "part",
            "packed",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(result, ["part", "packed"], "left").select(
        F.col("vec_id").alias(id_column),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
