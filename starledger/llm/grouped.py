"""Helpers for tasks that read sorted rows in batches with numpy.

A partition sorted by a key arrives as Arrow batches that may cut a key's rows in two.
``whole_groups`` joins batches so that each yielded piece holds every row of its keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_ROWS = 200_000


def whole_groups(
    batches: Iterator[pa.RecordBatch], key: str, rows: int = PIECE_ROWS
) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never part the rows of one ``key``.

    A key with more rows than that comes as one larger table.
    """
    held: list[pa.RecordBatch] = []
    count, wanted = 0, rows
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < wanted:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        count = table.num_rows - cut
        wanted = max(rows, 2 * count)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep connected what the given links connect: each node to its smallest.

    Returns (node, smallest node reachable) for all nodes but the smallest ones, so a dense
    group of n nodes gives n - 1 links instead of one for every pair.
    """
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = index[: len(left)], index[len(left) :]
    root = np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (nearer := root[root]).tolist() != root.tolist():
            root = nearer
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]
