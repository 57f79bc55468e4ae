"""Packing tokens of documents into training sequences of fixed length, online and with few cuts.

Each task reads its documents once and keeps a fixed number of windows open. Full windows' worth of
a long document become sequences of their own; what is left goes to the open window that it fills
best. When none has room, the fullest window is topped up with the start of the piece and leaves.
Windows still open at the end are merged in the same way, by groups of tasks, until one task is
left, which cuts the last tokens into sequences whose lengths are powers of two. So memory is
bounded by the number of open windows, and no sequence has more than ``slack`` tokens of padding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.byte_words import ByteEncoder
from starledger.llm.tables import written

TASKS_MERGED = 64
BYTES_AT_ONCE = 4_000_000
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("tokens", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("task", pa.int32()),
        ("open", pa.bool_()),
    ]
)
SPARK_TYPES = (
    "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long, task int, open boolean"
)


class Packer:
    """Open windows of one task, and the pieces of windows that left.

    A piece is (doc_id, start, ids, doc_tokens). Sequence ids count from ``task << 32`` within the
    merging round given by ``level``, so tasks and rounds never share one.
    """

    def __init__(self, task: int, length: int, windows: int, slack: int, level: int = 0):
        self.task, self.length, self.windows, self.slack = task, length, windows, slack
        self.next_id = level << 56 | task << 32
        self.open: list[tuple[int, int, list]] = []  # (room, age, pieces), least room first
        self.rows: list[tuple] = []
        self.size = 0

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.length:
            self._leave([(doc_id, start, ids[: self.length], doc_tokens)])
            start, ids = start + self.length, ids[self.length :]
        if not len(ids):
            return
        at = bisect_left(self.open, (len(ids),))
        if at == len(self.open) and len(self.open) == self.windows:
            room, _, pieces = self.open.pop(0)
            if room > self.slack:
                pieces.append((doc_id, start, ids[:room], doc_tokens))
                start, ids = start + room, ids[room:]
            self._leave(pieces)
            at = bisect_left(self.open, (len(ids),))
        room, age, pieces = self.open.pop(at) if at < len(self.open) else (self.length, self.next_id, [])
        self.next_id += not pieces
        pieces.append((doc_id, start, ids, doc_tokens))
        if room == len(ids):
            self._leave(pieces)
        else:
            insort(self.open, (room - len(ids), age, pieces))

    def _leave(self, pieces: list, open: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            raw = ids.tobytes()
            self.rows.append((doc_id, start, raw, doc_tokens, self.next_id, offset, self.task, open))
            offset += len(ids)
            self.size += len(raw)
        self.next_id += 1

    def hand_over(self) -> None:
        """Let open windows go as they are, to be merged with those of other tasks."""
        for _, _, pieces in self.open:
            self._leave(pieces, open=True)
        self.open = []

    def finish(self) -> None:
        """Cut what the open windows hold into full sequences, the rest into powers of two."""
        pieces = [piece for window in self.open for piece in window[2]]
        left = sum(len(piece[2]) for piece in pieces)
        self.open, sequence, room = [], [], 0
        for doc_id, start, ids, doc_tokens in pieces:
            while len(ids):
                if not room:
                    room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
                    left -= room
                part, ids = ids[:room], ids[room:]
                sequence.append((doc_id, start, part, doc_tokens))
                start, room = start + len(part), room - len(part)
                if not room:
                    self._leave(sequence)
                    sequence = []

    def batch(self) -> pa.RecordBatch:
        """The rows of windows that left since the last call."""
        columns = zip(*self.rows) if self.rows else [[] for _ in PIECES]
        out = pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)
        self.rows, self.size = [], 0
        return out


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    length: int = 1024,
    end_id: int = 0,
    windows: int = 64,
    slack: int = 8,
) -> DataFrame:
    """(doc_id, start, tokens, doc_tokens, sequence_id, offset): the pieces of all documents.

    ``docs`` has doc_id and text; other columns are not looked at. The tokens of a document are
    those of its whole text by a byte-level tokenizer, then ``end_id``, so that a null or empty
    text has one. ``tokens`` holds a piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` the number of the document's tokens before it and ``offset`` its place in the
    sequence. Repeated rows are packed each on their own; an empty table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_json)
        end = np.array([end_id], "<u4")
        packer = Packer(TaskContext.get().partitionId(), length, windows, slack)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([encoder.encode(text.as_py()), end])
                packer.add(doc_id, 0, ids, len(ids))
                if packer.size > BYTES_AT_ONCE:
                    yield packer.batch()
        packer.hand_over()
        yield packer.batch()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = written(texts.mapInArrow(pack, SPARK_TYPES))
    done, left, level = [pieces.where("not open")], pieces.where("open"), 0
    while (last := left.agg(F.max("task")).first()[0]) is not None:
        level, final = level + 1, last < TASKS_MERGED
        left = written(_merged(left, length, windows, slack, level, final))
        done.append(left.where("not open"))
        left = left.where("open")
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionAll(more)
    return whole.drop("task", "open")


def _merged(left: DataFrame, length: int, windows: int, slack: int, level: int, final: bool) -> DataFrame:
    """Open windows of up to ``TASKS_MERGED`` tasks at a time, packed anew, longest pieces first."""

    def merge(table: pa.Table) -> pa.Table:
        packer = Packer(table["group"][0].as_py(), length, windows, slack, level)
        rows = table.select(["doc_id", "start", "tokens", "doc_tokens"]).to_pylist()
        for row in sorted(rows, key=lambda r: (-len(r["tokens"]), r["doc_id"] or 0, r["start"])):
            packer.add(row["doc_id"], row["start"], np.frombuffer(row["tokens"], "<u4"), row["doc_tokens"])
        packer.finish() if final else packer.hand_over()
        return pa.Table.from_batches([packer.batch()])

    grouped = left.withColumn("group", F.floor(F.col("task") / TASKS_MERGED).cast("int"))
    return grouped.groupBy("group").applyInArrow(merge, SPARK_TYPES)
