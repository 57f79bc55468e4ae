"""Alignment of two tokenizers' tokens over a corpus, and which of their tokens go together.

Both tokenizers encode a whole text, and the ids are stored in blocks of documents. A block's tokens
are aligned some documents at a time, by where they end. The pairs of token ids that documents link
are counted over the corpus from the blocks, and the counts go back to the blocks that use them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starledger.llm.byte_words import BREAK, ByteEncoder, PartEncoder
from starledger.llm.tables import written

CHARACTERS_A_BLOCK = 2_000_000  # a block is one row, which the JVM and Python hold several times
TOKENS_AT_ONCE = 250_000
MARKS = ",|;"  # after an id: more of the same side, the other side, the next group
#: Blocks as they are stored: a packed batch of documents, and the pairs of ids that they link.
BLOCKS = "block long, docs binary, pairs array<long>, counts array<long>"
BLOCK_SCHEMA = pa.schema(
    [("block", pa.int64()), ("docs", pa.binary())] + [(c, pa.list_(pa.int64())) for c in ("pairs", "counts")]
)
RESULTS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
ALIGNED = f"{' long, '.join(RESULTS)} string"


def spelled_pieces(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)])
        if pieces.is_byte(i)
        else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]


class PieceEncoder(PartEncoder):
    """Piece ids of whole texts, equal to those of the model."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.spelling = spelled_pieces(self.model)
        self.parts = not any(b" " in piece.lstrip(b" ") for piece in self.spelling)
        super().__init__(np.array([len(s) for s in self.spelling]))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.uint32)

    def encode_new(self, parts: list[str]) -> dict[str, bytes]:
        apart = {part: self._whole(part).tobytes() for part in parts if part != part.strip(" ")}
        return apart | self.encode_together([part for part in parts if part not in apart], self._whole)

    def encode(self, text: str) -> np.ndarray | None:
        """The ids of a text with a blank before it; none where they spell another text."""
        if self.parts and "▁" not in text:
            ids = np.frombuffer(self.ids_of(BREAK.split(text)), np.uint32)
        else:
            ids = self._whole(text)
        return ids if b"".join(map(self.spelling.__getitem__, ids.tolist())) == f" {text}".encode() else None


def packed(batch: pa.RecordBatch) -> bytes:
    """A batch as compressed bytes."""
    out = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))  # finds repeated words
    with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(raw: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(raw).read_next_batch()


def portions(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Some documents at a time, so that aligning them takes little memory."""
    before = docs.column("a").offsets.to_numpy()[:-1]
    starts = np.flatnonzero(np.diff(before // TOKENS_AT_ONCE, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(docs)]):
        yield docs.slice(start, end - start)


def _ids_and_starts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some documents in a row, and where those of each begin."""
    lengths = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Alignment:
    """Links and groups of the tokens of documents (``a``, ``b``), whose sizes in bytes are given by id.

    Between two neighbouring token ends of either side lie bytes that one pair of tokens shares, so
    the merged ends give the links. Groups end where a token of each side does, as documents do.
    """

    def __init__(self, docs: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.a_starts = _ids_and_starts(docs.column("a"))
        self.b, self.b_starts = _ids_and_starts(docs.column("b"))
        a_ends, b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        sides = np.zeros(a_ends[-1] + 1 if len(a_ends) else 1, np.uint8)  # whose tokens end at each byte
        sides[a_ends] = 1
        sides[b_ends] += 2
        sides = sides[sides > 0]
        self.of_a, self.of_b = np.flatnonzero(sides & 1), np.flatnonzero(sides & 2)
        self.shared = sides == 3
        a_before, b_before = np.cumsum(sides & 1) - (sides & 1), np.cumsum(sides >> 1) - (sides >> 1)
        self.links = self.a[a_before] << 32 | self.b[b_before]
        self.link_starts = np.concatenate([[0], self.of_a + 1])[self.a_starts]
        self.groups_before = np.concatenate([[0], np.cumsum(self.shared)])

    def texts(self, names: list[str]) -> list[str]:
        """The groups of each document, as ``a1,a2|b1;a3|b2``; ``names`` are those of ``marked_ids``."""
        shared = np.flatnonzero(self.shared)
        a_until = np.searchsorted(self.of_a, shared, "right")  # tokens of A up to the end of each group
        b_until = np.concatenate([[0], np.searchsorted(self.of_b, shared, "right")])
        order = np.empty(len(self.a) + len(self.b), np.int64)
        marks = len(MARKS)
        order[np.arange(len(self.a)) + b_until[self.groups_before[self.of_a]]] = self.a * marks + self.shared[self.of_a]
        order[np.arange(len(self.b)) + a_until[self.groups_before[self.of_b]]] = self.b * marks + 2 * self.shared[self.of_b]
        cuts = (self.a_starts + self.b_starts).tolist()
        return ["".join(map(names.__getitem__, order[x:y].tolist()))[:-1] for x, y in zip(cuts, cuts[1:])]


def marked_ids(size: int) -> list[str]:
    """Each id below ``size`` with each of the marks that may follow it."""
    return [f"{i}{mark}" for i in range(size) for mark in MARKS]


def block_row(number: int, docs: list[tuple[int | None, np.ndarray, np.ndarray]], sizes: list[np.ndarray]) -> pa.RecordBatch:
    """Documents (doc_id, ids of A, ids of B) as a stored block, with the pairs of ids that they link."""
    columns = [pa.array([doc[0] for doc in docs], pa.int64())]
    for side in (1, 2):
        starts = np.cumsum([0, *(len(doc[side]) for doc in docs)], dtype=np.int32)
        ids = np.concatenate([doc[side] for doc in docs]).astype(np.min_scalar_type(len(sizes[side - 1])))
        columns.append(pa.ListArray.from_arrays(starts, ids))
    batch = pa.record_batch(columns, ["doc_id", "a", "b"])
    found = [np.unique(Alignment(part, *sizes).links, return_counts=True) for part in portions(batch)]
    pairs, place = np.unique(np.concatenate([pairs for pairs, _ in found]), return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, place, np.concatenate([counts for _, counts in found]))
    row = [[number], [packed(batch)], [pairs], [counts]]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(row, BLOCK_SCHEMA)], schema=BLOCK_SCHEMA)


def _summed(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` between ``starts``, of which some may be empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def _counted(block: pa.Table, pairs: pa.Table, sizes: list[np.ndarray]) -> pa.Table:
    """Results of a block's documents, given the corpus-wide counts of its pairs."""
    pairs = pairs.sort_by("pair")
    ids, best, total = (pairs[c].to_numpy() for c in ("pair", "best", "total"))
    names = marked_ids(max(map(len, sizes)))
    results = []
    for docs in portions(unpacked(block["docs"][0].as_py())):
        aligned = Alignment(docs, *sizes)
        place, starts = np.searchsorted(ids, aligned.links), aligned.link_starts
        columns = [np.diff(x) for x in (aligned.a_starts, aligned.b_starts, aligned.groups_before[starts], starts)]
        columns += [_summed(best[place], starts), _summed(total[place], starts), aligned.texts(names)]
        results.append(pa.record_batch([docs.column("doc_id"), *map(pa.array, columns)], RESULTS))
    return pa.Table.from_batches(results)


def align_tokenizers(docs: DataFrame, byte_level_json: str, pieces_model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every document.

    Tokenizer A is a byte-level one and encodes a blank and the text; B is a piece model, which
    adds that blank itself. Neither adds special tokens, and both read theirs as plain text.
    ``groups`` has the ids between all places where tokens of both end (see ``Alignment.texts``). Tokens that
    share a byte are linked. The count of an id pair is how often it is linked in the whole corpus:
    ``count_sum`` adds it up over a document's links, and ``n_best`` counts the links whose B token
    has no other A token that it is linked to more often.

    Texts that are null, empty, or that a tokenizer changes have no tokens, zeros and empty groups.
    ``docs`` has doc_id and text; other columns are not looked at, and repeated rows count anew.
    """

    sizes = [ByteEncoder(byte_level_json).sizes, PieceEncoder(pieces_model).sizes]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = ByteEncoder(byte_level_json, plain_controls=True), PieceEncoder(pieces_model)
        number = TaskContext.get().partitionId() << 32
        block, characters, none = [], 0, np.zeros(0, np.uint32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                b_ids = pieces.encode(text) if text else None
                block.append((doc_id, none, none) if b_ids is None else (doc_id, encoder.encode(f" {text}"), b_ids))
                characters += len(text or "")
                if characters > CHARACTERS_A_BLOCK:
                    yield block_row(number, block, sizes)
                    number += 1
                    block, characters = [], 0
        if block:
            yield block_row(number, block, sizes)

    stored = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, BLOCKS))
    pairs = stored.select("block", F.inline(F.arrays_zip("pairs", "counts"))).withColumnRenamed("pairs", "pair")
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # no more rows than A has tokens
    totals = pairs.groupBy("pair").agg(F.sum("counts").alias("total"))
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(of_b))
    counted = pairs.join(totals, "pair").select(F.col("block").alias("user"), "pair", "total", "best")
    return stored.groupBy("block").cogroup(counted.groupBy("user")).applyInArrow(
        lambda block, pairs: _counted(block, pairs, sizes), ALIGNED
    )
