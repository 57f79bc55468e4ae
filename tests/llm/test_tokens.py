"""Packing and alignment of tokens against the tokenizers themselves and plain versions."""

import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starledger.llm import alignment, byte_words, packing

TEXTS = [
    None, "", " ", "\n\n", "a", "x" * 5000, "The cat's 12 hats,  and\n\n a tab\t. The hats!", "a\x1cb\x1d c\x85 d",
    "<|endoftext|> a<|endoftext|>b <s> <0x41> </s>", "a ▁b c", "日本語 テスト 한국어 " * 40, "é ́a Ångström՘b", " " * 5000 + "b",
    "The hats and the cats. " * 900, "The hats and the cats. " * 900,
]


@pytest.fixture(scope="module")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def byte_level(tokenizer_folder):
    return (tokenizer_folder / "byte_bpe_50k.json").read_text()


@pytest.mark.parametrize("plain_controls", [False, True])
def test_remembered_words_encode_like_whole_texts(byte_level, plain_controls, monkeypatch):
    monkeypatch.setattr(byte_words, "WORDS_REMEMBERED", 3)
    monkeypatch.setattr(byte_words, "CHARACTERS_AT_ONCE", 100)
    encoder, whole = byte_words.ByteEncoder(byte_level, plain_controls), Tokenizer.from_str(byte_level)
    whole.encode_special_tokens = plain_controls
    for text in TEXTS * 2:
        assert encoder.encode(text).tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_every_token_is_packed_once(spark, byte_level):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 1)], "doc_id long, text string, offset int")
    whole, pieces, sequences = Tokenizer.from_str(byte_level), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs.repartition(5), byte_level, length=256, windows=3, slack=4).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, _ in docs.collect():
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        found = sorted(pieces.pop(doc_id), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.tokens for r in found), "<u4").tolist() == ids
        assert [r.start for r in found] == [0, *accumulate(len(r.tokens) // 4 for r in found)][:-1]
        assert {r.doc_tokens for r in found} == {len(ids)}
    assert not pieces
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        *starts, filled = 0, *accumulate(len(r.tokens) // 4 for r in rows)
        assert [r.offset for r in rows] == starts
        assert filled & (filled - 1) == 0 or 252 <= filled <= 256
    assert packing.pack_documents(docs.limit(0), byte_level).collect() == []


def test_open_windows_are_merged_over_several_rounds(spark, byte_level, monkeypatch):
    monkeypatch.setattr(packing, "TASKS_MERGED", 2)
    docs = spark.range(60).selectExpr("id as doc_id", "repeat('word ', cast(id as int)) as text").repartition(7)
    rows = packing.pack_documents(docs, byte_level, length=64).collect()
    filled = Counter()
    for r in rows:
        filled[r.sequence_id] += len(r.tokens) // 4
    docs_tokens = {r.doc_id: r.doc_tokens for r in rows}
    assert len(docs_tokens) == 60 and sum(filled.values()) == sum(docs_tokens.values())
    assert sum(n < 56 for n in filled.values()) <= 6  # only the last tokens lie in shorter sequences


def plain_alignment(text, a, b, a_spelling, b_spelling):
    """Links and groups from the token that owns each byte."""
    if not text:
        return [], []
    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    if b"".join(b_spelling[i] for i in b_ids) != f" {text}".encode():
        return [], []
    a_of = [n for n, i in enumerate(a_ids) for _ in a_spelling[i]]
    b_of = [n for n, i in enumerate(b_ids) for _ in b_spelling[i]]
    links = [(a_ids[i], b_ids[j]) for i, j in sorted(set(zip(a_of, b_of)))]
    ends = [set(accumulate(len(s[i]) for i in ids)) for s, ids in ((a_spelling, a_ids), (b_spelling, b_ids))]
    groups, start = [], 0
    for end in sorted(ends[0] & ends[1]):
        sides = [sorted(set(of[start:end])) for of in (a_of, b_of)]
        groups.append("|".join(",".join(str(ids[n]) for n in side) for ids, side in zip((a_ids, b_ids), sides)))
        start = end
    return links, groups


def test_alignment_matches_a_plain_version(spark, tokenizer_folder, byte_level, monkeypatch):
    model = (tokenizer_folder / "piece_bpe_32k.model").read_bytes()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int")
    a, b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    spellings = byte_words.ByteEncoder(byte_level).spelling, alignment.spelled_pieces(b)
    expected = [plain_alignment(t, a, b, *spellings) for t in TEXTS]
    counts = Counter(link for links, _ in expected for link in links)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    found = {r.doc_id: r for r in alignment.align_tokenizers(docs.repartition(3), byte_level, model).collect()}
    assert len(found) == len(TEXTS)
    for i, (links, groups) in enumerate(expected):
        r = found[i]
        assert r.groups == ";".join(groups) and (r.n_groups, r.n_links) == (len(groups), len(links))
        assert r.n_best == sum(counts[link] == best[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
    assert found[9].n_a == found[9].n_b == 0  # the piece model reads its blank sign as a blank
    assert alignment.align_tokenizers(docs.limit(0), byte_level, model).collect() == []


def test_a_block_is_aligned_some_documents_at_a_time(monkeypatch):
    sizes = [np.array([1, 2, 3]), np.array([2, 1])]
    none = np.zeros(0, np.uint32)
    docs = [(7, np.array([1, 0, 2]), np.array([0, 1, 1, 0])), (None, none, none), (8, np.array([1]), np.array([1, 1]))] * 20
    rows = []
    for at_once in (10**6, 5):
        monkeypatch.setattr(alignment, "TOKENS_AT_ONCE", at_once)
        rows.append(alignment.block_row(0, docs, sizes))
        parts = list(alignment.portions(alignment.unpacked(rows[-1]["docs"][0].as_py())))
        assert sum(map(len, parts)) == len(docs)
        assert max(len(part.column("a").flatten()) for part in parts) <= at_once + 2
    assert rows[0] == rows[1] and sum(rows[0]["counts"][0].as_py()) == 20 * 6
    pairs = pa.table({"pair": rows[1]["pairs"][0].values, "total": [1] * 5, "best": [True] * 5})
    found = alignment._counted(pa.Table.from_batches([rows[1]]), pairs, sizes).to_pylist()
    assert [r["groups"] for r in found] == ["1|0;0|1;2|1,0", "", "1|1,1"] * 20
    assert [r["n_links"] for r in found] == [4, 0, 2] * 20
