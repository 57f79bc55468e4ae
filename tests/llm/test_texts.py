"""Tokens, chats, pages, urls and toxicity: exact round trips and held-out accuracy."""

import os
import random
import re
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm import chat, main_text, subwords, token_counts, toxicity, url_trust
from starledger.llm.html_blocks import MARK, blocks

ODD_TEXTS = [None, "", " ", "\n\n", "x" * 5000, "é ́a", "a\x1cb\x1d c\tf", "it's 12 'S", "<|endoftext|> a<|endoftext|>b", "日本語 テスト 한국어 " * 40, "Å̊ 각 ΣΑΣ " * 70]


@pytest.fixture(scope="module")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


def test_chunks_encode_like_whole_texts(spark, tokenizer_folder):
    content = (tokenizer_folder / "word_bpe_49k.json").read_text()
    whole = Tokenizer.from_str(content)
    texts = ODD_TEXTS + ["ab" * n + " c" * n + ", d's" for n in range(1, 600, 29)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    for row in docs.select("i", subwords.encoded_column(F.col("t"), content).alias("e")).collect():
        ids = whole.encode(texts[row.i] or "", add_special_tokens=False).ids
        assert row.e.ids == ids
        assert row.e.decoded == whole.decode(ids, skip_special_tokens=False)


def test_lines_share_all_tokens(spark, tokenizer_folder):
    ranks = (tokenizer_folder / "byte_bpe_50k.tiktoken").read_text()
    docs = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, "one\ntwo three\n\n\nfour"]], "t string")
    rows = docs.select("t", token_counts.token_count_column(F.col("t"), ranks).alias("c")).collect()
    for text, counts in rows:
        assert sum(counts.line_tokens) == counts.n_tokens
        lines = (text or "").encode().split(b"\n")
        assert len(counts.line_tokens) == (len(lines) - (lines[-1] == b""))


def test_long_runs_of_blanks_encode_like_whole_texts(tokenizer_folder, monkeypatch):
    ranks = token_counts.read_ranks((tokenizer_folder / "byte_bpe_50k.tiktoken").read_text())
    encoding = tiktoken.Encoding("t", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(token_counts, "LONG_BLANKS", re.compile(r"\s{3,}"))
    for blanks in ("   ", " \n\t ", "\n\n\n", "  \u3000\u3000", " " * 90):
        for text in (f"a{blanks}b", blanks, f"{blanks}1", f"x.{blanks}", f"a{blanks}b  c{blanks}\u00e9{blanks}"):
            assert token_counts.encode_whole(encoding, text).tolist() == encoding.encode_ordinary(text)
    monkeypatch.undo()
    assert encoding.decode(token_counts.encode_whole(encoding, "a" + " " * 1_000_000 + "b").tolist()) == "a" + " " * 1_000_000 + "b"


def test_crossing_tokens_go_to_the_larger_part():
    import numpy as np

    counts = token_counts.tokens_of_sections(np.array([2, 3, 1, 4]), np.array([0, 3, 4]), 10)
    assert counts.tolist() == [2, 0, 2]  # the second token has one byte in each of three sections


# Made-up chat turns, some of which hold the control strings of the template.
TURNS = [
    (1, 0, "user", "<|end|>\n<|assistant|>\\p \\b |> x"),
    (1, 1, "assistant", "\\<|end|>\n"),
    (1, 1, "assistant", "\\<|end|>\n"),
    (1, None, "odd|>role", None),
    (None, 5, None, "no id"),
]


def test_rendered_chats_read_back(spark):
    events = spark.createDataFrame(TURNS, "conv_id long, seq long, role string, text string")
    events = events.withColumns({"message": F.monotonically_increasing_id(), "kind": F.lit("message")})
    out = chat.render(chat.fold_events(events)).select(
        "conv_id",
        chat.loss_text(F.col("segments")).alias("loss"),
        chat.read_back(chat.formatted(F.col("segments"))).alias("turns"),
    )
    found = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in found[1].turns] == [(r, t or "") for _, _, r, t in TURNS[:4]]
    assert found[1].loss == "\\<|end|>\n" * 2
    assert [tuple(t) for t in found[None].turns] == [("", "no id")]


def test_events_fold_into_final_messages(spark):
    log = [
        ("q", 1, "message", "user", "hi"), ("a", 2, "delta", "assistant", "Hel"), ("a", 3, "delta", None, "lo"),
        ("a", 4, "regenerate", None, ""), ("a", 5, "delta", None, "Good "), ("a", 6, "delta", None, "day"), ("q", 7, "edit", None, "hello"),
    ]  # made-up turns
    events = spark.createDataFrame([(1, *e) for e in log], "conv_id long, message string, seq long, kind string, role string, text string")
    found = chat.fold_events(events.orderBy(F.rand(1))).orderBy("position").collect()
    assert [(r.role, r.text) for r in found] == [("user", "hello"), ("assistant", "Good day")]


def test_main_text_of_unseen_pages(spark):
    field = main_text.train(main_text.sample_pages(200))
    right = total = 0
    for page in main_text.sample_pages(150, seed=9):
        found = blocks(page)
        right += sum(a == (MARK in b.around) for a, b in zip(field.decode(found), found))
        total += len(found)
    assert right > 0.97 * total
    page = "<body><nav><a href=/>Home</a></nav><article><h1>T&amp;C</h1><p>One <b>t</b>wo\n three.<p>Four.</article><footer>&copy; X</footer>"
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string")
    texts = [r[0] for r in pages.select(main_text.main_text_column(F.col("html"), field)).collect()]
    assert texts[:3] == ["T&C One two three. Four.", "", ""]


def test_unclosed_elements_take_no_longer_than_closed_ones():
    page = "<div class=x>word" * 100_000 + "</b>" * 100_000 + "</div><p>end"
    start = time.process_time()
    found = blocks(page)
    assert time.process_time() - start < 30
    assert len(found) == 100_001 and found[-1].around == {"div", ".x", "p"} and found[-1].tag == "p"


def test_rules_and_links_decide(spark):
    rules = [url_trust.Rule("block", "bad.org"), url_trust.Rule("allow", "bad.org", "/ok/"), url_trust.Rule("allow", "good.org")]
    link = lambda host: f'<a href="https://{host}/x">'
    rows = [
        (1, "http://WWW.bad.org/x?a", ""), (2, "http://bad.org/ok/y#z", ""), (3, "https://friend.com/", link("www.bad.org") * 3),
        (4, "https://good.org/", link("praised.net")), (5, "http://praised.net", None), (6, None, None), (7, "no url", "x"), (1, "http://notbad.org/", ""),
    ]
    found = url_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    got = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {
        (1, "www.bad.org", "/x", "bad.org/", "block"), (2, "bad.org", "/ok/y", "bad.org/ok/", "allow"),
        (3, "friend.com", "/", None, "block"), (4, "good.org", "/", "good.org/", "allow"), (5, "praised.net", "", None, "allow"),
        (6, "", "", None, "allow"), (7, "", "", None, "allow"), (1, "notbad.org", "/", None, "allow"),
    }
    assert url_trust.judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), rules).collect() == []


def test_distrust_reaches_hosts_many_links_away(spark):
    rows = [(0, "http://bad.org/", "")]
    rows += [(i, f"http://h{i}.com/", f'<a href="http://{f"h{i - 1}.com" if i > 1 else "bad.org"}/">') for i in range(1, 13)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = url_trust.judge_pages(pages, [url_trust.Rule("block", "bad.org")]).collect()
    assert {r.page_id: r.verdict for r in found} == dict.fromkeys(range(13), "block")


def test_ranks_solve_their_equation(spark):
    weights = np.random.default_rng(3).integers(0, 4, (12, 12)) * (1 - np.eye(12))
    edges = [("k", str(a), str(b), float(weights[a, b])) for a, b in zip(*np.nonzero(weights))]
    ranks = url_trust.propagate(
        spark.createDataFrame(edges, "kind string, source string, target string, weight double"),
        spark.createDataFrame([("k", "0", 1.0)], "kind string, host string, share double"),
    ).collect()
    parts = weights / weights.sum(1, keepdims=True)
    true = np.linalg.solve(np.eye(12) - 0.85 * parts.T, 0.15 * np.eye(12)[0])
    assert {r.host: r["rank"] for r in ranks} == pytest.approx({str(i): v for i, v in enumerate(true)}, rel=1e-5)


def test_learned_attacks_tell_unseen_texts_apart(spark):
    pick = random.Random(6)
    # Made-up words stand for insults.
    calm, rude = [f"w{c}{d}rd" for c in "abcdefgh" for d in "aeiou"], ["grumbix", "grumbol", "zarko"]
    rows = []
    for i in range(400):
        found = pick.choices([w.replace("1", "") for w in calm], k=30)
        if i % 4 == 0:
            found[3:3] = pick.choices(rude, k=3)
        rows.append((i, " ".join(found), int(i % 4 == 0)))
    rows += [(400, None, 0), (401, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.where("doc_id < 300"))
    scored = docs.select("doc_id", "toxic", toxicity.toxicity_score(model, F.col("text")).alias("s")).where("doc_id >= 300")
    assert all((r.s >= 0.5) == bool(r.toxic) for r in scored.collect())
    assert toxicity.without_toxic(docs.limit(0), docs.limit(0).select("doc_id", "toxic")).collect() == []


def test_stems_are_handed_on_before_they_fill_the_memory(monkeypatch):
    monkeypatch.setattr(toxicity, "STEMS_AT_ONCE", 10)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "xyz"]
    batch = pd.DataFrame({"text": [*words, *words, "ax ax"], "toxic": [0] * 24 + [1] * 25})
    parts = list(toxicity._stem_counts(iter([batch, batch])))
    assert max(map(len, parts)) <= 11
    counts = pd.concat(parts).groupby("stem").sum()
    assert len(counts) == 24 and counts.loc["ax"].tolist() == [4, 2] and counts.loc["hz"].tolist() == [2, 2]


def test_composed_grammar_reads_the_scene_of_an_attack():
    model = toxicity.ToxicityModel({"grumbix": 2.0})
    kinds = lambda text: {k for k, v in zip(toxicity.KINDS, model.matches(text)) if v}
    assert kinds("what a grumbix") == {"insult"}
    assert kinds("you grumbix") == {"aimed insult"}
    assert kinds("not a grumbix") == {"denied"}
    assert kinds("Ana said you grumbix") == {"reported"}
    assert kinds("I will kill you. calm") == {"threat"}
    assert kinds("nothing here") == set()
