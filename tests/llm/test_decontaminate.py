"""Benchmark overlap against a search for every window."""

import random
import re

from starledger.llm import decontaminate

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(text, items, window):
    of_text, hit, found = words(text), set(), set()
    for name, item in items:
        own = words(item)
        size = min(window, len(own))
        for start in range(len(own) - size + 1) if own else ():
            for at in range(len(of_text) - size + 1):
                if of_text[at : at + size] == own[start : start + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(name)} if name is not None else set()
    return len(of_text), len(hit), sorted(found)


def make_rows(seed):
    pick = random.Random(seed)
    text = lambda n: " ".join(pick.choices(["a", "B", "é", "c-d", "1"], k=n))
    items = [(i, text(pick.randint(0, 9))) for i in range(12)] + [(3, "a a a a a"), (None, "b b b b b"), (90, None)]
    docs = [(i, text(pick.randint(0, 40))) for i in range(60)] + [(None, "a b"), (7, None), (7, ""), (8, "1 " * 3000)]
    return docs, items


def overlap(spark, docs, items, window=5):
    # ``overlap`` and ``spans`` clash with names that the operator uses.
    docs = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, overlap int, spans string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return docs, items, decontaminate.benchmark_overlap(docs, items, window)


def test_overlap_is_what_a_search_finds(spark, monkeypatch):
    for seed, shard in ((1, 200_000), (2, 10)):
        monkeypatch.setattr(decontaminate, "SHARD_WORDS", shard)
        docs, items = make_rows(seed)
        _, _, found = overlap(spark, docs, items)
        got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()]
        want = [(name, *brute_force(text, items, 5)) for name, text in docs]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_contaminated_rows_go_and_others_stay_as_they_are(spark):
    item = "one two three four five six"
    rows = [(1, f"x {item} y"), (2, "far " * 200 + item), (3, "clean"), (4, None), (3, "clean")]
    docs, items, _ = overlap(spark, rows, [(1, item)])
    kept = decontaminate.without_contaminated(docs, items, 5)
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted(rows[1:], key=str)
    cut = decontaminate.without_contaminated(docs, items, 5, min_span=6).where("doc_id = 2").first()
    assert cut.text == "far " * 200


def test_empty_tables(spark):
    docs, items, found = overlap(spark, [], [(1, "a")])
    assert found.collect() == []
    _, _, found = overlap(spark, [(1, "a b")], [])
    assert [(r.n_words, r.n_hit, r.contaminated) for r in found.collect()] == [(2, 0, False)]
