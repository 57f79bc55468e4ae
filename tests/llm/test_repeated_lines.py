"""Deleted lines against a search for every run."""

import random

from starledger.llm.repeated_lines import without_repeated_runs

SCHEMA = "doc_id long, text string, n_removed string, row_key int"


def brute_force(texts, min_words):
    """Texts without the lines of runs of ``min_words`` words that came before, in order of id."""
    seen, out = {}, {}
    for name, text in sorted(texts.items()):
        lines = [line.strip() for line in text.split("\n")]
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[start:end]) >= min_words:
                    run = tuple(lines[start:end])
                    if run in seen:
                        first, at = seen[run]
                        low = max(start, at + end - start) if first == name else start
                        gone |= set(range(low, end))
                    else:
                        seen[run] = name, start
        out[name] = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return out


def test_lines_of_later_copies_go(spark):
    pick = random.Random(2)
    lines = ["a", "b c", "d e f", "g h i j", "k l m n o p"]
    texts = {i: "\n".join(pick.choices(lines, k=pick.randint(1, 14))) for i in range(40)}
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts.items()], SCHEMA)
    found = {r.doc_id: r.text for r in without_repeated_runs(docs, 9).collect()}
    assert found == brute_force(texts, 9)


def test_odd_rows(spark):
    passage = "long " * 60
    rows = [(1, passage), (2, f"own line\n\n {passage} \n end"), (3, None), (4, ""), (None, passage), (5, "own line"), (1, passage)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = without_repeated_runs(docs)
    assert sorted(found.columns) == sorted(docs.columns)
    got = sorted(((r.doc_id, r.text, r.n_removed) for r in found.collect()), key=str)
    want = [(1, passage, 0), (2, "own line\n\n end", 1), (3, None, 0), (4, "", 0), (None, "", 1), (5, "own line", 0), (1, passage, 0)]
    assert got == sorted(want, key=str)
    assert without_repeated_runs(spark.createDataFrame([], SCHEMA)).collect() == []
