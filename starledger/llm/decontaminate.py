"""Overlap of documents with benchmark items, found with a suffix automaton of the items.

The automaton accepts every run of words that occurs in any item. A document's words stream
through it once; at each word the automaton knows the longest run ending there that some item
has, so all shared windows are found in time linear in the text, however many items there are.

Words are runs of digits, a-z (after lower-casing A-Z) and non-ASCII characters. A window is
``window`` consecutive words of an item; an item with fewer words is one window.

Items are taken in shards of about ``SHARD_WORDS`` words, which bounds each automaton that is
built and broadcast; documents pass through the automata of all shards in one scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.tables import fresh_name

#: Words of items in one automaton; it has at most twice as many states (some 100 MB).
SHARD_WORDS = 200_000

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)

OVERLAP_TYPE = "n_words long, spans array<long>, item_ids array<string>"


def words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Suffix automaton over the words of many items, each a separate string."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.after: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        self._name_windows(items)

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the current item's words with ``word`` added."""
        known = self.after[last].get(word)
        if known is not None:  # an earlier item has the same beginning
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word)
        new = self._state(self.length[last] + 1, {})
        state = last
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.link[state]
        if state < 0:
            self.link[new] = 0
        elif self.length[self.after[state][word]] == self.length[state] + 1:
            self.link[new] = self.after[state][word]
        else:
            self.link[new] = self._split(state, word)
        return new

    def _state(self, length: int, after: dict[bytes, int]) -> int:
        self.after.append(after)
        self.link.append(0)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """Give the runs that end ``state`` + ``word`` a state of their own."""
        mixed = self.after[state][word]
        own = self._state(self.length[state] + 1, dict(self.after[mixed]))
        self.link[own], self.link[mixed] = self.link[mixed], own
        while state >= 0 and self.after[state].get(word) == mixed:
            self.after[state][word] = own
            state = self.link[state]
        return own

    def _name_windows(self, items: list[tuple[str | None, list[bytes]]]) -> None:
        """For each state: the state of its last ``window`` words, and the items having them."""
        self.window_state = [0] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            if self.length[state] >= self.window:
                above = self.link[state]
                short = self.length[above] < self.window
                self.window_state[state] = state if short else self.window_state[above]
        self.items_at: dict[int, set[str]] = {}
        self.short_at: dict[int, dict[int, set[str]]] = {}  # state: {words: items that end there}
        for name, item in items:
            names = set() if name is None else {name}
            state = 0
            for word in item:
                state = self.after[state][word]
                if self.window_state[state]:
                    self.items_at.setdefault(self.window_state[state], set()).update(names)
            if 0 < len(item) < self.window:
                ends = self.short_at.setdefault(state, {})
                ends.setdefault(len(item), set()).update(names)
        # The nearest state, from each one up its links, at which a short item ends.
        self.short_above = [0] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.short_above[state] = (
                state if state in self.short_at else self.short_above[self.link[state]]
            )

    def overlaps(self, text: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans [first word, word after the last] inside windows, in order, and the items."""
        after, link, lengths = self.after, self.link, self.length
        window, short_above = self.window, self.short_above
        spans: list[list[int]] = []
        windows: set[int] = set()
        items: set[str] = set()
        state = length = 0
        for at, word in enumerate(text, 1):
            following = after[state].get(word)
            while following is None and state:
                state = link[state]
                length = lengths[state]
                following = after[state].get(word)
            if following is None:
                continue
            state = following
            length += 1
            reach = 0
            if length >= window:
                reach = length
                windows.add(self.window_state[state])
            if short_above[state]:
                at_state = short_above[state]
                while at_state:
                    for size, names in self.short_at[at_state].items():
                        if size <= length:
                            reach = max(reach, size)
                            items |= names
                    at_state = short_above[link[at_state]]
            if reach:
                add_span(spans, at - reach, at)
        for found in windows:
            items |= self.items_at[found]
        return spans, items


def add_span(spans: list[list[int]], first: int, end: int) -> None:
    """Add [first, end) to spans in order of their ends, joining those that touch."""
    while spans and spans[-1][1] >= first:
        first = min(first, spans.pop()[0])
    spans.append([first, end])


def _shards(items: DataFrame, id_column: str, text_column: str) -> Iterator[DataFrame]:
    """The items in parts of about SHARD_WORDS words, by a hash that spreads them evenly."""
    rows = items.select(
        F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("words_of")
    ).distinct()
    size = rows.agg(F.sum(F.length("words_of"))).first()[0] or 0
    parts = 1 + size // (2 * SHARD_WORDS)  # a word and its blank have two characters at least
    part = F.pmod(F.xxhash64("item", "words_of"), F.lit(parts))
    for number in range(parts):
        yield rows.where(part == number)


def _overlap_with(automaton: Broadcast):
    """Function of (text, overlap with earlier shards) that adds the overlap with this shard."""

    @F.pandas_udf(OVERLAP_TYPE)
    def measure(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, old_spans, old_items in zip(texts, before["spans"], before["item_ids"]):
            of_text = words(text)
            spans, found = automaton.value.overlaps(of_text)
            if old_spans is not None and len(old_spans):
                both = [*spans, *zip(old_spans[::2], old_spans[1::2])]
                spans = []
                for first, end in sorted(both, key=lambda span: span[1]):
                    add_span(spans, int(first), int(end))
                found |= set(old_items)
            rows.append((len(of_text), [x for span in spans for x in span], sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "item_ids"])

    return measure


def overlap_column(
    items: DataFrame,
    text: Column,
    window: int = 13,
    id_column: str = "item_id",
    item_text: str = "text",
) -> Column:
    """Column (n_words, spans, item_ids) of what each text shares with ``items``.

    ``spans`` alternates first words and ends of the word runs inside windows, in order and
    apart; ``item_ids`` are the ids, as strings in order, of items with a window in the text.
    A null or empty text has no words. Items without words match nothing, an item without an id
    marks words but is not listed. Repeated items count once.
    """
    context = items.sparkSession.sparkContext
    overlap = F.lit(None).cast(f"struct<{OVERLAP_TYPE.replace(' ', ':').replace(',:', ',')}>")
    for shard in _shards(items, id_column, item_text):
        entries = [(row.item, words(row.words_of)) for row in shard.toLocalIterator()]
        automaton = context.broadcast(ItemAutomaton(entries, window))
        overlap = _overlap_with(automaton)(text, overlap)
    return overlap


def hit_words(overlap: Column) -> Column:
    """Number of words inside the spans of an overlap column."""
    return F.aggregate(
        F.transform(overlap["spans"], lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )


def is_contaminated(n_words: Column, n_hit: Column, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` lies inside a benchmark window."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, spans, contaminated) for every row of ``docs``."""
    return (
        docs.select("doc_id", overlap_column(items, docs["text"], window).alias("overlap"))
        .select(
            "doc_id",
            F.col("overlap.n_words").alias("n_words"),
            hit_words(F.col("overlap")).alias("n_hit"),
            F.col("overlap.item_ids").alias("item_ids"),
            F.col("overlap.spans").alias("spans"),
        )
        .withColumn("contaminated", is_contaminated(F.col("n_words"), F.col("n_hit")))
    )


def remove_spans(text: str, spans: list[int]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    at = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    kept, since = [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        kept.append(text[since : at[first][0]])
        since = at[end - 1][1]
    return "".join([*kept, text[since:]])


def without_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20, min_span: int | None = None
) -> DataFrame:
    """``docs`` without rows of which one word in ``one_in`` or more is benchmark text.

    With ``min_span``, the rows that stay also lose every shared run of that many words or
    more. Columns are those of ``docs``; all other texts stay as they are.
    """
    name = fresh_name(docs, "overlap")
    marked = docs.withColumn(name, overlap_column(items, docs["text"], window))
    kept = marked.where(~is_contaminated(F.col(name)["n_words"], hit_words(F.col(name)), one_in))
    if min_span is not None:

        @F.pandas_udf("string")
        def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
            out = []
            for text, found in zip(texts, spans):
                long = [int(x) for a, b in zip(found[::2], found[1::2]) if b - a >= min_span for x in (a, b)]
                out.append(remove_spans(text, long) if long else text)
            return pd.Series(out, dtype=object)

        kept = kept.withColumn("text", cut("text", F.col(name)["spans"]))
    return kept.drop(name)
