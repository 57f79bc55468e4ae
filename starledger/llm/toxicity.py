"""Toxicity scores from a weighted grammar of attacks, matched clause by clause.

Words are not judged alone. Five small finite-state transducers are composed into one that reads
the words of a clause: insults and threats are attacks; an attack after a word that names a
person is aimed; one shortly after a negation is denied; one after a verb of speech is reported.
What each kind of match says about a text is weighed by a logistic model.

Which words attack is learned from labelled texts: whole words and word beginnings that occur
in toxic texts far more often than chance allows, in whatever language. The few words of the
other transducers are parameters of the grammar.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import materialize

#: Labelled texts that a model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
#: Twice the log-likelihood ratio from which a word or word beginning counts as an attack.
MIN_EVIDENCE = 20.0
WORDS_REMEMBERED = 50_000
#: Different words and word beginnings that a task counts before it hands the counts on.
STEMS_AT_ONCE = 100_000

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[^.!?;:,\n]+")

# Words that set the scene of a clause, in English, German, French and Spanish.
WORD_CLASSES = {
    "threat": "kill hurt shoot stab burn destroy töten umbringen tuer frapper matar golpear",
    "target": "you your he she they du dich dein ihr sie tu toi ton vous il elle tú usted eres ellos",
    "not": "not never no nicht nie kein keine ne pas jamais nunca jamás",
    "said": "said says wrote called claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
KINDS = ("insult", "aimed insult", "threat", "aimed threat", "denied", "reported")
#: Weights that hold where labels say nothing: of each kind, of the strongest match, and the bias.
PRIOR = np.array([1.0, 1.5, 1.0, 2.0, -0.2, 0.1, 0.3, -4.0])

Arcs = dict[tuple[int, str], tuple[int, str]]


def negation(reach: int = 3) -> Arcs:
    """Attacks up to ``reach`` words after a negation become denied."""
    arcs: Arcs = {}
    for left in range(reach + 1):
        arcs[left, "not"] = (reach, "other")
        for symbol in ("other", "target", "said", "insult", "threat"):
            denied = left and symbol in ("insult", "threat")
            arcs[left, symbol] = (max(0, left - 1), "denied" if denied else symbol)
    return arcs


def reported_speech() -> Arcs:
    """Attacks after a verb of speech become reported, up to the end of the clause."""
    return {(0, "said"): (1, "other"), (1, "said"): (1, "other")} | {
        (1, attack): (1, "reported") for attack in ("insult", "threat", "denied")
    }


def aim() -> Arcs:
    """Attacks after a word that names a person become aimed."""
    return {(0, "target"): (1, "other"), (1, "target"): (1, "other")} | {
        (1, attack): (1, f"aimed {attack}") for attack in ("insult", "threat")
    }


def compose(first: Arcs, second: Arcs, symbols: Iterable[str]) -> tuple[Arcs, set[str]]:
    """The transducer that feeds ``second`` with what ``first`` writes, and all it can write.

    A symbol without an arc is copied and leaves the state as it is.
    """
    arcs: Arcs = {}
    written: set[str] = set()
    number = {(0, 0): 0}
    waiting = [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        for symbol in symbols:
            next_a, middle = first.get((a, symbol), (a, symbol))
            next_b, out = second.get((b, middle), (b, middle))
            if (next_a, next_b) not in number:
                number[next_a, next_b] = len(number)
                waiting.append((next_a, next_b))
            arcs[number[a, b], symbol] = (number[next_a, next_b], out)
            written.add(out)
    return arcs, written


def attack_grammar() -> Arcs:
    """Negation, reported speech and aim, composed over the classes of words."""
    symbols = ("other", "insult", *WORD_CLASSES)
    arcs, _ = compose(negation(), reported_speech(), symbols)
    return compose(arcs, aim(), symbols)[0]


def stems(word: str) -> Iterator[str]:
    """The word itself, and its beginnings of 3 to 9 letters marked by a star."""
    yield word
    for size in range(3, min(10, len(word))):
        yield word[:size] + "*"


@dataclass
class ToxicityModel:
    """Learned attack words with their weights, and the weights of the kinds of matches."""

    weights: dict[str, float] = field(default_factory=dict)
    coefficients: np.ndarray = field(default_factory=PRIOR.copy)

    def __post_init__(self) -> None:
        self.arcs = attack_grammar()
        self.classes = {w: name for name, listed in WORD_CLASSES.items() for w in listed.split()}
        self.known: dict[str, float] = {}

    def attack(self, word: str) -> float:
        """The weight of a word as an attack, 0 if it is none."""
        weight = self.known.get(word)
        if weight is None:
            if len(self.known) >= WORDS_REMEMBERED:
                self.known.clear()
            weight = max((self.weights.get(stem, 0.0) for stem in stems(word)), default=0.0)
            if self.classes.get(word) == "threat":
                weight = max(weight, 1.0)
            self.known[word] = weight
        return weight

    def matches(self, text: str | None) -> np.ndarray:
        """For each kind, log(1 + summed weight of its matches); then the greatest weight."""
        sums = dict.fromkeys(KINDS, 0.0)
        greatest = 0.0
        lower = (text or "").lower()
        attacks = {word for word in set(WORD.findall(lower)) if self.attack(word)}
        if attacks:
            for clause in CLAUSE.findall(lower):
                found = WORD.findall(clause)
                if attacks.isdisjoint(found):
                    continue
                state = 0
                for word in found:
                    symbol = self.classes.get(word, "insult" if word in attacks else "other")
                    state, kind = self.arcs[state, symbol]
                    if kind in sums:
                        sums[kind] += self.attack(word)
                        greatest = max(greatest, self.attack(word))
        return np.array([*(math.log1p(s) for s in sums.values()), greatest])

    def scores(self, matches: np.ndarray) -> np.ndarray:
        """Probability of toxicity for rows of ``matches``."""
        logits = matches @ self.coefficients[:-1] + self.coefficients[-1]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, pulled towards ``prior``; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w - step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and clean texts each stem occurs; a stem may come in several rows."""

    def counted(toxic: int, counter: Counter) -> pd.DataFrame:
        n = np.fromiter(counter.values(), np.int64, len(counter))
        return pd.DataFrame({"stem": list(counter), "toxic": n * toxic, "clean": n * (1 - toxic)})

    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update({stem for word in set(WORD.findall(text.lower())) for stem in stems(word)})
            if len(counts[toxic]) > STEMS_AT_ONCE:
                yield counted(toxic, counts[toxic])
                counts[toxic].clear()
    for toxic, counter in counts.items():
        if counter:
            yield counted(toxic, counter)


def _part(k: Column, n: Column, p: Column) -> Column:
    """k log p + (n - k) log(1 - p), with 0 log 0 = 0."""
    return F.when(k > 0, k * F.log(p)).otherwise(0.0) + F.when(
        n > k, (n - k) * F.log(F.lit(1.0) - p)
    ).otherwise(0.0)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) names.

    At most ``sample_rows`` labelled ids are used. Labels other than 0 and 1 and null ids or
    texts are left out; an id labelled twice is toxic if one label says so. Without labelled
    texts of both kinds the model knows no insults and rates every text by the prior weights.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    sample = materialize(
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    )
    toxic, clean = sample.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    if not toxic or not clean:
        return ToxicityModel()
    share = toxic / (toxic + clean)
    counts = (
        sample.select("text", "toxic")
        .mapInPandas(_stem_counts, "stem string, toxic long, clean long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
        .where(f"t >= 3 and t > c * {9 * share / (1 - share)}")
    )
    n = F.col("t") + F.col("c")
    evidence = 2 * (_part(F.col("t"), n, F.col("t") / n) - _part(F.col("t"), n, F.lit(share)))
    odds = F.log((F.col("t") + share) / (F.col("c") + 1 - share) / (share / (1 - share)))
    lexicon = counts.where(evidence >= MIN_EVIDENCE).select("stem", odds.alias("weight")).collect()
    model = ToxicityModel({row.stem: row.weight for row in lexicon})

    @F.pandas_udf("array<double>")
    def matches(texts: pd.Series) -> pd.Series:
        return pd.Series([model.matches(text) for text in texts])

    rows = sample.select(matches("text").alias("x"), "toxic").toPandas()
    model.coefficients = fit_logistic(np.stack(rows["x"]), rows["toxic"].to_numpy(), PRIOR)
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Column of scores from 0 to 1, higher for likelier toxic texts; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast((model.weights, model.coefficients))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(*shared.value)
        for texts in batches:
            found = np.stack([own.matches(t) for t in texts]) if len(texts) else np.zeros((0, len(PRIOR) - 1))
            yield pd.Series(own.scores(found))

    return score(text)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, by a model learned from ``labels``."""
    return docs.where(toxicity_score(learn_toxicity(docs, labels), docs["text"]) < threshold)
