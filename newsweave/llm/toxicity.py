"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

The lexicon holds words, and stems with any ending, that labelled toxic documents use far
more than others. Its trie is run together with a Levenshtein automaton of one edit, so one
pass over a word finds the entry that it is or misspells. The words around each hit decide
whether it counts as quoted, as alone or as one of several, and a logistic regression over
those counts gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.llm.common import cut
from newsweave.llm.language import labelled_sample

WORDS = re.compile(r"[^\W_]+")
QUOTES = "\"'“”„«»‘’‹›"
WINDOW = 6
FUZZY_LETTERS = 6
MEMO_WORDS = 500_000
FEATURES = 5


class Entry(NamedTuple):
    """A lexicon word or stem and its log-odds of toxic against other documents."""

    text: str
    stem: bool
    weight: float


class LexiconAutomaton:
    """The lexicon's trie intersected with a Levenshtein automaton of at most one edit.

    A state is the set of (trie node, edits) that the letters so far can stand for. States
    and steps are built when first met, and most words end in the empty state soon. Entries
    of fewer than FUZZY_LETTERS letters must match exactly."""

    def __init__(self, entries: Iterable[Entry]):
        self.children: list[dict[str, int]] = [{}]
        self.entry: list[Entry | None] = [None]
        self.fuzzy = [False]
        for e in entries:
            node = 0
            for c in e.text:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.entry.append(None)
                    self.fuzzy.append(False)
                node = self.children[node][c]
                self.fuzzy[node] |= len(e.text) >= FUZZY_LETTERS
            self.entry[node] = e
        self.fuzzy[0] = any(self.fuzzy)
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add what is reached by leaving out a letter of the entry."""
        return frozenset(states | {(n, 1) for node, edits in states if not edits for n in self.children[node].values() if self.fuzzy[n]})

    def _step(self, states: frozenset, c: str) -> frozenset:
        if (known := self.steps.get((states, c))) is not None:
            return known
        out = set()
        for node, edits in states:
            if c in self.children[node]:
                out.add((self.children[node][c], edits))
            if not edits and self.fuzzy[node]:
                out.add((node, 1))
                out.update((n, 1) for n in self.children[node].values() if self.fuzzy[n])
        self.steps[states, c] = found = self._closed(out)
        return found

    def find(self, word: str) -> tuple[float, bool] | None:
        """(weight, exact) of the best entry that the word is, misspells or continues."""
        states, best = self.start, None
        for k, c in enumerate(word, 1):
            states = self._step(states, c)
            if not states:
                break
            for node, edits in states:
                e = self.entry[node]
                if e and (k == len(word) or e.stem) and (not edits or len(e.text) >= FUZZY_LETTERS):
                    best = max(best or (not edits, e.weight), (not edits, e.weight))
        return best and (best[1], best[0])


class HitFinder:
    """Remembers which words are hits, so that a text without any costs one set difference."""

    def __init__(self, lexicon: Iterable[Entry]):
        self.find = LexiconAutomaton(lexicon).find
        self.seen: set[str] = set()
        self.hits: dict[str, tuple[float, bool]] = {}

    def __call__(self, text: str) -> list[tuple[int, int, tuple[float, bool]]]:
        """(start, end, hit) of every hit in a lower-case text."""
        words = set(WORDS.findall(text))
        if len(self.seen) > MEMO_WORDS:
            self.seen.clear()
        for word in words.difference(self.seen):
            if hit := self.find(word):
                self.hits[word] = hit
        self.seen |= words
        if words.isdisjoint(self.hits):
            return []
        return [(m.start(), m.end(), self.hits[m.group()]) for m in WORDS.finditer(text) if m.group() in self.hits]


def text_features(text: str | None, find: HitFinder) -> list[float]:
    """Logs of 1 + the number of exact, misspelt, quoted and neighbouring hits, and of the
    summed weight for each hundred words."""
    text = (text or "").lower()
    if not (found := find(text)):
        return [0.0] * FEATURES
    exact, near, quoted, close, weight, last = 0, 0, 0, 0, 0.0, None
    for start, end, (w, is_exact) in found:
        before, after = text[max(0, start - 8 * WINDOW): start].split()[-WINDOW:], text[end: end + 8 * WINDOW].split()[:WINDOW]
        opened = text[start - 1: start] in QUOTES and start > 0 or any(x[0] in QUOTES for x in before)
        closed = text[end: end + 1] in QUOTES and end < len(text) or any(x.rstrip(".,;:!?")[-1:] in QUOTES for x in after if x.rstrip(".,;:!?"))
        if opened and closed:
            quoted += 1
            continue
        exact, near, weight = exact + is_exact, near + (not is_exact), weight + w
        close += last is not None and start - last < 8 * WINDOW
        last = end
    return [float(x) for x in np.log1p([exact, near, quoted, close, 100 * weight / (20 + len(text) / 6)])]


def learn_lexicon(labelled: DataFrame, text_col: str, toxic_col: str, least_docs: int, least_odds: float, most: int) -> list[Entry]:
    """Words and stems whose log-odds of a toxic document are ``least_odds`` or more."""
    sizes = labelled.agg(F.sum((F.col(toxic_col) == 1).cast("long")).alias("t"), F.sum((F.col(toxic_col) == 0).cast("long")).alias("c")).first()
    words = cut(labelled.select(F.explode(F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"))).alias("unit"), F.col(toxic_col).alias("y"))
                .where("unit != ''").groupBy("unit").agg(F.sum("y").alias("t"), F.sum(1 - F.col("y")).alias("c")))
    stems = (words.where("length(unit) between 5 and 60").select(
        F.explode(F.transform(F.sequence(F.lit(4), F.length("unit") - 1), lambda n: F.substring(F.col("unit"), F.lit(1), n))).alias("unit"), "t", "c")
             .groupBy("unit").agg(F.sum("t").alias("t"), F.sum("c").alias("c"), F.count("*").alias("forms")).where("forms >= 5"))
    odds = F.log((F.col("t") + 0.5) / ((sizes.t or 0) + 1)) - F.log((F.col("c") + 0.5) / ((sizes.c or 0) + 1))
    both = words.withColumn("stem", F.lit(False)).unionByName(stems.drop("forms").withColumn("stem", F.lit(True)))
    rows = (both.where(F.col("t") >= least_docs).withColumn("w", odds).where(F.col("w") >= least_odds)
            .orderBy(F.desc("t"), F.length("unit"), "unit").limit(most).collect())
    kept, stems_kept = [], set()
    for r in sorted(rows, key=lambda r: (len(r.unit), not r.stem, r.unit)):
        if not any(r.unit[:k] in stems_kept for k in range(4, len(r.unit) + 1)):
            kept.append(Entry(r.unit, r.stem, r.w))
            if r.stem:
                stems_kept.add(r.unit)
    return kept


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)) * max(len(x), 1), x.T @ (p - y) + penalty * max(len(x), 1) * w)
    return w


UNLABELLED_LOGIT = -10.0


class ToxicityModel(NamedTuple):
    """A lexicon and the weights of text_features, the intercept last."""

    lexicon: list[Entry]
    weights: np.ndarray


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
                 sample_rows: int = 20_000, least_docs: int = 5, least_odds: float = 4.5, most: int = 2000) -> ToxicityModel:
    """Learn from labelled rows (text, 0 or 1); rows without a label don't count. Without any
    labelled row nothing is known to be toxic, and every text scores close to 0.

    ``sample_rows`` bounds the rows read for it, ``most`` the lexicon."""
    rows = cut(labelled_sample(labelled.where(F.col(toxic_col).isin(0, 1)), id_col, sample_rows).select(id_col, text_col, toxic_col))
    lexicon = learn_lexicon(rows, text_col, toxic_col, least_docs, least_odds, most)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        find = HitFinder(lexicon)
        return pd.Series([text_features(t, find) for t in texts])

    got = rows.select(features(text_col).alias("x"), F.col(toxic_col).alias("y")).toPandas()
    x = np.array(got["x"].tolist(), float).reshape(-1, FEATURES)
    if not len(x):
        return ToxicityModel([], np.array([0.0] * FEATURES + [UNLABELLED_LOGIT]))
    return ToxicityModel(lexicon, fit_logistic(x, got["y"].to_numpy(float)))


def toxicity_of(spark, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function text -> probability that the text is toxic. Whole texts count; a null
    or empty one scores as a text without hits."""
    shared = spark.sparkContext.broadcast(model)
    finders: list[HitFinder] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not finders:
            finders.append(HitFinder(shared.value.lexicon))
        weights = shared.value.weights
        x = np.array([text_features(t, finders[0]) for t in texts], float).reshape(-1, FEATURES)
        return pd.Series(1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))))

    return score
