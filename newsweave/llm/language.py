"""Language identification by known words, backing off to ever shorter character n-grams."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.llm.common import cut

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
MEMO_WORDS = 400_000


class LanguageModel(NamedTuple):
    """Log frequencies by language, in the order of ``languages``, of words and of n-grams."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def labelled_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows chosen by a hash of their id, or all if there are fewer."""
    share = most / max(most, rows.count())
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))


def fit_languages(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_rows: int = 10_000, vocabulary: int = 50_000) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled rows.

    ``sample_rows`` bounds the rows that are read for it; ``vocabulary`` bounds the words
    and the n-grams kept, the most frequent first. Rows without text or language don't count."""
    known = labelled_sample(rows.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()), id_col, sample_rows)
    words = cut(known.select(F.col(lang_col).alias("lang"), F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("unit"))
                .where("unit != ''").groupBy("unit", "lang").agg(F.count("*").alias("n")))
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length("unit"))), lambda n: F.transform(
        F.sequence(F.lit(1), F.length("unit") - n + 1), lambda at: F.substring(F.col("unit"), at, n))))
    grams = (words.where(F.length("unit") < 100).select("lang", "n", F.explode(pieces).alias("unit"))
             .groupBy("unit", "lang").agg(F.sum("n").alias("n")))
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    return LanguageModel(languages, _log_table(words, languages, vocabulary), _log_table(grams, languages, vocabulary))


def _log_table(counts: DataFrame, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """Smoothed log frequency of the most frequent units, relative to all units of a language."""
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rows = (counts.groupBy("unit").agg(F.sum("n").alias("all"), F.collect_list(F.struct("lang", "n")).alias("by"))
            .orderBy(F.desc("all"), "unit").limit(most).collect())
    at = {lang: k for k, lang in enumerate(languages)}
    size = np.array([totals[lang] for lang in languages], float)
    table = {}
    for r in rows:
        held = np.full(len(languages), 0.1)
        for lang, n in r.by:
            held[at[lang]] += n
        table[r.unit] = np.log(held / size)
    return table


def word_scorer(model: LanguageModel) -> Callable[[str], np.ndarray]:
    """Log frequencies of a word; for an unseen one, the mean over its known n-grams of the
    longest length that has any."""
    nothing = np.zeros(len(model.languages))

    def score(word: str) -> np.ndarray:
        if (known := model.words.get(word)) is not None:
            return known
        for n in range(min(LONGEST_GRAM, len(word)), 0, -1):
            found = [g for k in range(len(word) - n + 1) if (g := model.grams.get(word[k: k + n])) is not None]
            if found:
                return np.mean(found, axis=0)
        return nothing

    return score


def language_of(spark, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function text -> struct(lang_pred, score).

    lang_pred is a learned language, or ``und`` for a null text, one without letters, or a
    model that has learned nothing. score is the language's posterior probability, 0 for
    ``und``. Whole texts count, whatever their length; of equal scores the first language
    in order of name wins."""
    shared = spark.sparkContext.broadcast(model)
    memo: dict[str, int] = {}
    table = np.empty((0, len(model.languages)))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        nonlocal table
        languages, score = shared.value.languages, word_scorer(shared.value)
        out = []
        for text in texts:
            words = LETTERS.findall(text.lower()) if text else []
            if not languages or not any(c.isalpha() for c in chain.from_iterable(words)):
                out.append((UNKNOWN, 0.0))
                continue
            if len(memo) > MEMO_WORDS:
                memo.clear()
            for word in set(words).difference(memo):
                if len(memo) >= len(table):
                    table = np.concatenate([table, np.empty((len(table) + 10_000, len(languages)))])
                table[len(memo)] = score(word)
                memo[word] = len(memo)
            total = np.zeros(len(languages))
            for first in range(0, len(words), 100_000):
                part = words[first: first + 100_000]
                total += table[np.fromiter(map(memo.__getitem__, part), np.int64, len(part))].sum(axis=0)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            out.append((languages[best], float(odds[best] / odds.sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return identify
