"""The model normaliser N over DataFrame columns.

N(x): null gives ''; lower-case; delete non-ASCII characters, digits and ASCII
punctuation; split on white space; drop stop words; reduce every token to its noun
lemma; join with single spaces.

The stop list, noun lexicon and exception list are fixed resources of a few thousand
words. They are collected once (with a size check) and compiled into hash-set
membership tests inside the expression, so normalising needs no join and no shuffle:
every token is handled in the task that read its row, however skewed the data is.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.functions.text import MODEL_DROP_PATTERN, TOKEN_PATTERN
from newsweave.sources.tables import MAX_RESOURCE_ROWS, bounded_rows, table

# Noun suffix rules of the lemmatiser, in the order they are tried: (ending, replacement).
SUFFIX_RULES = [
    ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"),
    ("shes", "sh"), ("men", "man"), ("ies", "y"), ("s", ""),
]


_LOADED: dict = {}


@dataclass(frozen=True)
class WordLists:
    """Stop words, base nouns and irregular plural forms (form -> lemmas, in order)."""

    stop_words: tuple[str, ...]
    lexicon: tuple[str, ...]
    exceptions: tuple[tuple[str, tuple[str, ...]], ...]
    frames: tuple | None = None

    @property
    def inline(self) -> bool:
        """True when the lists were small enough to compile into expressions."""
        return self.frames is None

    @staticmethod
    def from_frames(stop_words: DataFrame, lexicon: DataFrame, exceptions: DataFrame,
                    limit: int = MAX_RESOURCE_ROWS) -> "WordLists":
        """Collect the lists when each is within `limit` rows; otherwise keep the frames
        so that normalising runs as joins (see add_normalized)."""
        try:
            stops = tuple(r[0] for r in bounded_rows(stop_words.select("word"), "stop word list", limit))
            nouns = tuple(r[0] for r in bounded_rows(lexicon.select("word"), "noun lexicon", limit))
            pairs = bounded_rows(exceptions.select("form", "lemma"), "noun exception list", limit)
        except ValueError:
            return WordLists((), (), (), (stop_words.select("word"), lexicon.select("word"),
                                          exceptions.select("form", "lemma")))
        forms: dict[str, list[str]] = {}
        for form, lemma in pairs:
            forms.setdefault(form, [])
            if lemma not in forms[form]:
                forms[form].append(lemma)
        return WordLists(stops, nouns, tuple((f, tuple(ls)) for f, ls in forms.items()))

    @staticmethod
    def load(spark: SparkSession, data_dir: str, limit: int = MAX_RESOURCE_ROWS) -> "WordLists":
        """The word lists of a data folder, collected once per application and folder
        version (local files are keyed by their modification times)."""
        names = ("stop_words", "noun_lexicon", "noun_exceptions")
        stamp = []
        for n in names:
            path = os.path.join(data_dir, f"{n}.parquet").replace("file:", "")
            stamp.append(os.path.getmtime(path) if os.path.exists(path) else None)
        key = (spark.sparkContext.applicationId, data_dir, tuple(stamp), limit)
        if None in stamp or key not in _LOADED:
            lists = WordLists.from_frames(*(table(spark, data_dir, n) for n in names), limit=limit)
            if None in stamp:
                return lists
            _LOADED[key] = lists
        return _LOADED[key]


def _quote(word: str) -> str:
    return "'" + word.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(var: str, words: tuple[str, ...]) -> str:
    """SQL membership test; a long literal IN list is planned as a hash-set lookup."""
    if not words:
        return "false"
    return f"({var} IN ({', '.join(_quote(w) for w in words)}))"


def _rewrites_sql(var: str, inner: str) -> str:
    """Rewrites of a string by every suffix rule it ends with, in rule order."""
    options = ", ".join(
        f"CASE WHEN endswith({var}, '{old}') THEN concat(substring({var}, 1, length({var}) - {len(old)}), '{new}') END"
        for old, new in SUFFIX_RULES)
    return f"filter(array({options}), {inner} -> {inner} IS NOT NULL)"


def _shortest_sql(arr: str) -> str:
    """The shortest string of an array, the earliest on ties; null for []."""
    return (f"aggregate({arr}, CAST(NULL AS STRING), (acc, y) -> "
            f"CASE WHEN acc IS NULL OR length(y) < length(acc) THEN y ELSE acc END)")


def _lemma_sql(t: str, lists: WordLists) -> str:
    forms = tuple(f for f, _ in lists.exceptions)
    is_form = in_list(t, forms)
    if forms:
        pairs = ", ".join(f"{_quote(f)}, array({', '.join(_quote(v) for v in ls)})" for f, ls in lists.exceptions)
        listed = f"try_element_at(map({pairs}), {t})"
    else:
        listed = "CAST(array() AS ARRAY<STRING>)"
    first = (f"CASE WHEN {is_form} THEN concat(array({t}), {listed}) "
             f"ELSE concat(array({t}), {_rewrites_sql(t, 'r0')}) END")
    second = (f"CASE WHEN {is_form} THEN CAST(array() AS ARRAY<STRING>) "
              f"ELSE flatten(transform({_rewrites_sql(t, 'r1')}, r2 -> {_rewrites_sql('r2', 'r3')})) END")
    found = (f"coalesce({_shortest_sql(f'filter({first}, c1 -> {in_list("c1", lists.lexicon)})')}, "
             f"{_shortest_sql(f'filter({second}, c2 -> {in_list("c2", lists.lexicon)})')}, {t})")
    # Tokens with no applicable rule and no exception entry are their own lemma.
    return f"CASE WHEN endswith({t}, 's') OR endswith({t}, 'men') OR {is_form} THEN {found} ELSE {t} END"


def _kept_sql(src: str, lists: WordLists) -> str:
    chars = f"regexp_replace(lower(coalesce({src}, '')), r'{MODEL_DROP_PATTERN}', '')"
    tokens = f"regexp_extract_all({chars}, r'{TOKEN_PATTERN}', 0)"
    if not lists.stop_words:
        return tokens
    return f"filter({tokens}, s -> NOT {in_list('s', lists.stop_words)})"


def _column_sql(col: str) -> str:
    return "`" + col.replace("`", "``") + "`"


def lemma_of(col: str, lists: WordLists) -> Column:
    """Noun lemma of a token column.

    Candidates are the token, then its listed lemmas if it is an exception form,
    otherwise its suffix rewrites. The shortest candidate in the lexicon wins, the
    earlier on ties. Failing that, the rules are applied once more to the rewrites;
    failing that too, the token is its own lemma.

    The expression is generated as SQL text so that the word lists reach the JVM in one
    call rather than one call per literal.
    """
    return F.expr(f"transform(array({_column_sql(col)}), t -> {_lemma_sql('t', lists)})[0]")


def kept_tokens(col: str, lists: WordLists) -> Column:
    """Tokens of N's character steps with stop words removed (before lemmatising)."""
    return F.expr(_kept_sql(_column_sql(col), lists))


def normalize(col: str, lists: WordLists) -> Column:
    """N of a string column, as one expression; never null."""
    return F.expr(f"array_join(transform({_kept_sql(_column_sql(col), lists)}, t -> {_lemma_sql('t', lists)}), ' ')")


def add_normalized(df: DataFrame, columns: dict[str, str], lists: WordLists) -> DataFrame:
    """Add N of each source column under a new name: {new_name: source_column}.

    Small word lists are compiled into the expression. Lists beyond the size bound are
    joined instead: each distinct text is tokenised once, stop words are removed with an
    anti join, lemmas are resolved once per distinct token, and the text is rebuilt in
    token order and joined back by its hash and value."""
    if lists.inline:
        return df.withColumns({new: normalize(src, lists) for new, src in columns.items()})
    out = df
    for new, src in columns.items():
        mapping = _normalize_by_joins(out.select(F.col(src).alias("_src")), lists)
        keyed = out.withColumn("_h", F.xxhash64(F.col(src)))
        joined = keyed.join(mapping, (keyed["_h"] == mapping["_mh"]) & (keyed[src] == mapping["_src"]), "left")
        out = joined.withColumn(new, F.coalesce(F.col("_norm"), F.lit(""))).drop("_h", "_mh", "_src", "_norm")
    return out


def _normalize_by_joins(texts: DataFrame, lists: WordLists) -> DataFrame:
    """(_mh, _src, _norm) for every distinct non-null text, computed with joins."""
    stops, lexicon, exceptions = lists.frames
    distinct = texts.filter(F.col("_src").isNotNull()).distinct()
    toks = distinct.select("_src", F.posexplode(F.expr(_kept_sql("_src", WordLists((), (), ())))).alias("pos", "token"))
    toks = toks.join(stops.select(F.col("word").alias("token")), "token", "left_anti")
    lemmas = _lemmas_by_joins(toks.select("token").distinct(), lexicon, exceptions)
    toks = toks.join(lemmas, "token", "left").withColumn("lemma", F.coalesce("lemma", "token"))
    rebuilt = toks.groupBy("_src").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("pos", "lemma"))), lambda x: x["lemma"]), " ").alias("_norm"))
    return distinct.join(rebuilt, "_src", "left").select(F.xxhash64("_src").alias("_mh"), "_src", "_norm")


def _lemmas_by_joins(tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(token, lemma) for distinct tokens: candidates are exploded with their round and
    order, matched against the lexicon with a join, and the first round with a hit
    gives the shortest, earliest candidate."""
    # Lemmas keep their stored order: of two that are equally long, the first one wins.
    stored = exceptions.withColumn("at", F.monotonically_increasing_id()).groupBy("form", "lemma").agg(F.min("at").alias("at"))
    listed = stored.groupBy("form").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "lemma"))), lambda x: x["lemma"]).alias("listed"))
    t = tokens.join(listed, tokens["token"] == listed["form"], "left")
    def rw(c: str) -> Column:
        return F.expr(_rewrites_sql(c, "q"))

    first = F.when(F.col("listed").isNotNull(), F.concat(F.array("token"), F.col("listed"))) \
        .otherwise(F.concat(F.array("token"), rw("token")))
    second = F.when(F.col("listed").isNotNull(), F.array().cast("array<string>")) \
        .otherwise(F.flatten(F.transform(rw("token"), lambda r: F.filter(F.array(*[
            F.when(r.endswith(old), F.concat(r.substr(F.lit(1), F.length(r) - len(old)), F.lit(new)))
            for old, new in SUFFIX_RULES]), lambda x: x.isNotNull()))))
    cands = t.select("token", F.posexplode(first).alias("i", "cand"), F.lit(1).alias("round")).unionByName(
        t.select("token", F.posexplode(second).alias("i", "cand"), F.lit(2).alias("round")))
    hits = cands.join(lexicon.select(F.col("word").alias("cand")), "cand")
    best = hits.groupBy("token").agg(F.min(F.struct("round", F.length("cand").alias("len"), "i", "cand")).alias("b"))
    return best.select("token", F.col("b.cand").alias("lemma"))


def token_lemma_counts(df: DataFrame, src: str, lists: WordLists) -> DataFrame:
    """(token, lemma, n): every distinct kept token of a text column, its lemma and its
    occurrences. Tokens are counted with a partial aggregate, so a very common token is
    reduced in each task before the shuffle; lemmas are resolved once per distinct token."""
    if lists.inline:
        tokens = df.select(F.explode(kept_tokens(src, lists)).alias("token"))
        counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("token", lemma_of("token", lists).alias("lemma"), "n")
    stops, lexicon, exceptions = lists.frames
    tokens = df.select(F.explode(F.expr(_kept_sql(_column_sql(src), WordLists((), (), ())))).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")) \
        .join(stops.select(F.col("word").alias("token")), "token", "left_anti")
    lemmas = _lemmas_by_joins(counts.select("token"), lexicon, exceptions)
    return counts.join(lemmas, "token", "left").select("token", F.coalesce("lemma", "token").alias("lemma"), "n")
