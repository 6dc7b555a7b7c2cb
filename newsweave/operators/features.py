"""Terms, TF-IDF weights and linear scoring.

Documents are keyed rows with a normalised text. Terms are exploded in the task that
normalised the row, matched against the vectoriser with a broadcast hash join (the
vectoriser is a fixed table whose size is checked first), and reduced per document.
All per-document sums are partial aggregates, so the only data that crosses the
network is one small row per document and term pair, or per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweave.functions.text import document_terms_of
from newsweave.operators.normalize import in_list
from newsweave.sources.tables import MAX_RESOURCE_ROWS, bounded_rows


_SIZES: dict = {}


def checked_broadcast(df: DataFrame, what: str, limit: int = MAX_RESOURCE_ROWS) -> DataFrame:
    """Broadcast a model-sized table after proving its row count is within the bound.

    Beyond the bound the table is returned unhinted and Spark plans a shuffle join. The
    count only steers the join strategy, so it is remembered per plan within a session.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _SIZES:
        _SIZES[key] = df.limit(limit + 1).count()
    return F.broadcast(df) if _SIZES[key] <= limit else df


# Run-length counts of a term array: sort it, keep the positions where a new term
# starts, and give each start the distance to the next one. Lambdas bind the sorted
# array and the start positions so each is computed once per row.
_RUN_LENGTH_SQL = (
    "CASE WHEN size(_terms) = 0 THEN CAST(array() AS ARRAY<STRUCT<term: STRING, n: BIGINT>>) ELSE "
    "transform(array(sort_array(_terms)), s -> "
    "transform(array(filter(sequence(0, size(s) - 1), i -> i = 0 OR s[i - 1] != s[i])), st -> "
    "transform(sequence(0, size(st) - 1), k -> named_struct('term', s[st[k]], 'n', "
    "CAST((CASE WHEN k = size(st) - 1 THEN size(s) ELSE st[k + 1] END) - st[k] AS BIGINT))))[0])[0] END"
)


def term_counts(docs: DataFrame, key: str | list[str], norm_col: str, vocab: DataFrame | None = None) -> DataFrame:
    """(key..., term, n): occurrences of each distinct term in each document.

    Counting happens inside the row, so no term pair is shuffled: the result keeps the
    partitioning of the documents and later per-document sums reduce map-side. With ``vocab``,
    terms that a vectoriser within the size bound doesn't know are left out before counting, and
    a document without terms gives one row with a null term and count."""
    keys = [key] if isinstance(key, str) else list(key)
    arrays = docs.select(*keys, document_terms_of(F.col(norm_col)).alias("_terms"))
    known = None if vocab is None else known_terms("_terms", vocab)
    if known is not None:
        arrays = arrays.withColumn("_terms", known)
    explode = F.explode if vocab is None else F.explode_outer
    return arrays.select(*keys, explode(F.expr(_RUN_LENGTH_SQL)).alias("_tc")) \
        .select(*keys, F.col("_tc.term").alias("term"), F.col("_tc.n").alias("n"))


def model_names(weights: DataFrame) -> list[str]:
    """Distinct model names of a coefficient table (a handful of rows)."""
    return sorted(r[0] for r in weights.select("model").distinct().collect())


def intercepts(weights: DataFrame) -> DataFrame:
    """(model, intercept): the intercept each model repeats on all of its rows."""
    return weights.groupBy("model").agg(F.max("intercept").alias("intercept"))


def scoring_table(vocab: DataFrame, weights: DataFrame, models: list[str]) -> DataFrame:
    """(term, term_index, idf, coef_0, coef_1, ...) with one coefficient column per
    model; a term a model has no row for gets 0."""
    wide = (weights.groupBy("term")
            .pivot("model", models)
            .agg(F.first("coef")))
    out = vocab.select("term", "term_index", "idf").join(wide, "term", "left")
    return out.select("term", "term_index", "idf",
                      *[F.coalesce(F.col(m), F.lit(0.0)).alias(f"coef_{i}") for i, m in enumerate(models)])


def tfidf_weights(docs: DataFrame, key: str | list[str], norm_col: str, vocab: DataFrame) -> DataFrame:
    """(key..., term, term_index, weight): count x idf scaled to unit length per document,
    over the terms the vectoriser knows. Documents without a known term give no rows."""
    keys = [key] if isinstance(key, str) else list(key)
    counts = term_counts(docs, keys, norm_col)
    known = counts.join(checked_broadcast(vocab.select("term", "term_index", "idf"), "vectoriser"), "term")
    raw = known.withColumn("raw", F.col("n") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys)))
    return raw.select(*keys, "term", "term_index", (F.col("raw") / norm).alias("weight"))


def linear_scores(docs: DataFrame, key: str | list[str], norm_col: str, vocab: DataFrame,
                  weights: DataFrame) -> DataFrame:
    """(key..., model, score, prediction) for every document and every model.

    score = intercept + sum of tf-idf weight x coefficient; prediction is 1 when the score
    is above 0. Documents with no known term score their intercept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    models = model_names(weights)
    table = checked_broadcast(scoring_table(vocab, weights, models), "scoring table")
    # A document without known terms keeps a row of nulls, which sums skip. So all documents
    # come from one pass over the texts.
    counts = term_counts(docs, keys, norm_col, vocab)
    per_doc = counts.join(table, "term", "left").withColumn("raw", F.col("n") * F.col("idf")).groupBy(*keys).agg(
        F.sum(F.col("raw") * F.col("raw")).alias("ss"),
        *[F.sum(F.col("raw") * F.col(f"coef_{i}")).alias(f"dot_{i}") for i in range(len(models))],
    )
    stacked = per_doc.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("model"),
                     F.coalesce(F.try_divide(F.col(f"dot_{i}"), F.sqrt(F.col("ss"))), F.lit(0.0)).alias("dot"))
            for i, m in enumerate(models)
        ])).alias("s"),
    ).select(*keys, "s.model", "s.dot")
    b = F.broadcast(intercepts(weights))
    scored = stacked.join(b, "model").withColumn("score", F.col("intercept") + F.col("dot"))
    return scored.select(*keys, "model", "score",
                         (F.col("score") > 0).cast("int").alias("prediction"))


def known_terms(terms: str, vocab: DataFrame, limit: int = MAX_RESOURCE_ROWS) -> Column | None:
    """The terms of an array column that the vectoriser knows, repeats kept, by a hash-set lookup
    inside the row; None for a vectoriser of more than ``limit`` terms."""
    try:
        words = tuple(r[0] for r in bounded_rows(vocab.select("term"), "vectoriser", limit) if r[0] is not None)
    except ValueError:
        return None
    return F.expr(f"filter({terms}, t -> {in_list('t', words)})")


def known_term_coverage(docs: DataFrame, key: str, norm_col: str, vocab: DataFrame) -> DataFrame:
    """(key, n_terms, n_known): all term occurrences and those the vectoriser knows.

    They are counted inside the row; only a vectoriser beyond the size bound is joined."""
    known = known_terms("_terms", vocab)
    if known is not None:
        return docs.select(key, document_terms_of(F.col(norm_col)).alias("_terms")).select(
            key, F.size("_terms").cast("long").alias("n_terms"), F.size(known).cast("long").alias("n_known"))
    counts = term_counts(docs, key, norm_col)
    terms = checked_broadcast(vocab.select("term").distinct(), "vectoriser")
    flagged = counts.join(terms.withColumn("known", F.lit(True)), "term", "left")
    per_doc = flagged.groupBy(key).agg(
        F.sum("n").alias("n_terms"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"))
    return (docs.select(key).join(per_doc, key, "left")
            .select(key, F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
                    F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known")))
