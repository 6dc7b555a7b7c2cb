"""The labelled article corpus: merge, clean content, filters and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsweave.functions.text import word_count
from newsweave.operators.normalize import WordLists, add_normalized
from newsweave.sources.tables import unnamed_columns

MAX_CONTENT_WORDS = 850
ARTICLE_COLUMNS = ["title", "text", "subject", "date"]


def tag_label(df: DataFrame, value: int) -> DataFrame:
    """Add a constant class label."""
    return df.withColumn("label", F.lit(value).cast("int"))


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    return df.drop(*unnamed_columns(df))


def union_corpora(fake: DataFrame, true: DataFrame) -> DataFrame:
    """Fake rows with label 1 and true rows with label 0, matched by column name;
    stray unnamed columns are dropped and repeats kept."""
    merged = tag_label(fake, 1).unionByName(tag_label(true, 0), allowMissingColumns=True)
    merged = drop_unnamed_columns(merged)
    for c in ARTICLE_COLUMNS:
        if c not in merged.columns:
            merged = merged.withColumn(c, F.lit(None).cast("string"))
    return merged


def with_content(df: DataFrame, lists: WordLists) -> DataFrame:
    """Add content = N(title) + ' ' + N(text) and its word count."""
    normed = add_normalized(df, {"_tn": "title", "_xn": "text"}, lists)
    content = F.concat(F.col("_tn"), F.lit(" "), F.col("_xn"))
    return normed.withColumn("content", content).drop("_tn", "_xn") \
        .withColumn("content_words", word_count(F.col("content")))


def filter_max_words(df: DataFrame, limit: int = MAX_CONTENT_WORDS) -> DataFrame:
    """Rows with strictly fewer than `limit` content words.

    Spark would move a plain filter below the normalising and normalise every text twice, once
    to filter and once for the result. A row in an array that may be emptied is made only once."""
    row = F.array(F.struct(*[df[c] for c in df.columns]))
    return df.select(F.inline(F.filter(row, lambda r: r["content_words"] < limit)))


def box_summary(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Box-plot numbers per group: interpolated quartiles, whiskers at the extreme values
    inside 1.5 IQR, and the number of outliers.

    The exact percentile keeps one counter per distinct value, which stays small for
    word counts; the fences are joined back as a one-row-per-group table."""
    q = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                              F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("qs"))
    q = q.select(*keys, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    fences = q.select(*keys, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_f"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_f"))
    v = F.col(value)
    inside = (v >= F.col("lo_f")) & (v <= F.col("hi_f"))
    ext = df.join(F.broadcast(fences), keys).groupBy(*keys).agg(
        F.min(F.when(inside, v)).alias("low"), F.max(F.when(inside, v)).alias("high"),
        F.count_if(~inside).alias("outliers"))
    return q.join(ext, keys)


def top_words(words: DataFrame, k: int, keys: list[str]) -> DataFrame:
    """(keys..., rank, word, n): the k most frequent words per group, ties by word.

    The rank filter over a window is planned with a per-partition group limit, so each
    task sends at most k candidates per group to the final ranking."""
    counts = words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
    if not keys:
        top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())))
        return ranked.select(F.col("rank").cast("int"), "word", "n")
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select(*keys, F.col("rank").cast("int"), "word", "n")
