"""Jobs over the two article files: merge, profile, clean export and hold-out split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.functions.text import canonical_subject, tokenize, word_count
from newsweave.operators.corpus import (ARTICLE_COLUMNS, box_summary, filter_max_words, union_corpora,
                                        with_content, top_words)
from newsweave.operators.feed import validate_feed
from newsweave.operators.messages import decode_records, dedupe_records
from newsweave.operators.normalize import WordLists, add_normalized
from newsweave.operators.sampling import mark_holdout
from newsweave.session import checkpoint_root, job_folder, spread
from newsweave.sources.tables import read_articles_csv, read_feed_tsv, table, write_csv


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_corpora(table(spark, data_dir, "fake_articles"), table(spark, data_dir, "true_articles"))


def clean_corpus(spark: SparkSession, data_dir: str, lists: WordLists | None = None) -> DataFrame:
    """(label, content, content_words) for every article row under 850 content words."""
    lists = lists or WordLists.load(spark, data_dir)
    merged = spread(_articles(spark, data_dir).select("label", "title", "text"))
    return filter_max_words(with_content(merged, lists).select("label", "content", "content_words"))


def load_raw_files(spark: SparkSession, fake_csv: str, true_csv: str, feed_tsv: str) -> DataFrame:
    """One table of articles from the two raw class files and the raw labelled feed.

    The class files give every row their label; the feed's labels stay as written. An empty
    field is null, all other values stay as they are, and columns without a name go."""
    files = [("fake", read_articles_csv(spark, fake_csv), F.lit("1")), ("true", read_articles_csv(spark, true_csv), F.lit("0")),
             ("feed", read_feed_tsv(spark, feed_tsv), F.col("label"))]
    filled = lambda c: F.nullif(c, F.lit(""))
    fake, true, feed = (rows.select(F.lit(source).alias("source"), *[filled(F.col(c)).alias(c) for c in ARTICLE_COLUMNS],
                                    filled(label).alias("label")) for source, rows, label in files)
    return fake.unionByName(true).unionByName(feed)


def union_labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both article files with their class label, unnamed columns dropped."""
    return _articles(spark, data_dir).select(*ARTICLE_COLUMNS, "label")


def article_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each article file and of the merged corpus."""
    fake, true = table(spark, data_dir, "fake_articles"), table(spark, data_dir, "true_articles")
    merged_cols = len(union_corpora(fake, true).columns)
    f = fake.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("fake").alias("dataset"), "n_rows",
                                                           F.lit(len(fake.columns)).alias("n_columns"))
    t = true.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("true").alias("dataset"), "n_rows",
                                                           F.lit(len(true.columns)).alias("n_columns"))
    both = f.unionByName(t)
    a = both.agg(F.sum("n_rows").alias("n_rows")).select(F.lit("all").alias("dataset"),
                                                         F.col("n_rows").cast("long"),
                                                         F.lit(merged_cols).alias("n_columns"))
    return both.unionByName(a)


def duplicate_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose raw text repeats an earlier row's text (nulls are one value)."""
    # Texts are grouped by their 128-bit digest (null stays one group of its own).
    per_text = _articles(spark, data_dir).groupBy(F.md5("text").alias("h")).agg(F.count(F.lit(1)).alias("c"))
    g = per_text.agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("distinct"))
    return g.select(F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce(F.col("n_rows") - F.col("distinct"), F.lit(0)).cast("long").alias("n_duplicates"))


def corpus_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n rows of each article file in stored order."""
    out = None
    for name, ds in (("fake_articles", "fake"), ("true_articles", "true")):
        t = table(spark, data_dir, name).select(
            *[F.col(c) if c in table(spark, data_dir, name).columns else F.lit(None).cast("string").alias(c)
              for c in ARTICLE_COLUMNS],
            F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r"))
        first = t.orderBy("_f", "_r").limit(n)
        from pyspark.sql import Window
        ranked = first.withColumn("position", (F.row_number().over(Window.orderBy("_f", "_r")) - 1).cast("int"))
        part = ranked.select(F.lit(ds).alias("dataset"), "position", *ARTICLE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def clean_corpus_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled clean corpus, written as headed UTF-8 CSV (label, content)."""
    corpus = clean_corpus(spark, data_dir).select("label", "content")
    target = out_dir or job_folder(spark, "clean_corpus")
    write_csv(corpus, target)
    return corpus


def corpus_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per class in the clean corpus."""
    return clean_corpus(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def content_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of content word counts before and after the 850-word filter.

    A stage without articles has no quartiles and counts of 0."""
    lists = WordLists.load(spark, data_dir)
    merged = with_content(spread(_articles(spark, data_dir).select("title", "text")), lists)
    staged = merged.select(F.explode(F.when(F.col("content_words") < 850, F.array(F.lit("before"), F.lit("after")))
                                     .otherwise(F.array(F.lit("before")))).alias("stage"), "content_words")
    stages = spark.createDataFrame([("before",), ("after",)], "stage string")
    out = stages.join(box_summary(staged, "content_words", ["stage"]), "stage", "left").na.fill(0, ["n", "outliers"])
    return out.select("stage", F.col("n").cast("long"), "q1", "median", "q3",
                      F.col("low").cast("long"), F.col("high").cast("long"), F.col("outliers").cast("long"))


def _corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_corpus(spark, data_dir).select("label", F.explode(tokenize(F.col("content"))).alias("word"))


def top_corpus_words(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The k most frequent clean-corpus words, weighted against the most frequent."""
    top = top_words(_corpus_words(spark, data_dir), k, [])
    first = top.agg(F.max("n").alias("m"))
    return top.crossJoin(F.broadcast(first)).select("rank", "word", "n", (F.col("n") / F.col("m")).alias("weight"))


def top_words_by_class(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent clean-corpus words of each class."""
    return top_words(_corpus_words(spark, data_dir), k, ["label"])


def subject_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct texts and mean content words per canonical subject and class."""
    lists = WordLists.load(spark, data_dir)
    merged = with_content(spread(_articles(spark, data_dir)), lists)
    return merged.groupBy(canonical_subject(F.col("subject")).alias("subject"), "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.md5("text")).alias("n_distinct_texts"),
        F.avg("content_words").alias("avg_content_words"))


def _article_norm_counts(spark: SparkSession, data_dir: str, lists: WordLists) -> DataFrame:
    """(norm_md5, n_fake, n_true) over article rows whose N(text) is not ''."""
    arts = spread(_articles(spark, data_dir).select("label", "text"))
    normed = add_normalized(arts, {"norm": "text"}, lists).select("label", "norm").filter(F.col("norm") != "")
    return normed.groupBy(F.md5("norm").alias("norm_md5")).agg(
        F.count_if(F.col("label") == 1).alias("n_fake"), F.count_if(F.col("label") == 0).alias("n_true"))


def conflicting_article_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts present in both article files, with rows per file."""
    lists = WordLists.load(spark, data_dir)
    c = _article_norm_counts(spark, data_dir, lists)
    return c.filter((F.col("n_fake") > 0) & (F.col("n_true") > 0)).select(
        F.col("norm_md5").alias("text_md5"), F.col("n_fake").cast("long"), F.col("n_true").cast("long"))


def feed_corpus_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose normalised text also occurs in the article files.

    Both sides are reduced to the MD5 of the normalised text before the join, so only
    32-character keys cross the network."""
    lists = WordLists.load(spark, data_dir)
    counts = _article_norm_counts(spark, data_dir, lists)
    feed = add_normalized(spread(table(spark, data_dir, "news_feed"), "row_no").select("row_no", "text"),
                          {"norm": "text"}, lists).select("row_no", "norm").filter(F.col("norm") != "")
    j = feed.select("row_no", F.md5("norm").alias("norm_md5")).join(counts, "norm_md5")
    return j.select("row_no", F.col("n_fake").cast("long"), F.col("n_true").cast("long"))


def published_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each accepted feed row, the landed records carrying its text and label."""
    feed = validate_feed(table(spark, data_dir, "news_feed")).filter(F.col("accepted"))
    recs = decode_records(dedupe_records(table(spark, data_dir, "news_messages")))
    per_payload = recs.filter(F.col("text").isNotNull() & F.col("label").isNotNull()).groupBy(
        F.md5(F.col("text")).alias("text_md5"), "label").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("kafka_ts").alias("first_ts"))
    f = feed.select("row_no", F.md5(F.col("text")).alias("text_md5"), F.col("label_value").alias("label"))
    j = f.join(per_payload, ["text_md5", "label"], "left")
    return j.select("row_no", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"), "first_ts")


def stratified_holdout_split(spark: SparkSession, data_dir: str, seed: int = 42,
                             out_dir: str | None = None) -> DataFrame:
    """Rows per class and part of the 80/20 split; the marked corpus is written too."""
    checkpoint_root(spark)
    marked = mark_holdout(clean_corpus(spark, data_dir).select("label", "content"), "label", 0.2, seed)
    target = out_dir or job_folder(spark, "holdout_split")
    marked.write.mode("errorifexists").partitionBy("part").parquet(target)
    saved = spark.read.parquet(target)
    return saved.groupBy("label", "part").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_tokens_by_subject(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct normalised tokens per canonical feed subject, one pass.

    An HLL sketch per subject is merged across tasks; its coupon mode keeps small
    counts exact, and lg_k = 14 keeps the relative error near 1% for large ones."""
    lists = WordLists.load(spark, data_dir)
    feed = spread(table(spark, data_dir, "news_feed"), "row_no")
    rows = add_normalized(feed.select("subject", "text"), {"norm": "text"}, lists).select(
        canonical_subject(F.col("subject")).alias("subject"), F.split(F.col("norm"), " ").alias("toks"))
    per_row = rows.groupBy("subject").agg(F.count(F.lit(1)).alias("n_rows"))
    toks = rows.select("subject", F.explode("toks").alias("token")).filter(F.col("token") != "")
    sk = toks.groupBy("subject").agg(F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_k)).alias("approx_distinct"))
    return per_row.join(sk, "subject", "left").select(
        "subject", "n_rows", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"))


def approx_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of content word counts per parsed feed label."""
    lists = WordLists.load(spark, data_dir)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    feed = validate_feed(spread(table(spark, data_dir, "news_feed"), "row_no"))
    feed = add_normalized(feed, {"_tn": "title", "_xn": "text"}, lists)
    content = F.concat(F.col("_tn"), F.lit(" "), F.col("_xn"))
    rows = feed.select(F.col("label_value").alias("label"), word_count(content).alias("w"))
    g = rows.groupBy("label").agg(F.percentile_approx("w", probs, accuracy).alias("qs"))
    return g.select("label", F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                                    F.col("qs").alias("value"))).alias("z")) \
        .select("label", F.col("z.p").alias("p"), F.col("z.value").cast("long").alias("value"))

