"""Jobs over the labelled feed: normalising, terms, TF-IDF, scoring and evaluation.

Each job takes a session and the folder holding the tables and returns a DataFrame.
The feed is hash-spread by row_no when it arrives in few splits, which keeps every
per-row step (normalising, term counts, per-document sums) inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.functions.text import canonical_subject, ratio, word_count
from newsweave.operators.features import (known_term_coverage, linear_scores,
                                          term_counts, tfidf_weights)
from newsweave.operators.feed import seeded_positions, validate_feed
from newsweave.operators.metrics import classification_report, confusion_matrix, outcome_counts
from newsweave.operators.normalize import WordLists, add_normalized, token_lemma_counts
from newsweave.session import job_folder, spread
from newsweave.sources.topic import publish
from newsweave.sources.tables import table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "news_feed"), "row_no")


def _normalized_text(spark: SparkSession, data_dir: str, lists: WordLists | None = None) -> DataFrame:
    lists = lists or WordLists.load(spark, data_dir)
    return add_normalized(_feed(spark, data_dir).select("row_no", "text"), {"norm": "text"}, lists) \
        .select("row_no", "norm")


def normalize_feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """N of every feed row's title and text."""
    lists = WordLists.load(spark, data_dir)
    feed = _feed(spark, data_dir).select("row_no", "title", "text")
    return add_normalized(feed, {"title_norm": "title", "text_norm": "text"}, lists) \
        .select("row_no", "title_norm", "text_norm")


def token_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct kept token of the feed texts with its lemma and occurrences.

    Tokens are counted with a partial aggregate, so a very common token is reduced in
    each task before the shuffle; the lemma is computed once per distinct token."""
    lists = WordLists.load(spark, data_dir)
    return token_lemma_counts(_feed(spark, data_dir), "text", lists)


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_no, term, n): unigram and bigram counts of each feed row's normalised text."""
    return term_counts(_normalized_text(spark, data_dir), "row_no", "norm")


def feed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalised word counts of each feed row and the 850-word keep flag."""
    lists = WordLists.load(spark, data_dir)
    feed = add_normalized(_feed(spark, data_dir).select("row_no", "title", "text"),
                          {"_tn": "title", "_xn": "text"}, lists)
    content = F.concat(F.col("_tn"), F.lit(" "), F.col("_xn"))
    out = feed.select("row_no", word_count(F.col("text")).alias("raw_words"),
                      word_count(content).alias("content_words"))
    return out.withColumn("keep", F.col("content_words") < 850)


def quarantine_bad_feed_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept or reject every feed row with a reason; rejected rows are written to a
    quarantine table (parquet) under out_dir."""
    checked = validate_feed(table(spark, data_dir, "news_feed"))
    target = out_dir or job_folder(spark, "feed_quarantine")
    checked.filter(~F.col("accepted")).select("row_no", "title", "text", "subject", "date", "label", "reason") \
        .write.mode("errorifexists").parquet(target)
    return checked.select("row_no", "accepted", "reason", "label_value")


def tfidf_feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of each feed row under the saved vectoriser, unit length per row."""
    vocab = table(spark, data_dir, "vectorizer_terms")
    return tfidf_weights(_normalized_text(spark, data_dir), "row_no", "norm", vocab)


def score_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and hard prediction of every feed row by every saved linear classifier."""
    return linear_scores(_normalized_text(spark, data_dir), "row_no", "norm",
                         table(spark, data_dir, "vectorizer_terms"),
                         table(spark, data_dir, "classifier_weights"))


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of accepted feed rows with their parsed label and subject."""
    lists = WordLists.load(spark, data_dir)
    feed = validate_feed(_feed(spark, data_dir)).filter(F.col("accepted"))
    docs = add_normalized(feed.select("row_no", F.col("label_value").alias("label"), "subject", "text"),
                          {"norm": "text"}, lists).drop("text")
    scores = linear_scores(docs, ["row_no", "label", "subject"], "norm",
                           table(spark, data_dir, "vectorizer_terms"),
                           table(spark, data_dir, "classifier_weights"))
    return scores


def feed_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True by predicted class of labelled feed rows per model, zero cells included."""
    return confusion_matrix(labelled_scores(spark, data_dir), "model", table(spark, data_dir, "classifier_weights"))


def feed_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class, accuracy, macro and weighted rows of each model on labelled feed rows."""
    return classification_report(labelled_scores(spark, data_dir), "model", table(spark, data_dir, "classifier_weights"))


def evaluate_feed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct count, total and accuracy of each model on labelled feed rows."""
    models = table(spark, data_dir, "classifier_weights").select("model").distinct()
    counts = models.join(outcome_counts(labelled_scores(spark, data_dir), ["model"]), "model", "left").na.fill(0, ["correct", "n"])
    return counts.select("model", F.col("correct").cast("long").alias("correct"),
                         F.col("n").cast("long").alias("total"),
                         ratio(F.col("correct"), F.col("n")).alias("accuracy"))


def subject_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and fake-class precision and recall per feed subject and model."""
    scored = labelled_scores(spark, data_dir).withColumn("subject", canonical_subject(F.col("subject")))
    c = outcome_counts(scored, ["subject", "model"])
    return c.select("subject", "model", F.col("n").cast("long").alias("n"),
                    F.col("correct").cast("long").alias("correct"),
                    ratio(F.col("correct"), F.col("n")).alias("accuracy"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision_fake"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall_fake"))


def model_disagreements(spark: SparkSession, data_dir: str,
                        first: str = "naive_bayes", second: str = "svm") -> DataFrame:
    """How often two saved models disagree on feed rows, by parsed label (null included)."""
    lists = WordLists.load(spark, data_dir)
    feed = validate_feed(_feed(spark, data_dir))
    docs = add_normalized(feed.select("row_no", "label_value", "text"), {"norm": "text"}, lists).drop("text")
    scores = linear_scores(docs, ["row_no", "label_value"], "norm",
                           table(spark, data_dir, "vectorizer_terms"),
                           table(spark, data_dir, "classifier_weights"))
    per_row = scores.groupBy("row_no", "label_value").agg(
        F.max(F.when(F.col("model") == first, F.col("prediction"))).alias("p1"),
        F.max(F.when(F.col("model") == second, F.col("prediction"))).alias("p2"))
    out = per_row.groupBy(F.col("label_value").alias("label")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("p1") != F.col("p2")).alias("n_disagree"))
    return out.select("label", "n_rows", F.col("n_disagree").cast("long").alias("n_disagree"),
                      ratio(F.col("n_disagree"), F.col("n_rows")).alias("rate"))


def feed_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each feed row's term occurrences the vectoriser knows."""
    cov = known_term_coverage(_normalized_text(spark, data_dir), "row_no", "norm",
                              table(spark, data_dir, "vectorizer_terms"))
    return cov.select("row_no", "n_terms", "n_known",
                      F.try_divide(F.col("n_known").cast("double"), F.col("n_terms").cast("double")).alias("coverage"),
                      (F.col("n_known") == 0).alias("intercept_only"))


def conflicting_feed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed texts held by two or more accepted rows, with copies per label."""
    feed = validate_feed(table(spark, data_dir, "news_feed")).filter(F.col("accepted"))
    # Grouping by the 128-bit digest keeps whole texts out of the shuffle.
    g = feed.groupBy(F.md5(F.col("text")).alias("text_md5")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label_value") == 1).alias("n_fake"),
        F.count_if(F.col("label_value") == 0).alias("n_real"))
    return g.filter(F.col("n_rows") >= 2).select(
        "text_md5", "n_rows", F.col("n_fake").cast("long").alias("n_fake"),
        F.col("n_real").cast("long").alias("n_real"),
        ((F.col("n_fake") > 0) & (F.col("n_real") > 0)).alias("conflicting"))


def shuffle_feed_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every feed row once, with its position in a seeded random order."""
    feed = table(spark, data_dir, "news_feed")
    return seeded_positions(feed, "row_no", seed).select(
        "position", "row_no", "title", "text", "subject", "date", "label")


def feed_chunks(spark: SparkSession, data_dir: str, seed: int = 42, size: int = 100) -> DataFrame:
    """Producer chunks of the shuffled feed: rows and complete rows per chunk."""
    feed = validate_feed(table(spark, data_dir, "news_feed"))
    pos = seeded_positions(feed.select("row_no", "accepted"), "row_no", seed)
    return (pos.groupBy(F.floor(F.col("position") / size).cast("long").alias("chunk"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("accepted").cast("long").alias("n_complete")))


def publish_feed_messages(spark: SparkSession, data_dir: str, seed: int = 42, size: int = 100,
                          out_dir: str | None = None) -> DataFrame:
    """JSON messages of complete feed rows in seeded order, cut into producer chunks.

    The messages go to the file topic ``messages`` in the folder, one keyless JSON line per
    row, which ``sources.topic.read_topic`` reads as a stream; with a Kafka connector on the
    classpath the same frame can be written with ``write.format("kafka")``. The number of
    skipped rows is logged in the folder.
    """
    feed = validate_feed(table(spark, data_dir, "news_feed"))
    pos = seeded_positions(feed.select("row_no", "text", "label_value", "accepted"), "row_no", seed)
    msgs = pos.filter(F.col("accepted")).select(
        "row_no", F.floor(F.col("position") / size).cast("long").alias("chunk"),
        F.to_json(F.struct(F.col("text"), F.col("label_value").alias("label"))).alias("value"))
    target = out_dir or job_folder(spark, "feed_messages")
    publish(msgs, target + "/messages", order="chunk")
    skipped = feed.filter(~F.col("accepted")).groupBy().agg(F.count(F.lit(1)).alias("skipped"))
    skipped.write.mode("errorifexists").json(target + "/skipped")
    return msgs
