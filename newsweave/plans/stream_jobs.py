"""Streaming jobs: score the landed topic, count messages per day, keep running totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweave.operators.features import checked_broadcast, known_terms, term_counts
from newsweave.operators.messages import RECORD_KEY, clean_records, decode_records, dedupe_records
from newsweave.operators.normalize import WordLists, add_normalized
from newsweave.plans.feed_jobs import publish_feed_messages
from newsweave.plans.model_jobs import load_bundle, save_bundle
from newsweave.session import job_folder, spread
from newsweave.sources.evaluation_table import read_evaluations
from newsweave.sources.tables import table
from newsweave.sources.topic import read_topic
from newsweave.streaming.scoring import (daily_volume_stream, hourly_metrics, latest_epoch, path_exists,
                                         read_table_stream, read_store,
                                         run_complete_aggregate, run_scoring_stream, running_totals_stream, stored_totals)


def score_stream(spark: SparkSession, data_dir: str, source: DataFrame, folder: str) -> None:
    """Score all that a stream of records holds by now; a later call on the same folder goes on.

    The folder gets store/, evaluations/ and checkpoint/. Models are loaded once from a saved bundle."""
    bundle = os.path.join(folder, "bundle")
    if not path_exists(spark, bundle):
        save_bundle(table(spark, data_dir, "vectorizer_terms"), table(spark, data_dir, "classifier_weights"), bundle)
    vocab, weights = load_bundle(spark, bundle)
    run_scoring_stream(spark, source, WordLists.load(spark, data_dir), vocab, weights, os.path.join(folder, "store"),
                       os.path.join(folder, "evaluations"), os.path.join(folder, "checkpoint")).awaitTermination()


def score_landed_messages(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Run the scoring stream over the landed records to completion; returns its folder."""
    folder = folder or job_folder(spark, "stream_scoring")
    score_stream(spark, data_dir, read_table_stream(spark, data_dir, "news_messages"), folder)
    return folder


def replay_feed_through_stream(spark: SparkSession, data_dir: str, folder: str | None = None,
                               starting: str | dict[int, int] = "earliest") -> DataFrame:
    """Publish the feed as messages, classify them as they arrive and return the predictions.

    ``starting`` chooses the first messages to read: "earliest", "latest" or an offset per topic
    partition. ``model_totals`` of the same folder gives the dashboard's totals."""
    folder = folder or job_folder(spark, "feed_replay")
    publish_feed_messages(spark, data_dir, out_dir=folder)
    score_stream(spark, data_dir, read_topic(spark, f"{folder}/messages", starting), folder)
    return _store(spark, folder).select("model", "text_short", "label", "prediction")


def model_totals(spark: SparkSession, folder: str) -> DataFrame | None:
    """The dashboard's totals of a scoring folder, carried on by each micro-batch; None before the first."""
    evaluations = read_evaluations(spark, os.path.join(folder, "evaluations"))
    return None if evaluations is None else stored_totals(evaluations)


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_store(spark, os.path.join(folder, "store"))


def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction rows of every valid landed record and both saved models."""
    folder = score_landed_messages(spark, data_dir)
    return _store(spark, folder).select("topic", "kafka_partition", "kafka_offset", "model", "id",
                                        "text_short", "label", "prediction")


def hourly_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream prediction metrics per hour of record time and model."""
    folder = score_landed_messages(spark, data_dir)
    return hourly_metrics(_store(spark, folder))


def preview_scored_messages(spark: SparkSession, data_dir: str, n_records: int = 5) -> DataFrame:
    """The first prediction lines of the scored stream, as the console preview shows them."""
    folder = score_landed_messages(spark, data_dir)
    store = _store(spark, folder)
    first = store.select(*RECORD_KEY).distinct().orderBy(*RECORD_KEY).limit(n_records)
    rows = store.join(F.broadcast(first), RECORD_KEY)
    w = Window.orderBy(*RECORD_KEY, "model")
    return rows.select(
        F.row_number().over(w).cast("int").alias("rank"), "model",
        F.concat(F.substring("text_short", 1, 60), F.lit("...")).alias("excerpt"),
        F.when(F.col("prediction") == 1.0, "Fake").otherwise("Real").alias("predicted"),
        F.when(F.col("prediction") == F.col("label"), "CORRECT").otherwise("WRONG").alias("verdict"))


def live_model_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-model totals of stored predictions; a later call on the same folder adds only new ones."""
    folder = folder or job_folder(spark, "live_totals")
    stream = read_table_stream(spark, data_dir, "prediction_store")
    q = run_complete_aggregate(running_totals_stream(stream), os.path.join(folder, "totals"),
                               os.path.join(folder, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(latest_epoch(spark, os.path.join(folder, "totals"))).select(
        "model", *[F.col(c).cast("long").alias(c) for c in
                   ("total", "correct", "fake_predicted", "real_predicted", "fake_true", "real_true")])


def daily_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per day of record time, valid and by label, as a streaming count."""
    folder = job_folder(spark, "daily_volume")
    source = read_table_stream(spark, data_dir, "news_messages")
    q = run_complete_aggregate(daily_volume_stream(source), os.path.join(folder, "volume"),
                               os.path.join(folder, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(latest_epoch(spark, os.path.join(folder, "volume"))).select(
        "day", *[F.col(c).cast("long").alias(c) for c in ("n_records", "n_valid", "n_fake", "n_real")])


def approx_top_terms(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Heavy-hitter terms of the valid message stream: every term holding at least
    `support` of all term occurrences, with its count.

    Counts are exact partial aggregates, which meets any error bound; the total is a
    second, tiny aggregate over the per-term counts."""
    lists = WordLists.load(spark, data_dir)
    recs = clean_records(decode_records(dedupe_records(table(spark, data_dir, "news_messages")))).filter("valid")
    docs = add_normalized(spread(recs, "kafka_offset").select(*RECORD_KEY, "clean_text"),
                          {"norm": "clean_text"}, lists)
    counts = term_counts(docs, RECORD_KEY, "norm").groupBy("term").agg(F.sum("n").alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("t"))
    return counts.crossJoin(F.broadcast(total)).filter(F.col("est_count") >= F.col("t") * support) \
        .select("term", F.col("est_count").cast("long"))



def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved vectoriser term: the share of clean-corpus articles and the share of
    valid landed messages that contain it, and their difference.

    A term whose stream share moves far from its training share signals that the
    vectoriser and classifiers are going stale. Terms that the vectoriser doesn't know go
    inside the row; the others are counted by partial aggregates."""
    from newsweave.functions.text import document_terms_of
    from newsweave.plans.corpus_jobs import clean_corpus

    lists = WordLists.load(spark, data_dir)
    vocab = table(spark, data_dir, "vectorizer_terms").select("term")
    # '' can never be a term (words have two or more characters), so one '' per document
    # counts the documents in the same aggregate that counts documents per term.
    marked = checked_broadcast(vocab.unionByName(spark.createDataFrame([("",)], "term string")), "vectoriser")
    known = known_terms("_terms", vocab)
    corpus = clean_corpus(spark, data_dir, lists)
    recs = clean_records(decode_records(dedupe_records(table(spark, data_dir, "news_messages")))).filter("valid")
    msgs = add_normalized(spread(recs, "kafka_offset").select("clean_text"), {"norm": "clean_text"}, lists)

    def shares(docs: DataFrame, col: str, name: str) -> DataFrame:
        found = docs.select(document_terms_of(F.col(col)).alias("_terms"))
        terms = F.concat(F.array(F.lit("")), F.array_distinct("_terms" if known is None else known))
        df = found.select(F.explode(terms).alias("term")).join(marked, "term") \
            .groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
        # The window holds one row per vectoriser term; a join would count all documents twice.
        n = F.max(F.when(F.col("term") == "", F.col("_df"))).over(Window.partitionBy())
        return df.withColumn("_n", n).filter(F.col("term") != "").select("term", (F.col("_df") / F.col("_n")).alias(name))

    c = shares(corpus, "content", "corpus_share")
    s = shares(msgs, "norm", "stream_share")
    out = vocab.join(c, "term", "left").join(s, "term", "left").na.fill(0.0, ["corpus_share", "stream_share"])
    return out.select("term", "corpus_share", "stream_share",
                      (F.col("stream_share") - F.col("corpus_share")).alias("drift"))
