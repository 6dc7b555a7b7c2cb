"""Jobs that explain the saved models and watch what the stream talks about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweave.functions.text import document_terms_of
from newsweave.operators.features import checked_broadcast
from newsweave.operators.messages import clean_records, decode_records, dedupe_records
from newsweave.operators.normalize import WordLists, add_normalized
from newsweave.operators.thresholds import threshold_report
from newsweave.plans.feed_jobs import labelled_scores, tfidf_feed_features
from newsweave.session import spread
from newsweave.sources.tables import table

COUNT = "decimal(18,0)"


def explain_feed_predictions(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The terms that moved each feed row's score most under each saved model.

    A positive contribution speaks for fake. The terms of a row are already in one task
    after weighting, so ranking them costs no further shuffle."""
    coefs = table(spark, data_dir, "classifier_weights").select("model", "term", "coef")
    moved = tfidf_feed_features(spark, data_dir).join(checked_broadcast(coefs, "classifier weights"), "term").withColumn(
        "contribution", F.col("weight") * F.col("coef")).where("contribution != 0")
    strongest = Window.partitionBy("row_no", "model").orderBy(F.abs("contribution").desc(), "term")
    return moved.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top).select(
        "row_no", "model", "rank", "term", "contribution")


def tune_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each saved model's scores separate fake from real feed rows, and the
    threshold that would give the best F1 instead of 0."""
    models = table(spark, data_dir, "classifier_weights").select("model").distinct()
    report = threshold_report(labelled_scores(spark, data_dir))
    return models.join(report, "model", "left").na.fill(0, ["n_rows", "current_f1", "best_f1", "threshold"])


def trending_stream_terms(spark: SparkSession, data_dir: str, top: int = 20, days_before: int = 7) -> DataFrame:
    """The terms of each day whose share of messages rose most against the days before.

    Messages are reduced to counts per day and term first. Within a day all shares have the
    same denominators, so rises are compared as whole numbers, without rounding."""
    records = clean_records(decode_records(dedupe_records(table(spark, data_dir, "news_messages")))).where("valid")
    day = F.floor(F.unix_seconds("kafka_ts") / 86400).cast("int").alias("d")
    texts = add_normalized(spread(records, "kafka_offset").select(day, "clean_text"), {"norm": "clean_text"}, WordLists.load(spark, data_dir))
    # '' is never a term, so one '' per message counts the messages of a day.
    units = F.concat(F.array(F.lit("")), F.array_distinct(document_terms_of(F.col("norm"))))
    counts = texts.select("d", F.explode(units).alias("term")).groupBy("d", "term").agg(F.count("*").alias("n"))
    before = Window.partitionBy("term").orderBy("d").rangeBetween(-days_before, -1)
    counts = counts.withColumn("prior", F.coalesce(F.sum("n").over(before), F.lit(0))).checkpoint()
    days = counts.where("term = ''").select("d", F.col("n").alias("all_n"), F.col("prior").alias("all_prior")).where("all_prior > 0")
    exact = lambda a, b: F.col(a).cast(COUNT) * F.col(b).cast(COUNT)
    risen = counts.where("term != ''").join(F.broadcast(days), "d").withColumn(
        "_rise", exact("n", "all_prior") - exact("prior", "all_n")).where("_rise > 0")
    ranked = risen.withColumn("rank", F.row_number().over(Window.partitionBy("d").orderBy(F.desc("_rise"), "term"))).where(F.col("rank") <= top)
    share, prior = F.col("n") / F.col("all_n"), F.col("prior") / F.col("all_prior")
    return ranked.select(F.date_from_unix_date("d").alias("day"), "rank", "term", F.col("n").alias("n_records"), share.alias("share"),
                         prior.alias("prior_share"), (share - prior).alias("rise"))
