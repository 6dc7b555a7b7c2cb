"""Jobs over the stored predictions, the metric write log and ad-hoc requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.functions.text import percent_2dp, trim_unicode
from newsweave.operators.evaluations import current_evaluations, write_time
from newsweave.operators.features import linear_scores
from newsweave.operators.normalize import WordLists, add_normalized
from newsweave.session import job_folder, spread
from newsweave.sources.evaluation_table import merge_evaluations
from newsweave.sources.tables import table


def prediction_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named true and predicted class of each stored prediction, right or wrong."""
    p = table(spark, data_dir, "prediction_store")
    return p.select(
        "id", "model",
        F.when(F.col("label") == 1, "Fake").otherwise("Real").alias("true_class"),
        F.when(F.col("prediction") == 1.0, "Fake").otherwise("Real").alias("predicted_class"),
        F.when(F.col("prediction") == F.col("label"), "CORRECT").otherwise("WRONG").alias("verdict"))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers over all stored prediction rows; one row, zeros when empty."""
    p = table(spark, data_dir, "prediction_store")
    g = p.agg(F.count(F.lit(1)).alias("total"),
              F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
              F.count_if(F.col("label") == 0).alias("real_count"),
              F.count_if(F.col("label") == 1).alias("fake_count"))
    return g.select(F.col("total").cast("long"), F.col("correct").cast("long"),
                    percent_2dp(F.col("correct"), F.col("total")).alias("accuracy_pct"),
                    F.col("real_count").cast("long"), F.col("fake_count").cast("long"))


def prediction_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time rows, correct rows and accuracy percentage per stored model name."""
    p = table(spark, data_dir, "prediction_store")
    g = p.groupBy("model").agg(F.count(F.lit(1)).alias("total"),
                               F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    return g.select("model", F.col("total").cast("long"), F.col("correct").cast("long"),
                    percent_2dp(F.col("correct"), F.col("total")).alias("accuracy_pct"))


def upsert_batch_evaluations(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The current evaluation table: the latest write of each (batch_id, model).

    The write log is merged into the table at ``store``, by default a new one."""
    return merge_evaluations(spark, table(spark, data_dir, "evaluation_writes"), store or job_folder(spark, "evaluations"))


def evaluation_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches, mean and worst accuracy, mean F1 and last write of each model."""
    cur = current_evaluations(table(spark, data_dir, "evaluation_writes"))
    g = cur.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_batches"), F.avg("accuracy").alias("mean_accuracy"),
        F.min("accuracy").alias("min_accuracy"), F.avg("f1_score").alias("mean_f1"),
        F.max(F.struct(write_time(F.col("timestamp")), F.col("timestamp"))).alias("_last"))
    return g.select("model", "n_batches", "mean_accuracy", "min_accuracy", "mean_f1",
                    F.col("_last.timestamp").alias("last_written"))


def overwritten_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric writes lost to reused batch ids, per model."""
    w = table(spark, data_dir, "evaluation_writes").distinct()
    per_key = w.groupBy("batch_id", "model").agg(F.count(F.lit(1)).alias("writes"))
    g = per_key.groupBy("model").agg(F.sum("writes").alias("n_writes"), F.count(F.lit(1)).alias("n_current"),
                                     F.count_if(F.col("writes") >= 2).alias("n_reused_keys"))
    return g.select("model", F.col("n_writes").cast("long"), "n_current",
                    (F.col("n_writes") - F.col("n_current")).cast("long").alias("n_overwritten"),
                    F.col("n_reused_keys").cast("long"))


def latest_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently written metric row of each model."""
    w = table(spark, data_dir, "evaluation_writes")
    order = F.struct(write_time(F.col("timestamp")).alias("t"), "batch_id", "accuracy", "precision",
                     "recall", "f1_score", "timestamp")
    g = w.groupBy("model").agg(F.max(order).alias("r"))
    return g.select(F.col("r.batch_id").alias("batch_id"), "model", F.col("r.timestamp").alias("timestamp"),
                    F.col("r.accuracy").alias("accuracy"), F.col("r.precision").alias("precision"),
                    F.col("r.recall").alias("recall"), F.col("r.f1_score").alias("f1_score"))


def _answered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = WordLists.load(spark, data_dir)
    req = spread(table(spark, data_dir, "predict_requests"), "request_id")
    text = trim_unicode(F.col("news_text"))
    picked = req.select("request_id", text.alias("text"),
                        F.when(F.col("model_choice") == "svm", "svm").otherwise("naive_bayes").alias("chosen"))
    return add_normalized(picked, {"norm": "text"}, lists)


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and class name of each answered ad-hoc request under its chosen model.

    Blank requests get no row; any choice other than exactly 'svm' means Naive Bayes."""
    req = _answered_requests(spark, data_dir).filter(F.col("text").isNotNull() & (F.col("text") != ""))
    scores = linear_scores(req, ["request_id", "chosen"], "norm", table(spark, data_dir, "vectorizer_terms"),
                           table(spark, data_dir, "classifier_weights"))
    out = scores.filter(F.col("model") == F.col("chosen"))
    return out.select("request_id", "model", "prediction",
                      F.when(F.col("prediction") == 1, "Fake News").otherwise("Real News").alias("verdict"))


def request_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per resolved model and verdict, plus the unanswered ones."""
    answered = classify_requests(spark, data_dir).groupBy("model", "verdict").agg(F.count(F.lit(1)).alias("n"))
    req = table(spark, data_dir, "predict_requests")
    text = trim_unicode(F.col("news_text"))
    blank = req.filter(text.isNull() | (text == "")).agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") > 0).select(F.lit(None).cast("string").alias("model"),
                                       F.lit("No answer").alias("verdict"), "n")
    return answered.unionByName(blank)
