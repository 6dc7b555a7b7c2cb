"""Jobs over the log of finished micro-batches: their latency, their metrics and what they missed."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.operators.batches import missed_records, records_of_batches
from newsweave.operators.messages import clean_records, decode_records, dedupe_records
from newsweave.operators.metrics import binary_metrics, outcome_counts
from newsweave.operators.normalize import WordLists
from newsweave.plans.store_jobs import upsert_batch_evaluations
from newsweave.session import job_folder, spread
from newsweave.sources.evaluation_table import merge_evaluations
from newsweave.sources.tables import table
from newsweave.streaming.scoring import (append_predictions, read_store, rounded_metrics, score_batch, stored_ranges,
                                         unstored_records, valid_message_stream)


def stream_batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each micro-batch and the seconds between its earliest and latest one.

    A wide spread says that the trigger waits too long or that late records came in."""
    batches = table(spark, data_dir, "stream_batches")
    records = table(spark, data_dir, "news_messages").select("topic", "kafka_partition", "kafka_offset", "kafka_ts")
    found = records_of_batches(records, batches).groupBy("batch_id").agg(
        F.count("*").alias("n"), F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"))
    return batches.select("batch_id").distinct().join(found, "batch_id", "left").select(
        "batch_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_records"), "first_ts", "last_ts",
        ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1e6).alias("spread_seconds"))


def evaluate_stream_batches(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Metrics of each finished micro-batch and model, merged into the evaluation table.

    The table at ``store`` is the one that ``upsert_batch_evaluations`` keeps; by default a
    new one is filled from the write log first. Batches without scored records write nothing."""
    if not store:
        store = job_folder(spark, "evaluations")
        upsert_batch_evaluations(spark, data_dir, store)
    records = valid_message_stream(spread(table(spark, data_dir, "news_messages"), "kafka_offset")).filter("valid")
    scored = score_batch(records, WordLists.load(spark, data_dir), table(spark, data_dir, "vectorizer_terms"),
                         table(spark, data_dir, "classifier_weights"))
    of_batches = records_of_batches(scored, table(spark, data_dir, "stream_batches"), also=("model",))
    metrics = binary_metrics(outcome_counts(of_batches, ["batch_id", "model"]), ["batch_id", "model"])
    return merge_evaluations(spark, rounded_metrics(metrics, ["batch_id", "model"]), store)


def catch_up_stream_scoring(spark: SparkSession, data_dir: str, folder: str | None = None,
                            start_offsets: dict[tuple[str, int], int] | None = None) -> DataFrame:
    """Score the landed records that no finished micro-batch read and return the store.

    ``start_offsets`` maps (topic, partition) to the first offset to look at; partitions
    that it doesn't name are read from their beginning. Records that the store under
    ``folder`` already holds are left out, so a stopped or repeated run adds each once."""
    folder = folder or job_folder(spark, "catch_up")
    records = dedupe_records(table(spark, data_dir, "news_messages"))
    if start_offsets:
        starts = spark.createDataFrame([(t, p, o) for (t, p), o in start_offsets.items()],
                                       "topic string, kafka_partition int, _start long")
        records = records.join(F.broadcast(starts), ["topic", "kafka_partition"], "left").where(
            "_start is null or kafka_offset >= _start").drop("_start")
    missed = clean_records(decode_records(missed_records(records, table(spark, data_dir, "stream_batches")))).where("valid")
    store = os.path.join(folder, "store")
    append_predictions(spark, unstored_records(missed, stored_ranges(spark, store)), uuid.uuid4().hex, 0, WordLists.load(spark, data_dir),
                       table(spark, data_dir, "vectorizer_terms"), table(spark, data_dir, "classifier_weights"), store,
                       os.path.join(folder, "evaluations"))
    return read_store(spark, store).select("topic", "kafka_partition", "kafka_offset", "model", "id", "text_short",
                                           "label", "prediction")
