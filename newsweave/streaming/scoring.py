"""Structured Streaming jobs over landed message records and the prediction store.

The scoring stream decodes, cleans and filters records on the stream itself, then
scores each micro-batch inside foreachBatch with the same DataFrame operators as the
batch jobs. Every attempt at a batch writes to its own partition and is published by a
marker that is written last, so a part-written attempt is never read. The stream lets each
record through once, and records that the store held when the stream started are left out
before scoring, whichever run or file brought them.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.operators.batches import missed_records
from newsweave.operators.features import linear_scores
from newsweave.operators.messages import RECORD_KEY, clean_records, decode_records
from newsweave.operators.metrics import binary_metrics, outcome_counts
from newsweave.operators.normalize import WordLists, add_normalized
from newsweave.session import file_system
from newsweave.sources.evaluation_table import merge_evaluations
from newsweave.streaming.offsets import first_time, offset_ranges

STORE_SCHEMA = ("topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, model string, "
                "id string, text_short string, label int, prediction double, batch_id long, attempt string")
RUN_KEY = ["run", "batch_id", "model"]
COUNTS = ["total", "correct", "fake_predicted", "real_predicted", "fake_true", "real_true"]


def prediction_id(model: str = "model") -> "F.Column":
    """A UUID-shaped id that depends only on the record key and the model."""
    h = F.md5(F.concat_ws("|", F.col("topic"), F.col("kafka_partition").cast("string"),
                          F.col("kafka_offset").cast("string"), F.col(model)))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table (parquet files named ``<name>.parquet`` or a folder of that name)
    read as a stream, with at most ``max_files`` files in a micro-batch if given.

    For landed records, ``spark.readStream.format("kafka")`` gives the same columns when
    a Kafka connector is on the classpath and can be passed to the pipeline instead."""
    path = os.path.join(folder, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def valid_message_stream(stream: DataFrame) -> DataFrame:
    """Decoded and cleaned records, with ``valid`` for the scoreable ones; stateless, so it runs
    per micro-batch.

    A stream leaves the filter to its batch function: Spark moves a filter below the decoding and
    then decodes a record again for each column that the condition needs."""
    return clean_records(decode_records(stream)).select(*RECORD_KEY, "kafka_ts", "clean_text", "label", "valid")


def score_batch(batch: DataFrame, lists: WordLists, vocab: DataFrame, weights: DataFrame) -> DataFrame:
    """Prediction rows of one batch of valid records for every model.

    What a row tells of its record is part of the scores' key, so each text is read once. Records
    without a whole key give no rows."""
    once = batch.dropna(subset=RECORD_KEY).dropDuplicates(RECORD_KEY)
    recs = add_normalized(once, {"norm": "clean_text"}, lists).withColumn("text_short", F.substring("norm", 1, 100))
    scores = linear_scores(recs, [*RECORD_KEY, "kafka_ts", "text_short", "label"], "norm", vocab, weights)
    return scores.select(*RECORD_KEY, "kafka_ts", "model", prediction_id().alias("id"), "text_short", "label",
                         F.col("prediction").cast("double").alias("prediction"))


def rounded_metrics(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of an evaluation table: metrics to 4 decimals, ties to even, and the write time."""
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return metrics.select(*keys, stamp.alias("timestamp"), *[
        F.format_number(F.col(c), 4).cast("double").alias(c) for c in ("accuracy", "precision", "recall", "f1_score")])


def append_predictions(spark: SparkSession, batch: DataFrame, run: str, batch_id: int, lists: WordLists, vocab: DataFrame,
                       weights: DataFrame, store: str, evaluations: str) -> None:
    """Score valid records and append their predictions to the store.

    The batch's metrics and counts go to the evaluation table first, one row per run, batch and
    model. If the job dies before the predictions are published, the repeated batch replaces them."""
    attempt = uuid.uuid4().hex
    mark = {"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)}
    scored = score_batch(batch, lists, vocab, weights).persist()
    if not scored.isEmpty():
        scored.withColumns(mark).write.mode("append").partitionBy(*mark).parquet(store)
        metrics = binary_metrics(outcome_counts(scored, ["model"]), ["model"]).withColumns({"run": F.lit(run), "batch_id": mark["batch_id"]})
        rows = rounded_metrics(metrics, RUN_KEY).join(model_counts(scored), "model")
        merge_evaluations(spark, rows, evaluations, RUN_KEY)
        publish_attempt(spark, store, attempt)
    scored.unpersist()


def run_scoring_stream(spark: SparkSession, source: DataFrame, lists: WordLists, vocab: DataFrame,
                       weights: DataFrame, store: str, evaluations: str, checkpoint: str):
    """Start the scoring stream; returns the StreamingQuery (run with availableNow)."""
    vocab = vocab.cache()
    weights = weights.cache()
    before = stored_ranges(spark, store)
    before = before and before.persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        append_predictions(spark, unstored_records(batch.filter("valid"), before), stream_id(spark, checkpoint), batch_id, lists, vocab, weights,
                           store, evaluations)

    return (valid_message_stream(first_time(source)).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint through all restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def publish_attempt(spark: SparkSession, store: str, attempt: str) -> None:
    """Make a fully written attempt visible to readers of the store."""
    fs, path = file_system(spark, os.path.join(store, "_published", attempt))
    fs.mkdirs(path)


def published_attempts(spark: SparkSession, store: str) -> list[str]:
    """Names of the attempts that are visible to readers of the store."""
    fs, path = file_system(spark, os.path.join(store, "_published"))
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def published_rows(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the store that published attempts wrote."""
    return spark.read.parquet(store).where(F.col("attempt").isin(published_attempts(spark, store)))


def stored_ranges(spark: SparkSession, store: str) -> DataFrame | None:
    """Offsets of the records in the store, as ranges; None for a new store."""
    return offset_ranges(published_rows(spark, store)) if path_exists(spark, store) else None


def unstored_records(batch: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """The records of a batch outside the given ranges of offsets."""
    return batch if ranges is None else missed_records(batch, ranges.withColumn("batch_id", F.lit(0)))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All published predictions; none if nothing was ever written to the store."""
    return published_rows(spark, store) if path_exists(spark, store) else spark.createDataFrame([], STORE_SCHEMA)


def hourly_metrics(predictions: DataFrame) -> DataFrame:
    """Metrics per hour of record time and model; late records count in their own hour."""
    p = predictions.withColumn("hour", F.timestamp_seconds(F.floor(F.unix_seconds("kafka_ts") / 3600) * 3600))
    m = binary_metrics(outcome_counts(p, ["hour", "model"]), ["hour", "model"])
    return m.select("hour", "model", F.col("n").cast("long").alias("n"), "accuracy", "precision", "recall",
                    "f1_score")


def model_counts(predictions: DataFrame) -> DataFrame:
    """Rows, right rows, and rows per predicted and true class of each model."""
    return predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        F.count_if(F.col("prediction") == 1.0).alias("fake_predicted"),
        F.count_if(F.col("prediction") == 0.0).alias("real_predicted"),
        F.count_if(F.col("label") == 1).alias("fake_true"),
        F.count_if(F.col("label") == 0).alias("real_true"))


def running_totals_stream(stream: DataFrame) -> DataFrame:
    """Per-model totals over a prediction stream, each id once, kept in state."""
    return model_counts(stream.dropDuplicates(["id"]))


def stored_totals(evaluations: DataFrame) -> DataFrame:
    """Totals of all scored micro-batches per model, from the counts that each batch left.

    They go on from batch to batch and through restarts without reading a prediction again."""
    return evaluations.groupBy("model").agg(*[F.sum(c).alias(c) for c in COUNTS])


def daily_volume_stream(stream: DataFrame) -> DataFrame:
    """Records per UTC day of record time, valid and by label, each record once.

    There is no watermark, so a record counts in its own day however late it comes. The
    state holds ranges of offsets and the days' counts, not the records."""
    recs = clean_records(decode_records(first_time(stream)))
    return recs.groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("kafka_ts") / 86400).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("valid").alias("n_valid"),
        F.count_if(F.col("valid") & (F.col("label") == 1)).alias("n_fake"),
        F.count_if(F.col("valid") & (F.col("label") == 0)).alias("n_real"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p = file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its file system."""
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def latest_epoch(spark: SparkSession, target: str) -> str:
    """The newest fully written epoch folder of a complete-mode aggregate under target."""
    fs, p = file_system(spark, target)
    epochs = [s.getPath().getName() for s in fs.listStatus(p)
              if s.getPath().getName().startswith("epoch=") and path_exists(spark, f"{s.getPath()}/_SUCCESS")]
    return os.path.join(target, max(epochs, key=lambda e: int(e.split("=")[1].split("-")[0])))


def run_complete_aggregate(agg: DataFrame, target: str, checkpoint: str):
    """Run a streaming aggregate in complete mode; every batch writes the whole result
    table to a new epoch folder, and readers take the newest (see latest_epoch)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(os.path.join(target, f"epoch={batch_id}-{uuid.uuid4().hex}"))

    return (agg.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
