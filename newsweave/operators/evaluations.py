"""The per-batch evaluation table: a write log merged into current rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVALUATION_KEY = ["batch_id", "model"]
MEASURES = ["accuracy", "precision", "recall", "f1_score"]


def write_time(ts: Column) -> Column:
    """Local ISO 8601 write time as a zone-less timestamp; no fraction means zero."""
    return F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]")) \
        .cast("timestamp_ntz")


def current_evaluations(writes: DataFrame, key: list[str] = EVALUATION_KEY) -> DataFrame:
    """One row per key: the latest write, ties to the greater accuracy, precision, recall
    and F1, then to the greater other columns. A max over a struct is a partial aggregate,
    so a key written many times is reduced before the shuffle."""
    others = [c for c in writes.columns if c not in (*key, "timestamp", *MEASURES)]
    latest = F.max(F.struct(write_time(F.col("timestamp")).alias("_time"), *MEASURES, "timestamp", *others)).alias("_row")
    return writes.groupBy(*key).agg(latest).select(*key, *[f"_row.{c}" for c in ("timestamp", *MEASURES, *others)])
