"""A table of metrics per micro-batch and model in which later writes replace earlier ones.

Rows lie in buckets of 1,000 batch ids. A merge rewrites the buckets that it touches into a new
folder and then publishes a small map that names the folder of every bucket. Readers follow the
newest map, so they see the table before a merge or after it, and a merge that died half-way
leaves no trace. Nothing is ever changed or deleted in place.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.operators.evaluations import EVALUATION_KEY, current_evaluations
from newsweave.session import file_system

BUCKET_BATCHES = 1000
MAPS = "_maps"


def _bucket_folders(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """Number of the newest map and the folder of each bucket; 0 and none for a new table."""
    fs, folder = file_system(spark, f"{store}/{MAPS}")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    names = [n for n in names if n.endswith(".json")]
    if not names:
        return 0, {}
    newest = max(names)
    return int(newest.split(".")[0]), json.loads(spark.read.text(f"{store}/{MAPS}/{newest}", wholetext=True).first()[0])


def read_evaluations(spark: SparkSession, store: str) -> DataFrame | None:
    """The current rows of an evaluation table; None if nothing was ever merged into it."""
    folders = _bucket_folders(spark, store)[1]
    return spark.read.parquet(*(f"{store}/{f}" for f in sorted(folders.values()))) if folders else None


def merge_evaluations(spark: SparkSession, writes: DataFrame, store: str, key: list[str] = EVALUATION_KEY) -> DataFrame:
    """Merge metric writes into the table at ``store`` and return the new table.

    A row with a known ``key`` replaces the old one unless that was written later. Merges into one
    table must run one after the other."""
    number, folders = _bucket_folders(spark, store)
    bucket = F.coalesce(F.floor(F.col("batch_id") / BUCKET_BATCHES), F.lit(-1))
    touched = [str(r[0]) for r in writes.select(bucket).distinct().collect()]
    if not touched:
        return read_evaluations(spark, store) if folders else current_evaluations(writes, key)
    old = [f"{store}/{folders[b]}" for b in touched if b in folders]
    merged = current_evaluations(spark.read.parquet(*old).unionByName(writes) if old else writes, key)
    version = f"{number + 1:010d}-{uuid.uuid4().hex}"
    merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{store}/{version}")
    folders |= {b: f"{version}/bucket={b}" for b in touched}
    fs, draft = file_system(spark, f"{store}/{MAPS}/_{version}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(folders).encode()))
    out.close()
    fs.rename(draft, file_system(spark, f"{store}/{MAPS}/{number + 1:010d}.json")[1])
    return read_evaluations(spark, store)
