"""Which landed records the finished micro-batches of a stream read.

A batch log has one row per batch and topic partition with the range of offsets read.
Ranges and records meet on blocks of offsets, so a range join becomes an equality join
whose size stays in proportion to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweave.operators.messages import RECORD_KEY

BLOCK_OFFSETS = 1000


def in_ranges(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Records with the batch_id of every range that holds them; once for each range."""
    block = lambda offset: F.floor(offset / BLOCK_OFFSETS)
    ranges = batches.where("from_offset < until_offset").select(
        "batch_id", "topic", "kafka_partition", "from_offset", "until_offset",
        F.explode(F.sequence(block(F.col("from_offset")), block(F.col("until_offset") - 1))).alias("_block"))
    return (records.withColumn("_block", block(F.col("kafka_offset")))
            .join(ranges, ["topic", "kafka_partition", "_block"])
            .where("kafka_offset >= from_offset and kafka_offset < until_offset")
            .drop("_block", "from_offset", "until_offset"))


def records_of_batches(records: DataFrame, batches: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Each batch's distinct records with its batch_id. ``also`` names further columns of
    the records' key, such as the model of a prediction."""
    return in_ranges(records, batches).dropDuplicates(["batch_id", *RECORD_KEY, *also])


def missed_records(records: DataFrame, batches: DataFrame) -> DataFrame:
    """The records that no batch read."""
    return records.join(in_ranges(records.select(*RECORD_KEY), batches), RECORD_KEY, "left_anti")
