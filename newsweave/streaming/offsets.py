"""Records of a topic that a stream has seen, kept as ranges of offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsweave.session import send_with_jobs

send_with_jobs(__name__)

# Offsets of one topic partition that share a state; a busy partition is spread over many tasks.
# A Python worker holds all records of a block that a micro-batch brings, so blocks are small.
BLOCK_OFFSETS = 1 << 12
STATE = "starts array<long>, ends array<long>"


def with_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add single offsets to disjoint sorted ranges [start, end); neighbours merge."""
    lows, highs = np.concatenate([starts, offsets]), np.concatenate([ends, offsets + 1])
    order = np.argsort(lows, kind="stable")
    lows, highs = lows[order], np.maximum.accumulate(highs[order])
    opens = np.ones(len(lows), bool)
    opens[1:] = lows[1:] > highs[:-1]
    closes = np.append(opens[1:], True)[:len(opens)]
    return lows[opens], highs[closes]


def held(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the ranges."""
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at >= 0) & (offsets < np.append(ends, 0)[at])


def _let_new_through(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.asarray(v, np.int64) for v in (state.get if state.exists else ([], [])))
    for frame in frames:
        offsets = frame["kafka_offset"].to_numpy()
        new = ~(held(starts, ends, offsets) | frame["kafka_offset"].duplicated().to_numpy())
        starts, ends = with_offsets(starts, ends, offsets[new])
        yield frame[new]
    state.update((starts.tolist(), ends.tolist()))


def first_time(stream: DataFrame) -> DataFrame:
    """The records of a stream, each (topic, kafka_partition, kafka_offset) once.

    The state has one list of ranges for every 4,096 offsets of a partition, so it grows with the
    gaps between the offsets seen, not with the records, and late or repeated records are told
    apart however old they are. Record times pass as whole numbers and keep their exact value."""
    rows = stream.withColumns({"kafka_ts": F.unix_micros("kafka_ts"), "_block": F.floor(F.col("kafka_offset") / BLOCK_OFFSETS)})
    once = rows.groupBy("topic", "kafka_partition", "_block").applyInPandasWithState(
        _let_new_through, rows.schema, STATE, "append", GroupStateTimeout.NoTimeout)
    return once.withColumn("kafka_ts", F.timestamp_micros("kafka_ts")).drop("_block")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of stored records as ranges: topic, kafka_partition, from_offset, until_offset.

    Ranges end at blocks of 4,096 offsets, so no task sorts a whole topic partition."""
    block = ["topic", "kafka_partition", "_block"]
    offsets = records.select("topic", "kafka_partition", "kafka_offset").distinct().withColumn("_block", F.floor(F.col("kafka_offset") / BLOCK_OFFSETS))
    island = F.col("kafka_offset") - F.row_number().over(Window.partitionBy(*block).orderBy("kafka_offset"))
    return offsets.withColumn("_island", island).groupBy(*block, "_island").agg(
        F.min("kafka_offset").alias("from_offset"), (F.max("kafka_offset") + 1).alias("until_offset")).drop("_block", "_island")
