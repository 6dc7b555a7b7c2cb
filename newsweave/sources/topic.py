"""A message topic kept as files: published as JSON lines, read as a stream from a chosen offset.

A topic is a folder. Each publication writes its messages as text files, one folder for each
topic partition, and then one small log file that gives every text file the offset of its first
message. Messages exist once their log file does, so a publication that died half-way leaves
none. Files are never changed, and offsets never move.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from newsweave.session import send_with_jobs

send_with_jobs(__name__)

SCHEMA = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key binary, value binary"
ARROW_SCHEMA = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                          ("kafka_ts", pa.timestamp("us", "UTC")), ("msg_key", pa.binary()), ("value", pa.binary())])
PARTITIONS = 6
# A text file is read by one task, so it holds at most this many messages.
FILE_MESSAGES = 200_000
BLOCK_BYTES, BATCH_MESSAGES = 1 << 22, 10_000


def publish(messages: DataFrame, topic: str, partitions: int = PARTITIONS, order: str | None = None) -> dict[str, int]:
    """Append messages to a topic; returns the next offset of each partition.

    ``messages`` has a text column ``value``, one line each; a null one is an empty message. They
    are dealt evenly over the partitions. With ``order``, a column of whole numbers, rows of one
    number stay together and each partition gets them in that order. Publications to one topic
    must run one after the other."""
    spark, run = messages.sparkSession, uuid.uuid4().hex
    line = F.when(F.contains("value", F.lit("\n")), F.raise_error(F.lit("a message must be a single line"))).otherwise(F.coalesce("value", F.lit("")))
    dealt = F.pmod(F.col(order) if order else F.monotonically_increasing_id(), F.lit(partitions)).cast("int")
    rows = messages.select(line.alias("value"), dealt.alias("partition"), F.col(order or "value").alias("place"))
    if order:
        rows = rows.repartitionByRange("place").sortWithinPartitions("partition", "place")
    rows.drop("place").write.partitionBy("partition").option("maxRecordsPerFile", FILE_MESSAGES).text(f"{topic}/{run}")
    partition = F.regexp_extract("_metadata.file_path", "partition=([0-9]+)/[^/]*$", 1).cast("int")
    counts = (spark.read.schema("value string").text(f"{topic}/{run}")
              .groupBy(partition.alias("partition"), F.col("_metadata.file_name").alias("file")).count().orderBy("partition", "file").collect())
    logs = _log_names(topic)
    ends = dict(_read_log(topic, logs[-1])["ends"]) if logs else {}
    starts, files = dict(ends), []
    for r in counts:
        first = ends.get(str(r["partition"]), 0)
        files.append({"path": f"{run}/partition={r['partition']}/{r['file']}", "partition": r["partition"], "first": first, "count": r["count"]})
        ends[str(r["partition"])] = first + r["count"]
    entry = {"time": datetime.now(timezone.utc).isoformat(), "starts": starts, "ends": ends, "files": files}
    system, folder = _system(topic)
    system.create_dir(f"{folder}/_log")
    draft = f"{folder}/{run}/_log.json"
    with system.open_output_stream(draft) as out:
        out.write(json.dumps(entry).encode())
    system.move(draft, f"{folder}/_log/{len(logs):010d}.json")
    return ends


def read_topic(spark: SparkSession, topic: str, starting: str | dict[int, int] = "latest") -> DataFrame:
    """The messages of a topic as a stream, in the columns of landed records.

    ``starting`` counts when the stream starts for the first time; later it goes on from its
    checkpoint. It's "earliest", "latest" (only what is published from then on) or the first
    offset to read of each partition; partitions that aren't named are read from their beginning.
    """
    spark.dataSource.register(TopicSource)
    start = starting if isinstance(starting, str) else json.dumps({str(p): o for p, o in starting.items()})
    return spark.readStream.format(TopicSource.name()).option("path", topic).option("starting", start).load()


class TopicSource(DataSource):
    """``spark.readStream.format("file_topic")`` with the options ``path`` and ``starting``."""

    @classmethod
    def name(cls) -> str:
        return "file_topic"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> "TopicReader":
        return TopicReader(self.options["path"], self.options.get("starting", "latest"))


@dataclass
class MessageRange(InputPartition):
    """Messages of one text file: skip some, then take some."""

    path: str
    partition: int
    offset: int
    skip: int
    take: int
    time: str


class TopicReader(DataSourceStreamReader):
    """Finds new messages in the topic's log; tasks read the text files that hold them."""

    def __init__(self, topic: str, starting: str):
        self.topic, self.starting = topic.rstrip("/"), starting

    def initialOffset(self) -> dict:
        if self.starting == "earliest":
            return {}
        return self.latestOffset() if self.starting == "latest" else json.loads(self.starting)

    def latestOffset(self) -> dict:
        logs = _log_names(self.topic)
        return _read_log(self.topic, logs[-1])["ends"] if logs else {}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        found: list[InputPartition] = []
        for name in reversed(_log_names(self.topic)):
            log = _read_log(self.topic, name)
            for f in log["files"]:
                low = max(f["first"], start.get(str(f["partition"]), 0))
                high = min(f["first"] + f["count"], end.get(str(f["partition"]), 0))
                if low < high:
                    found.append(MessageRange(f["path"], f["partition"], low, low - f["first"], high - low, log["time"]))
            if all(start.get(p, 0) >= log["starts"].get(p, 0) for p in end):
                break
        return found or [MessageRange("", 0, 0, 0, 0, "")]

    def read(self, part: MessageRange) -> Iterator[pa.RecordBatch]:
        if not part.take:
            return
        offset, stop, name = part.offset, part.offset + part.take, self.topic.rsplit("/", 1)[-1]
        for lines in _lines(f"{self.topic}/{part.path}", part.skip):
            lines = lines[:stop - offset]
            n = len(lines)
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * n), pa.array([part.partition] * n, pa.int32()), pa.array(range(offset, offset + n), pa.int64()),
                pa.array([datetime.fromisoformat(part.time)] * n, pa.timestamp("us", "UTC")), pa.nulls(n, pa.binary()), pa.array(lines, pa.binary())],
                schema=ARROW_SCHEMA)
            offset += n
            if offset == stop:
                return


def _system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


def _log_names(topic: str) -> list[str]:
    system, folder = _system(topic)
    found = system.get_file_info(fs.FileSelector(f"{folder}/_log", allow_not_found=True))
    return sorted(f.base_name for f in found if f.base_name.endswith(".json"))


def _read_log(topic: str, name: str) -> dict:
    system, folder = _system(topic)
    with system.open_input_stream(f"{folder}/_log/{name}") as log:
        return json.loads(log.read())


def _lines(path: str, skip: int) -> Iterator[list[bytes]]:
    """Lists of lines of a text file after the first ``skip``."""
    system, path = _system(path)
    with system.open_input_stream(path) as text:
        rest = b""
        while block := text.read(BLOCK_BYTES):
            *lines, rest = (rest + block).split(b"\n")
            skipped = min(skip, len(lines))
            skip -= skipped
            for i in range(skipped, len(lines), BATCH_MESSAGES):
                yield lines[i:i + BATCH_MESSAGES]
