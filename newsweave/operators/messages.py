"""Landed message records: de-duplication, decoding, cleaning and audits.

A record is identified by (topic, kafka_partition, kafka_offset); rows equal in those
are copies landed twice. All audits here are partial aggregates or bounded windows, so
a hot partition or a payload resent many times never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweave.functions.text import clean_stream_text

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
MESSAGE_SCHEMA = "text variant, label int"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "end of message"
# A quote inside a JSON string is escaped, so this can only be a key and its number.
TEXT_NUMBER = r'("text"[ \t\r\n]*:[ \t\r\n]*)(-?[0-9][0-9.eE+-]*)'


def dedupe_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, kafka_partition, kafka_offset)."""
    return messages.dropDuplicates(RECORD_KEY)


def payload_text(value) -> "F.Column":
    """The payload bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_json_object(body: Column) -> Column:
    """Whether a string is one JSON object and nothing else.

    The parser stops after the first complete value, so the string is parsed as the first
    of two array elements: whatever follows the object then breaks or lengthens the array."""
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(f', "{END}"]')), "array<string>", STRICT_JSON)
    alone = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == END)
    return F.coalesce(body.rlike(r"^[ \t\r\n]*\{") & alone, F.lit(False))


def decode_records(records: DataFrame) -> DataFrame:
    """Add is_object, text and label decoded from the JSON payload.

    Field names match exactly. A number as text keeps its digits as written, so it's quoted
    before parsing. A text that is neither a string nor a number is null, and
    so is a label that is not a JSON integer (1.0, "1", true). A value that is not one
    JSON object gives null text and label."""
    body = payload_text(F.col("value"))
    written = F.schema_of_variant(F.col("_m.text")).rlike("^(STRING|BIGINT|DOUBLE|DECIMAL.*)$")
    return records.withColumns({
        "is_object": is_json_object(body),
        "_m": F.from_json(F.regexp_replace(body, TEXT_NUMBER, '$1"$2"'), MESSAGE_SCHEMA, STRICT_JSON),
    }).withColumns({
        "text": F.when(F.col("is_object") & written, F.col("_m.text").cast("string")),
        "label": F.when(F.col("is_object"), F.col("_m.label")),
    }).drop("_m")


def clean_records(decoded: DataFrame) -> DataFrame:
    """Add clean_text (the stream cleaner) and valid (scoreable)."""
    clean = clean_stream_text(F.col("text"))
    return decoded.withColumn("clean_text", clean).withColumn(
        "valid", F.coalesce(F.col("clean_text").isNotNull() & (F.length("clean_text") > 10)
                            & F.col("label").isin(0, 1), F.lit(False)))


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add reason, the first check a decoded, cleaned record fails (null when valid)."""
    reason = (F.when(~F.col("is_object"), F.lit("bad_payload"))
              .when(F.col("text").isNull(), F.lit("no_text"))
              .when(F.col("label").isNull(), F.lit("no_label"))
              .when(~F.col("label").isin(0, 1), F.lit("bad_label"))
              .when(F.length("clean_text") <= 10, F.lit("short_text")))
    return df.withColumn("reason", reason)


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, range, gaps, repeats and next offset."""
    per_offset = messages.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    g = per_offset.groupBy("topic", "kafka_partition").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"))
    return g.select("topic", "kafka_partition", F.col("n_rows").cast("long").alias("n_rows"),
                    "n_records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
                    (F.col("n_rows") - F.col("n_records")).cast("long").alias("n_repeated"),
                    (F.col("max_offset") + 1).alias("next_offset"))


def lateness(records: DataFrame, block: int = 100_000) -> DataFrame:
    """Add prior_max_ts, the latest kafka_ts among earlier offsets of the same partition.

    A running maximum over a whole topic partition would put the partition in one task.
    Offsets are cut into blocks instead: each block's maximum is computed in parallel,
    a small window over block maxima gives the maximum before each block, and a window
    within each block (at most `block` rows) finishes the job."""
    part = ["topic", "kafka_partition"]
    blocked = records.withColumn("_blk", F.floor(F.col("kafka_offset") / block))
    block_max = blocked.groupBy(*part, "_blk").agg(F.max("kafka_ts").alias("_bmax"))
    before = block_max.withColumn(
        "_before", F.max("_bmax").over(Window.partitionBy(*part).orderBy("_blk")
                                        .rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    within = Window.partitionBy(*part, "_blk").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn("_in", F.max("kafka_ts").over(within))
            .join(before, part + ["_blk"])
            .withColumn("prior_max_ts", F.greatest("_in", "_before"))
            .drop("_blk", "_in", "_before"))
