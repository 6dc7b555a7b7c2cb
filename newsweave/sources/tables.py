"""Readers for the stored tables and the word lists the normaliser needs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Word lists and model tables are collected into the plan as literals; they are fixed
# resources, and this bound is the proof of their size.
MAX_RESOURCE_ROWS = 200_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored parquet table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def bounded_rows(df: DataFrame, what: str, limit: int = MAX_RESOURCE_ROWS) -> list:
    """Collect a small resource table after checking its size against a bound."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is too large to ship to tasks")
    return rows


def read_articles_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                      multi_line: bool = True) -> DataFrame:
    """A headed article file as exported by spreadsheet tools (quoted, multi-line)."""
    return (spark.read.option("header", True).option("encoding", encoding)
            .option("multiLine", multi_line).option("escape", '"').csv(path))


def read_feed_tsv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headed tab-separated labelled feed."""
    return (spark.read.option("header", True).option("sep", "\t")
            .option("multiLine", multi_line).option("escape", '"').csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV, quoting as needed and keeping spaces as they are."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def unnamed_columns(df: DataFrame) -> list[str]:
    """Columns that stand for a blank or stray header: names containing 'unnamed' in any
    case, and Spark's ``_c<N>`` names for blank CSV headers."""
    out = []
    for c in df.columns:
        low = c.lower()
        if "unnamed" in low or (low.startswith("_c") and low[2:].isdigit()):
            out.append(c)
    return out
