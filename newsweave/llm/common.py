"""Helpers shared by the corpus operators: text units, lineage cuts and components."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.session import checkpoint_root

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def cut(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    The written table replaces the lineage, so a lost executor never repeats the work
    above it, and its size is known to the planner."""
    path = f"{checkpoint_root(df.sparkSession)}/cut-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has two long columns a and b; the result has one row per node that occurs
    in it: node, component (the smallest node id that it reaches). In every round each
    node merges into its neighbour of least seeded hash, edges are renamed to the merged
    nodes, and inner edges go; the number of nodes falls by a constant factor, whatever
    the shape of the graph. Neighbourhoods are only ever reduced to a minimum, so a node
    with very many links needs no more memory than any other. Rows with a null end are
    ignored.
    """
    edges = cut(_distinct_links(edges))
    labels, seed = None, 0
    while not edges.isEmpty():
        seed += 1
        rank = lambda c: F.xxhash64(F.lit(seed), F.col(c))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min(F.struct(rank("b").alias("r"), F.col("b").alias("to"))).alias("m"))
        merged = cut(least.select(F.col("a").alias("node"),
                                  F.when(F.col("m.r") < rank("a"), F.col("m.to")).otherwise(F.col("a")).alias("to")))
        edges = cut(_distinct_links(
            edges.join(merged.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b"))))
        if labels is None:
            labels = merged.withColumnRenamed("to", "root")
        else:
            labels = cut(labels.join(merged.select(F.col("node").alias("root"), "to"), "root", "left")
                         .select("node", F.coalesce("to", "root").alias("root")))
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(least, "root").select("node", "component")


def _distinct_links(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
