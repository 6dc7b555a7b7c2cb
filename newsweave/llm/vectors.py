"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations learned on a bounded sample turn every vector into balanced bits. The bits are
cut into chunks, one table for each, and vectors of one label that agree on a whole chunk
meet there. Their cosines are then taken on the original vectors in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweave.llm.common import components, cut
from newsweave.llm.near_dups import BLOCK, first_reached


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A projection whose signs are balanced bits: principal axes, then a rotation that
    alternates between the nearest signs and the best fit to them."""
    axes = np.linalg.svd(np.atleast_2d(np.cov(sample.T)))[0]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal(axes.shape))[0]
    on_axes = sample @ axes
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(on_axes @ rotation).T @ on_axes)
        rotation = (u @ v).T
    return axes @ rotation


def plan_tables(rows: int, cosine: float, miss: float) -> tuple[int, int]:
    """Bits in a chunk, so that unrelated vectors rarely share one, and the number of tables
    that leaves a pair of the least wanted cosine unfound with a probability of ``miss``."""
    bits = max(8, math.ceil(math.log2(max(rows, 2))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - agree))


def _pairs_in(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the rows' two blocks, counted in the first table that shows each pair."""
    out = []
    for (table, cross), at in rows.groupby(["bucket", "cross"]).indices.items():
        part = rows.iloc[at]
        x = np.stack(part["vector"].to_numpy()).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        keys, number = np.stack(part["keys"].to_numpy()), int(part["table"].iloc[0])
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, False)
        if cross:
            block = part["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        for earlier in range(number):
            if not linked.any():
                break
            linked &= keys[:, None, earlier] != keys[None, :, earlier]
        found = linked.any(axis=1)
        ids = part["id"].to_numpy()
        out.append(pd.DataFrame({"a": ids, "n": linked @ part["copies"].to_numpy(), "b": ids[first_reached(linked)]})[found])
    return pd.concat(out).astype("int64") if out else pd.DataFrame({"a": [], "n": [], "b": []}).astype("int64")


def links_of_width(classes: DataFrame, width: int, total: int, cosine: float, miss: float, sample_rows: int) -> DataFrame:
    """Links (a, n, b) between ``total`` distinct vectors of one length: a has n links, and b
    is one that it reaches."""
    share = min(1.0, sample_rows / max(total, 1))
    sample = [r[0] for r in classes.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").collect()]
    bits, tables = plan_tables(total, cosine, miss)
    if len(sample) > 1:
        known = np.array(sample)
        known /= np.linalg.norm(known, axis=1, keepdims=True)
        planes = np.concatenate([learn_rotation(known, k) for k in range(-(-bits * tables // width))], axis=1)[:, :bits * tables]
    else:
        planes = np.zeros((width, bits * tables))

    @F.pandas_udf("array<long>")
    def chunk_keys(column: pd.Series) -> pd.Series:
        signs = (np.stack(column.to_numpy()) @ planes > 0).reshape(len(column), tables, bits)
        return pd.Series(list(signs @ (1 << np.arange(bits, dtype=np.int64))))

    coded = cut(classes.withColumn("keys", chunk_keys("vector")))
    places = coded.select("rep", "label", F.posexplode("keys").alias("table", "chunk")).select(
        "rep", "table", F.xxhash64("label", "table", "chunk").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    bins = max(1, total * tables // (8 * BLOCK))
    dealt = (places.join(shared, "bucket").withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("rep", "table", "bucket", mine.alias("block"), F.least(mine, "other").alias("i"), F.greatest(mine, "other").alias("j"),
                     F.when(blocks == 1, F.pmod("bucket", F.lit(bins))).otherwise(F.col("bucket")).alias("home")))
    met = dealt.join(coded.select("rep", "vector", "keys", "copies"), "rep").select(
        F.col("rep").alias("id"), "table", "bucket", "block", "i", "j", "home", "vector", "keys", "copies", (F.col("i") != F.col("j")).alias("cross"))
    return cut(met.groupBy("home", "i", "j").applyInPandas(lambda rows: _pairs_in(rows, cosine), "a long, n long, b long"))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = 0.93, miss: float = 0.005, sample_rows: int = 20_000) -> DataFrame:
    """Link vectors of equal, non-null label with a cosine of ``cosine`` or more.

    Returns one row per input row: id_col, n_links (vectors linked directly, exact copies
    included), component_id (the smallest id reachable over links, its own included) and
    kept (whether that is its own). Vectors that are null, zero, or hold null or
    non-finite numbers link with nothing; others link with those of their length.
    ``sample_rows`` bounds the vectors of a length that rotations are learned from. Every
    vector is in every table of its length, and equal vectors of a label are compared once.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    valid = own.where("id is not null and label is not null and size(vector) > 0").where(
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(vector, x -> x != 0)")
    classes = cut(valid.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    links = spark.createDataFrame([], "a long, n long, b long")
    for width, total in classes.groupBy(F.size("vector")).count().where("count > 1").collect():
        links = links.unionByName(links_of_width(classes.where(F.size("vector") == width), width, total, cosine, miss, sample_rows))
    counts = links.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "rep")
    joined = components(links.select("a", "b")).withColumnRenamed("node", "rep")
    found = (classes.join(counts, "rep", "left").join(joined, "rep", "left")
             .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "rep").alias("c")))
    return own.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("c", "id").alias("component_id"), F.coalesce(F.coalesce("c", "id") == F.col("id"), F.lit(False)).alias("kept"))
