"""Near-duplicate documents: banded MinHash candidates with sequential Bayesian checks.

1. Every text becomes its set of word shingles, a MinHash signature and band keys.
   Texts with equal sets form a class; only one representative goes on.
2. Representatives that share a band key are candidates. Small buckets give their pairs.
   A large bucket gives a star, so its output stays in proportion to its members.
3. The signatures of candidate pairs are compared batch by batch. A pair goes as soon as
   the posterior probability of the wanted similarity falls below ``miss``.
4. What survives forms groups of documents that may be linked. Each group's whole texts
   meet in one task, or in tasks of two blocks each where the group is large, and links
   are confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweave.llm.common import components, cut
from newsweave.llm.shingles import mix, shingle_sets

BANDS, ROWS = 32, 5
BATCH = 32
BUCKET_PAIRS = 32
BLOCK = 512

_MULTIPLY = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ADD = (mix(np.arange(1001, BANDS * ROWS + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 4096):
        least = np.minimum(least, (low[k: k + 4096, None] * _MULTIPLY + _ADD).min(axis=0))
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for equal values in different bands."""
    rows = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]) + np.uint64(7)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, n_shingles, set_key, bands, signature) per row; the last three are null for
    a text without words. Signatures keep 16 bits of each value."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, kept = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                if len(shingles):
                    kept.append(_signature(shingles))
            found = np.stack(kept) if kept else np.empty((0, BANDS * ROWS), np.uint32)
            bands, short, k = list(_band_keys(found)), found.astype(np.uint16), iter(range(len(found)))
            rows = [next(k) if n else None for n in sizes]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array([None if r is None else bands[r] for r in rows], pa.list_(pa.int64())),
                pa.array([None if r is None else short[r].tobytes() for r in rows], pa.binary()),
            ], ["id", "n_shingles", "set_key", "bands", "signature"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sketch, "id long, n_shingles long, set_key binary, bands array<long>, signature binary")


@lru_cache
def needed_matches(similarity: float, miss: float) -> tuple[int, ...]:
    """For each number of compared values, a multiple of BATCH, the fewest matches at which
    P(J >= similarity) >= miss, under a uniform prior of J."""
    j = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(j) + (n - m) * np.log1p(-j)
            mass = np.exp(log - log.max())
            if mass[j >= similarity].sum() >= miss * mass.sum():
                break
        out.append(m)
    return tuple(out)


def likely(pairs: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The candidate pairs (a, b, sa, sb) that no signature batch rules out."""

    @F.pandas_udf("boolean")
    def survives(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (left, right))
        alive, matches = np.arange(len(x)), np.zeros(len(x), np.int64)
        for k, least in enumerate(needed_matches(similarity, miss)):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        out = np.zeros(len(x), bool)
        out[alive] = True
        return pd.Series(out)

    return pairs.where(survives("sa", "sb")).select("a", "b")


def first_reached(links: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix the first node of its component."""
    root = np.full(len(links), -1)
    for i in range(len(links)):
        if root[i] < 0:
            reached, root[i] = [i], i
            while reached:
                new = np.flatnonzero(links[reached].any(axis=0) & (root < 0))
                root[new] = i
                reached = list(new)
    return root


def linked_in(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one in its component, where sets are linked if
    100 * intersection >= percent * union. All intersections come from one incidence matrix."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = held > 1
    column = np.cumsum(shared) - 1
    owner, column = owner[shared[codes]], column[codes[shared[codes]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, step = np.zeros((n, n), np.float32), 4096
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, (first, first + step))
        held_by = np.zeros((n, step), np.float32)
        held_by[owner[a:b], column[a:b] - first] = 1
        common += held_by @ held_by.T
    common = common.astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return first_reached(links)


def confirmed_links(docs: DataFrame, groups: DataFrame, id_col: str, text_col: str, width: int,
                    percent: int) -> DataFrame:
    """Links (a, b) that join what the full shingle sets connect inside each group.

    Small groups share a task's call. A group of more than BLOCK documents is dealt as
    pairs of blocks, so no task ever holds more than two blocks of it."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    bins = int(sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK + 1
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = (groups.join(sizes, "component").withColumnRenamed("node", "id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("id", "component",
                     F.when(blocks == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")).alias("home"),
                     (blocks > 1).alias("large"), F.least(mine, "other").alias("i"), F.greatest(mine, "other").alias("j")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(rows["text"], pa.large_string()), width))
        out = []
        for _, at in rows.groupby("component").indices.items():
            if len(at) > 1:
                ids = rows["id"].to_numpy()[at]
                out.append(pd.DataFrame({"a": ids[linked_in([sets[k] for k in at], percent)], "b": ids}))
        found = pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})
        return found[found["a"] != found["b"]].astype("int64")

    # A merge join at every size: disk use then doesn't jump once the groups outgrow a broadcast.
    return texts.join(dealt.hint("merge"), "id").groupBy("home", "large", "i", "j").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of percent / 100 or more.

    Returns one row per input row: id_col, n_shingles (size of its set), component_id (the
    smallest id reachable over links, its own included) and kept (whether that is its own).
    Texts without words, null ones included, link with nothing. Repeated rows share their
    component. A row without an id has a null component_id unless its text has others, and
    isn't kept. Other columns of ``docs`` are not read.
    """
    drawn = cut(sketches(docs, id_col, text_col, width))
    classes = cut(drawn.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(
        F.min("id").alias("rep"), F.first("bands").alias("bands"), F.first("signature").alias("signature")))
    places = classes.select("rep", F.explode("bands").alias("bucket"))
    buckets = places.groupBy("bucket").agg(F.count("*").alias("n"), F.min("rep").alias("head")).where("n > 1")
    shared = cut(places.join(buckets, "bucket"))
    small = (shared.where(F.col("n") <= BUCKET_PAIRS).groupBy("bucket").agg(F.sort_array(F.collect_set("rep")).alias("m"))
             .select("m", F.posexplode("m").alias("k", "a"))
             .select("a", F.explode(F.slice("m", F.col("k") + 2, BUCKET_PAIRS)).alias("b")).distinct())
    signed = lambda name, s: classes.select(F.col("rep").alias(name), F.col("signature").alias(s))
    pairs = likely(small.join(signed("a", "sa"), "a").join(signed("b", "sb"), "b"), percent / 100, miss)
    stars = shared.where(F.col("n") > BUCKET_PAIRS).select(F.col("head").alias("a"), F.col("rep").alias("b"))
    groups = cut(components(pairs.unionByName(stars)))
    links = confirmed_links(docs, groups, id_col, text_col, width, percent)
    joined = components(links)
    owner = classes.select("set_key", "rep").join(joined.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return (drawn.select("id", "n_shingles", "set_key").join(owner, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(False))))
