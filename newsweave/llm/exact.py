"""Exact de-duplication against a history of text digests held in minimal perfect hashes.

A history is a table of distinct digests with the document that wins each and the number
of its copies. It is split by digest into shards of a few thousand entries. Each shard is
a minimal perfect hash: levels of bits in which every digest owns one bit, whose rank is
its slot. A slot holds the full digest, the winner and the count. Any digest at all maps
to some slot, so a lookup compares all 32 bytes. A table without a history of its own uses
its earlier half as one: later rows are looked up in it, and those it doesn't hold are
grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.llm.common import cut, lower_ascii
from newsweave.llm.shingles import mix

SHARD_DIGESTS = 2048
PIECE_ROWS = 4096
DIGEST_BYTES = 32
NO_ID = -2 ** 63


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text after lower-casing A-Z; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def _words(digests: np.ndarray) -> np.ndarray:
    return digests.view(np.uint64).reshape(-1, DIGEST_BYTES // 8)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest falls at a level."""
    return (mix(words[:, 1] + np.uint64(level) * (words[:, 2] | np.uint64(1))) % np.uint64(size)).astype(np.int64)


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """Bit levels of a minimal perfect hash over distinct digests (dtype S32 viewed as V32).

    A digest that is alone at its place owns that bit; those that collide try the next level."""
    levels, left = [], _words(digests)
    while len(left):
        size = max(8, 2 * len(left))
        place = _places(left, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[place]]
    return levels


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """Slot of every digest, from 0 to the number of entries less 1; a digest that isn't an
    entry gets any slot or -1."""
    words, slots, before = _words(digests), np.full(len(digests), -1), 0
    for level, bits in enumerate(levels):
        open_ = np.flatnonzero(slots < 0)
        place = _places(words[open_], level, len(bits))
        hit = bits[place]
        slots[open_[hit]] = before + np.cumsum(bits)[place[hit]] - 1
        before += int(bits.sum())
    return slots


def _digests(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), f"V{DIGEST_BYTES}")


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _digests(rows["digest"])
    levels = build_levels(digests)
    order = np.argsort(find_slots(levels, digests))
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1], "levels": [[np.packbits(x).tobytes() for x in levels]],
        "sizes": [[len(x) for x in levels]], "digests": [digests[order].tobytes()],
        "winners": [rows["winner"].to_numpy("int64")[order]], "copies": [rows["copies"].to_numpy("int64")[order]]})


def _look_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    out = rows[["id", "digest"]].assign(winner=pd.array([None] * len(rows), "Int64"), copies=pd.array([None] * len(rows), "Int64"))
    if len(rows) and len(index):
        shard = index.iloc[0]
        levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(shard["levels"], shard["sizes"])]
        asked, held = _digests(rows["digest"]), np.frombuffer(shard["digests"], f"V{DIGEST_BYTES}")
        slots = find_slots(levels, asked)
        same = (slots >= 0) & (_words(held)[slots] == _words(asked)).all(axis=1)
        for name, values in (("winner", "winners"), ("copies", "copies")):
            out.loc[same, name] = np.asarray(shard[values])[slots[same]]
    return out


def digest_history(rows: DataFrame) -> DataFrame:
    """The distinct digests of rows (id, digest): digest, winner (largest id), copies."""
    return rows.groupBy("digest").agg(F.max("id").alias("winner"), F.count("*").alias("copies"))


def look_up(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows (id, digest) with the winner and copies that a history holds for their digest, else nulls.

    A shard that many rows ask for is copied, and each copy serves a part of the rows, so
    a digest held by a large share of all rows doesn't meet in one task."""
    shards = int(history.count() // SHARD_DIGESTS) + 1
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    rows = rows.select("id", "digest", shard)
    pieces = rows.groupBy("shard").agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"))
    index = history.select("digest", F.coalesce("winner", F.lit(NO_ID)).alias("winner"), "copies", shard).groupBy("shard").applyInPandas(
        _build_shard, "shard long, levels array<binary>, sizes array<int>, digests binary, winners array<long>, copies array<long>")
    index = cut(index.join(pieces, "shard").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    asked = rows.join(pieces, "shard").withColumn(
        "piece", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"))
    found = cut(asked.groupBy("shard", "piece").cogroup(index.groupBy("shard", "piece")).applyInPandas(
        _look_up, "id long, digest binary, winner long, copies long"))
    return found.withColumn("winner", F.nullif("winner", F.lit(NO_ID)))


def _from_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Winner and copies of rows whose digests are all in ``groups``; only groups of several rows are looked up."""
    found, alone = look_up(rows, cut(groups.where("copies > 1"))), F.col("copies").isNull()
    return found.select("id", "digest", F.when(alone, F.col("id")).otherwise(F.col("winner")).alias("winner"),
                        F.coalesce("copies", F.lit(1)).alias("copies"))


def resolve(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Winner and copies of every row (id, digest): from the history if it holds the digest,
    else from the group that the rows themselves form."""
    found = look_up(rows, history)
    new = found.where("copies is null").select("id", "digest")
    return found.where("copies is not null").unionByName(_from_groups(new, digest_history(new)))


def resolve_within(rows: DataFrame) -> DataFrame:
    """Winner and copies of every row (id, digest) in its own table. The half with the lower
    ids is the history of the other, whose rows raise the winner and count of what they repeat."""
    middle = rows.agg(F.percentile_approx("id", 0.5)).first()[0]
    earlier = F.coalesce(F.col("id") <= F.lit(middle), F.lit(False))
    history = cut(digest_history(rows.where(earlier)))
    later = look_up(rows.where(~earlier), history).groupBy("digest").agg(
        F.greatest(F.max("id"), F.max("winner")).alias("winner"), (F.count("*") + F.coalesce(F.max("copies"), F.lit(0))).alias("copies"))
    groups = history.unionByName(later).groupBy("digest").agg(F.max("winner").alias("winner"), F.max("copies").alias("copies"))
    return _from_groups(rows, groups)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     history: DataFrame | None = None) -> DataFrame:
    """Find texts that are identical but for the case of A-Z.

    Returns one row per input row: id_col, keep_id (id of the row that stays, the largest
    of its group), group_size, kept, text_sha256. A null text counts as empty. Rows without
    an id never stay beside one that has an id; where no copy has one, all stay. ``history``
    (digest, winner, copies) may come from earlier runs, and then its winners stay. Other
    columns of ``docs`` are not read.
    """
    rows = cut(docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(text_digest(F.col(text_col))).alias("digest")))
    found = resolve_within(rows) if history is None else resolve(rows, history)
    return found.select(
        F.col("id").alias(id_col), F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("winner")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
