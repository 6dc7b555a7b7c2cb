"""Groups of words that are spelling variants of a much more frequent word."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.llm.common import cut, lower_ascii

RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
SHORTEST_WORD, LEAST_COUNT = 7, 2
RATIO = 10
WORDS_A_PASS = 20_000_000
BITS_A_WORD = 16
BASE = np.uint64(0x9E3779B97F4A7C15)
BATCH_LETTERS = 8192


def words_of(text: Column) -> Column:
    """Maximal runs of Latin letters, with A-Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(RUN_PATTERN), F.lit(0))


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word of at least 7 letters occurs, if twice or more: word, n."""
    long_words = F.explode(words_of(F.col(text_col).cast("string")))
    return (docs.select(long_words.alias("word")).where(F.length("word") >= SHORTEST_WORD)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _codes(words: pd.Series) -> Iterator[tuple[int, pd.Index, np.ndarray]]:
    """Words of one length at a time, as a matrix of their code points."""
    for size, same in words.groupby(words.str.len()):
        step = max(1, BATCH_LETTERS // int(size))
        for first in range(0, len(same), step):
            part = same.iloc[first:first + step]
            yield size, part.index, np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(len(part), size).astype(np.uint64)


def _powers(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, BASE))


def _places(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each key in its filter, and the five bits of that block that stand for it."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    bits = np.zeros_like(keys)
    for shift in range(0, 30, 6):
        bits |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
    return ((keys >> np.uint64(30)) % np.uint64(blocks)).astype(np.int64), bits


def word_filters(words: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """One Bloom filter for each word length, made of 64-bit blocks of which a word touches one.

    ``sizes`` gives the words of each length; with 16 bits a word about one probe in 200 errs."""
    blocks = {size: 64 + n * BITS_A_WORD // 64 for size, n in sizes.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, _, codes in _codes(batch["word"]):
                block, bits = _places((codes * _powers(size)).sum(axis=1), blocks[size])
                yield pd.DataFrame({"size": size, "block": block, "bits": bits.view(np.int64)})

    rows = words.select("word").mapInPandas(place, "size int, block long, bits long").groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    for size, part in rows.groupby("size"):
        filters[size][part["block"].to_numpy()] = part["bits"].to_numpy().view(np.uint64)
    return filters


def _edits(codes: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of words of one length that may be words: row of each word, and code points.

    Letters are deleted or replaced by later ones; the other way round, the partner finds the
    word. Of equal neighbouring letters only the first is deleted. A word's key is the sum of
    its letters times powers of a base, so an edit changes it in one term or shifts its end."""
    n, size = codes.shape
    terms, powers = codes * _powers(size), _powers(size)
    keys = terms.sum(axis=1)
    if size - 1 in filters:
        shorter = filters[size - 1]
        shifted = np.zeros((n, size + 1), np.uint64)
        shifted[:, 1:size] = np.cumsum((codes[:, 1:] * powers[:-1])[:, ::-1], axis=1)[:, ::-1]
        before = np.cumsum(terms, axis=1) - terms
        block, bits = _places(before + shifted[:, 1:], len(shorter))
        first = np.ones((n, size), bool)
        first[:, 1:] = codes[:, 1:] != codes[:, :-1]
        rows, at = np.nonzero(first & (shorter[block] & bits == bits))
        keep = np.arange(size)[None, :] != at[:, None]
        yield rows, codes[rows][keep].reshape(len(rows), size - 1)
    same = filters.get(size)
    for letter in LETTERS if same is not None else []:
        rows, at = np.nonzero(codes < letter)
        block, bits = _places(keys[rows] + (np.uint64(letter) - codes[rows, at]) * powers[at], len(same))
        hit = same[block] & bits == bits
        rows, at = rows[hit], at[hit]
        changed = codes[rows]
        changed[np.arange(len(rows)), at] = letter
        yield rows, changed


def near_words(words: DataFrame, words_a_pass: int = WORDS_A_PASS) -> DataFrame:
    """Pairs of words (a, b) one inserted, deleted or replaced letter apart, each pair once.

    The edits of every word are looked up in Bloom filters of the vocabulary; only those that a
    filter knows are joined with the words themselves, which removes its errors. The filters go
    to every task, so a pass holds those of at most about ``words_a_pass`` words (40 MB by
    default), chosen by hash; a larger vocabulary takes several passes."""
    total = words.count()
    passes, pairs = max(1, math.ceil(total / words_a_pass)), None
    for k in range(passes):
        part = words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == k)
        sizes = {r["size"]: r["n"] for r in part.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
        shared = words.sparkSession.sparkContext.broadcast(word_filters(part, sizes))

        def probe(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, index, codes in _codes(batch["word"]):
                    source = batch["word"].loc[index].to_numpy()
                    for rows, edits in _edits(codes, shared.value):
                        texts = edits.astype(np.uint32).tobytes().decode("utf-32-le")
                        width = edits.shape[1]
                        yield pd.DataFrame({"a": source[rows], "b": [texts[i:i + width] for i in range(0, len(texts), width)]}, dtype=object)

        found = words.select("word").repartition(words.sparkSession.sparkContext.defaultParallelism * 2).mapInPandas(probe, "a string, b string").join(
            part.select(F.col("word").alias("b")), "b").select("a", "b")
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Lead each rare spelling to the frequent word it varies: word, form, root, n, n_near, form_n.

    ``words`` has distinct words of Latin letters and their counts: word, n. Two are near if one
    inserted, deleted or replaced letter parts them; n_near counts such words. ``form`` is the
    most frequent near word (the first in code-point order of several), if it occurs at least
    ``ratio`` (2 or more) times as often, else null. ``root`` is the word that forms lead to in
    the end, or the word itself. Rows with a null word are left out."""
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = cut(words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")))
    pairs = cut(near_words(words))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(words.withColumnRenamed("word", "b"), "b").groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("b").alias("form"))).alias("best")))
    enough = -F.col("best.less") >= ratio * F.col("n")
    known = cut(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")))
    links = known.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    steps = int(math.log(max(words.agg(F.max("n")).first()[0] or 1, 1), ratio)) + 1
    for _ in range(steps.bit_length()):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return known.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
