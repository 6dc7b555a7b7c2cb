"""Stretches in which a text repeats itself with a fixed period, found as its words arrive."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweave.llm.bpe import _slices

BLOCK = 8
SHORTEST, TIMES = 24, 3
SLICE_WORDS = 1 << 16
RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class SquareCatcher:
    """Runs of a growing sequence of whole numbers with periods up to ``reach``.

    Each completed block of L = 8, 16, 32 ... numbers that starts at a multiple of L is a catcher.
    An appended number completes one suffix of each length L, whose signature is compared with that
    of the catcher L to 2L - 1 places before it; blocks of 8 watch the nearer places too. Equal
    signatures may close a square. It grows both ways, number by number, into a run, and a run that
    touches the end goes on growing with the next numbers. Every run of at least 24 numbers and
    three periods holds such a block. Squares inside a run of a shorter period are skipped, as
    their own smallest period is then that shorter one.
    """

    def __init__(self, reach: int):
        self.words = np.empty(0, np.int64)
        self.reach = reach
        self.runs: list[list[int]] = []  # [period, start, end]
        self.newest: dict[int, list[int]] = {}

    def append(self, words: np.ndarray) -> None:
        """Take the next numbers and bring all runs up to date."""
        old, self.words = len(self.words), np.concatenate([self.words, words])
        for run in self.runs:
            if run[2] == old:
                run[2] += _alike(self.words[old - run[0]:], self.words[old:])
        first = max(0, old - 4 * max(BLOCK, self.reach)) // BLOCK * BLOCK
        names, width, period = self.words[first:].view(np.uint64), 1, 1
        while period <= self.reach:
            while width < max(BLOCK, period):
                names, width = _joined(names, width), 2 * width
            if not len(names):
                break
            self._catch(names, first, max(old - width + 1, first), width, period)
            period *= 2

    def _catch(self, names: np.ndarray, first: int, fresh: int, width: int, period: int) -> None:
        """Compare suffixes that start at ``fresh`` or later with their catchers; periods are
        ``period`` to twice that less one."""
        base = -(-first // width) * width
        blocks = np.repeat(names[base - first::width], width)
        ahead = 0 if period < width else width
        suffixes = names[base - first + ahead:]
        at = np.flatnonzero(suffixes == blocks[:len(suffixes)])
        ends = base + ahead + at
        block = base + at // width * width
        gap = ends - block
        new = (ends >= fresh) & (gap >= period) & (gap < 2 * period)
        block, gap = block[new], gap[new]
        known = sorted((start, end) for p, start, end in self.runs if p <= width)
        if known and len(block):
            starts, reached = np.array([k[0] for k in known]), np.maximum.accumulate([k[1] for k in known])
            before = np.searchsorted(starts, block, "right") - 1
            inside = (before >= 0) & (reached[before] >= block + gap + width)
            block, gap = block[~inside], gap[~inside]
        order = np.lexsort((block, gap))
        for b, q in zip(block[order].tolist(), gap[order].tolist()):
            run = self.newest.get(q)
            if run and run[1] <= b and b + q < run[2]:
                continue
            onward = _alike(self.words[b:], self.words[b + q:])
            if onward >= width:
                back = _alike(self.words[:b][::-1], self.words[:b + q][::-1])
                self.newest[q] = [q, b - back, b + q + onward]
                self.runs.append(self.newest[q])


def _joined(names: np.ndarray, width: int) -> np.ndarray:
    """Signatures of windows twice as wide; equal windows have equal ones."""
    mixed = names[:-width] * np.uint64(0x9E3779B97F4A7C15) + names[width:]
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _alike(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the common beginning of two arrays."""
    size, done, step = min(len(left), len(right)), 0, 64
    while done < size:
        stop = min(size, done + step)
        other = left[done:stop] != right[done:stop]
        if other.any():
            return done + int(other.argmax())
        done, step = stop, 2 * step
    return size


def runs_of(texts: list[list[bytes]], shortest: int = SHORTEST, times: int = TIMES) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text, by start, then period.

    All texts pass through one catcher, parted by numbers that no word has."""
    ids: dict[bytes, int] = {}
    numbers, fresh = [], count()
    for k, words in enumerate(texts):
        numbers.append(np.fromiter(map(ids.setdefault, words, fresh), np.int64, len(words)))
        numbers.append(np.array([-1 - k]))
    stream = np.concatenate([*numbers, np.empty(0, np.int64)])
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    catcher, done = SquareCatcher(max(map(len, texts), default=0) // times), 0
    while done < len(stream):
        size = max(SLICE_WORDS, done)
        catcher.append(stream[done:done + size])
        done += size
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for period, start, end in catcher.runs:
        if end - start >= max(shortest, times * period):
            k = int(np.searchsorted(starts, start, "right")) - 1
            found[k].append((start - int(starts[k]), end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run repeats."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words[k] for k in np.flatnonzero(keep).tolist())


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST,
                       times: int = TIMES) -> DataFrame:
    """Find where texts repeat themselves: id_col, runs and collapsed, the text without repeats.

    A run is a longest stretch of words in which words a smallest period apart are equal, with at
    least ``shortest`` (24 or more) words and ``times`` (3 or more) periods. Words are parted by
    ASCII white space. Collapsing keeps the first period of each run and joins all that stays by
    single spaces. A null text counts as empty and has no runs. Rows stay as they are, repeated
    ones too; other columns are not read."""
    if shortest < SHORTEST or times < TIMES:
        raise ValueError(f"runs need at least {SHORTEST} words and {TIMES} periods")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                texts = [(t or "").encode().split() for t in part.column(1).to_pylist()]
                runs = runs_of(texts, shortest, times)
                rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, kind), pa.array(
                    [without_repeats(w, r).decode() for w, r in zip(texts, runs)])], ["id", "runs", "collapsed"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        find, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col)
