"""Pack token ids into rows of fixed length by best fit, largest first.

Each task packs the documents of one Arrow batch after another, so nothing is shuffled. A
document longer than a row fills whole rows, and only its rest is packed. A segment tree
over free capacities finds the fullest row that still has room.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_TEXT = 256
PADDING = 257


class Capacities:
    """Rows by free capacity, with a segment tree that tells which capacities occur."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._change(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (capacity, row) of least capacity that holds ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.rows[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Indexes of the pieces (none longer than ``length``) in each row."""
    free, rows = Capacities(length), []
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        capacity, row = free.take(size) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(k)
        free.add(capacity - size, row)
    return rows


def text_bytes(texts: pa.Array) -> list[np.ndarray]:
    """UTF-8 bytes of each text as ids, then END_OF_TEXT; a null text is empty."""
    return [np.append(np.frombuffer(t, np.uint8).astype(np.uint16), np.uint16(END_OF_TEXT)) for t in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]


def token_ids(lists: pa.Array) -> list[np.ndarray]:
    """Lists of ids below 65,536; a null list is empty."""
    return [np.asarray(x or [], np.uint16) for x in lists.to_pylist()]


def pack_rows(docs: DataFrame, id_col: str = "doc_id", ids_col: str = "text", length: int = 4096,
              read: Callable[[pa.Array], list[np.ndarray]] | None = None, padding: int = PADDING) -> DataFrame:
    """Pack whole documents into rows of ``length`` ids.

    ``ids_col`` is an array of ids or a text, which is then packed as its bytes, each text
    closed by END_OF_TEXT. ``read`` may turn the column into ids below 65,536 in another way,
    as an encoder does. Returns one row per packed row: ids (little-endian 16-bit, filled up
    with ``padding``), doc_ids and doc_starts (each segment's document and its first id's
    place in it), segment_ends (cumulative lengths, from 0) and resets (where positions
    start again from 0). No id is lost or repeated. A document without ids is in no row.
    """
    read = read or (text_bytes if dict(docs.dtypes)[ids_col] == "string" else token_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sequences = batch.column(0).to_pylist(), read(batch.column(1))
            pieces = [(k, at) for k, ids in enumerate(sequences) for at in range(0, len(ids), length)]
            sizes = np.array([min(length, len(sequences[k]) - at) for k, at in pieces], np.int64)
            rows = best_fit(sizes, length)
            for first in range(0, len(rows), 1000):
                part = rows[first: first + 1000]
                matrix = np.full((len(part), length), padding, "<u2")
                ends = [np.cumsum([0, *sizes[row]]).tolist() for row in part]
                for line, row, stops in zip(matrix, part, ends):
                    for piece, a, b in zip(row, stops, stops[1:]):
                        k, at = pieces[piece]
                        line[a:b] = sequences[k][at: at + b - a]
                yield pa.RecordBatch.from_arrays([
                    pa.array([line.tobytes() for line in matrix], pa.binary()),
                    pa.array([[names[pieces[p][0]] for p in row] for row in part], pa.list_(pa.int64())),
                    pa.array([[pieces[p][1] for p in row] for row in part], pa.list_(pa.int64())),
                    pa.array(ends, pa.list_(pa.int32())), pa.array([stops[:-1] for stops in ends], pa.list_(pa.int32())),
                ], ["ids", "doc_ids", "doc_starts", "segment_ends", "resets"])

    return docs.select(F.col(id_col).cast("long"), ids_col).mapInArrow(
        pack, "ids binary, doc_ids array<long>, doc_starts array<long>, segment_ends array<int>, resets array<int>")
