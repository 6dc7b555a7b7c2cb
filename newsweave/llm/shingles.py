"""Word shingles of whole texts as 64-bit values, computed with NumPy over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """One random-looking value per byte; A-Z share those of a-z, separators count 0."""
    low = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)
    values = mix((low + np.uint64(1)) * _ODD)
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


_VALUES = _byte_values()
_IN_WORD = _VALUES != 0


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of about a megabyte: (first row, bytes, offsets).

    A null text counts as empty. A text is never cut; one longer than a run stands alone."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in ``data``, and the offset of each text's first word.

    Words are runs of bytes other than space and 0x09-0x0D, compared without the case of A-Z."""
    inside = _IN_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = inside[heads]
    starts = np.flatnonzero(starts)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    gaps = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    powers = np.cumprod(np.full(int(gaps.max()), _ODD, np.uint64))
    return mix(np.add.reduceat(_VALUES[data[starts[0]:]] * powers[place], starts - starts[0])), bounds


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of ``width`` words.

    A text with fewer words has one shingle, the whole sequence; without words, none."""
    for _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        joined = words.copy()
        for k in range(1, width):
            joined[:-k] = mix(joined[:-k] * _ODD + words[k:])
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(joined[a: b - width + 1])
            elif b > a:
                whole = words[a: a + 1]
                for k in range(a + 1, b):
                    whole = mix(whole * _ODD + words[k: k + 1])
                yield whole
            else:
                yield np.empty(0, np.uint64)
