"""Byte-level BPE with the tokenizers library: whole texts to ids with character offsets, and back.

A rank file becomes the library's vocabulary and merges. Texts are cut where the split
pattern always starts a new match. Most of the parts repeat, so a task asks the library for
each only once while it remembers it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_PARTS = 600_000
SLICE_CHARS = 1_000_000
ENCODED_CHARS = 4_000_000
CODES = np.arange(256)
ALPHANUMERIC = np.array([chr(c).isalnum() and c < 0x80 for c in CODES])
PUNCTUATION = (CODES > 0x20) & (CODES < 0x7F) & ~ALPHANUMERIC
# First and second UTF-8 bytes of accented Latin and Cyrillic letters; the signs U+00D7 and U+00F7 lie among them.
LETTER_PAGE = np.isin(CODES, [*range(0xC3, 0xC9), 0xD0, 0xD1])
LETTER_END = (CODES >= 0x80) & (CODES < 0xC0) & ~np.isin(CODES, [0x97, 0xB7])
# The last byte but one of every white-space character beyond ASCII in UTF-8.
WIDE_SPACE = np.isin(CODES, [0xC2, 0x9A, 0x80, 0x81])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    if it is printable in Latin-1, else the next free one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(free)) for b in range(256)]


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges whatever pair forms the token of lowest rank."""
    letters = byte_letters()
    spelt = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        halves = [(token[:k], token[k:]) for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        merges += [(spelt[a], spelt[b]) for a, b in sorted(halves, key=lambda h: (ranks[h[0]], ranks[h[1]]))]
    built = Tokenizer(models.BPE({spelt[t]: r for t, r in ranks.items()}, merges, ignore_merges=True, cache_capacity=0))
    built.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return built


def match_starts(data: np.ndarray) -> np.ndarray:
    """Marks bytes of a text before which it can be cut, since a match of the split pattern starts there.

    These are the first white space after other characters, punctuation after a letter or digit,
    and a letter or digit after a single newline. Other white space stays together with what
    follows it, so no match looks beyond its part. After a character that may be white space
    beyond ASCII, nothing is cut."""
    starts = np.zeros(len(data), bool)
    now, before = data[1:], data[:-1]
    starts[1:] = (now <= 0x20) & (before > 0x20)
    starts[2:] &= ~WIDE_SPACE[data[:-2]] | (before[1:] < 0x80)
    starts[1:] |= PUNCTUATION[now] & ALPHANUMERIC[before]
    starts[2:] |= PUNCTUATION[data[2:]] & LETTER_PAGE[data[:-2]] & LETTER_END[before[1:]]
    starts[2:] |= starts[1:-1] & (before[1:] == 0x0A) & (ALPHANUMERIC | LETTER_PAGE)[data[2:]]
    return starts


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of values with these starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes whole texts, remembering the ids of their parts.

    Texts are cut where a match of the split pattern starts. Arrow finds the distinct parts
    of many texts, the library encodes those that are new, and NumPy puts the ids in order."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = MEMO_PARTS):
        self.remembered = remembered
        self.tokenizer = build_tokenizer(ranks)
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _encode_letters(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts that the split pattern leaves whole, and how many each has. A thousand go
        into each call's text; the lengths of the tokens tell where each part ends."""
        groups = [parts[k: k + 1000] for k in range(0, len(parts), 1000)]
        found = self.words.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
        ids = np.array([i for got in found for i in got.ids], np.int32)
        ends = np.cumsum([len(part.encode()) for part in parts])
        return ids, np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1, prepend=0)

    def _learn(self, parts: list[str]) -> None:
        """Add the ids of new parts."""
        letters, other = [], []
        for part in parts:
            (letters if part.isalpha() or part[0] == " " and part[1:].isalpha() else other).append(part)
        ids, sizes = self._encode_letters(letters) if letters else (np.empty(0, np.int32), np.empty(0, np.int64))
        found = [got.ids for got in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self.places.update(zip(letters + other, range(len(self.places), len(self.places) + len(parts))))
        self.ids = np.concatenate([self.ids, ids, np.array([i for got in found for i in got], np.int32)])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([*sizes, *map(len, found)]))

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where those of each text end, from 0. A null text has none."""
        data, rows = text_buffer(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(rows), np.int64)
        starts = match_starts(data)
        starts[rows[rows < len(data)]] = True
        cuts = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.places) > self.remembered:
            self._forget()
        new = [part for part in distinct if part not in self.places]
        if new:
            self._learn(new)
        places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        sizes = self.ends[places + 1] - self.ends[places]
        return gather(self.ids, self.ends[places], sizes), np.append(0, np.cumsum(sizes))[np.searchsorted(cuts, rows)]


def text_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each ends, from 0. A null text is empty."""
    texts = pa.concat_arrays([texts.fill_null("")])
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int32)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    held = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return held[rows[0]: rows[-1]], rows - rows[0]


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = MEMO_PARTS) -> Encoder:
    """The encoder of a rank file, one per worker process, which remembers about so many parts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(read_ranks(path), remembered)


@lru_cache(maxsize=2)
def token_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token bytes in one array, and the offset and length of each id."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens])
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def decode_ids(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Bytes of a sequence of ids. Tokens may end inside a character; its bytes meet again here."""
    data, starts, lengths = table
    return gather(data, starts[ids], lengths[ids])


def character_offsets(ids: np.ndarray, ends: np.ndarray, data: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Index of the character of its text in which each token starts; one that starts inside a
    character counts as starting at it. ``ends`` and ``rows`` tell where each text's ids and bytes end."""
    characters = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1
    sizes, filled = lengths[ids], np.diff(ends) > 0
    first = characters[rows[:-1][filled]]
    return characters[np.cumsum(sizes) - sizes] - np.repeat(first, np.diff(ends)[filled])


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: id_col, ids and starts, the character at which each token starts.

    A null text counts as empty and has no ids. ``rank_file`` must be readable on every
    executor. Rows stay as they are, repeated ones too; other columns are not read."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, lengths = encoder(rank_file, MEMO_PARTS // 2), token_table(rank_file)[2]
        for batch in batches:
            for part in _slices(batch):
                ids, ends = encode_all(part.column(1))
                data, rows = text_buffer(part.column(1))
                starts = character_offsets(ids, ends, data, rows, lengths)
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (ids, starts)]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["id", "ids", "starts"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, f"id {kind}, ids array<int>, starts array<int>").withColumnRenamed("id", id_col)


def closed_ids(rank_file: str, end: int) -> Callable[[pa.Array], list[np.ndarray]]:
    """A function from texts to 16-bit ids, each text closed by ``end``; a null text counts as empty."""

    def read(texts: pa.Array) -> list[np.ndarray]:
        found = []
        for part in _slices(pa.RecordBatch.from_arrays([texts], ["text"]), ENCODED_CHARS):
            ids, ends = encoder(rank_file)(part.column(0))
            closed = np.insert(ids, ends[1:], end).astype(np.uint16)
            found += np.split(closed, (ends[1:] + np.arange(1, len(ends)))[:-1])
        return found

    return read


def decode_texts(encoded: DataFrame, rank_file: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; a null list has no bytes."""

    @F.pandas_udf("binary")
    def decode(ids):
        table = token_table(rank_file)
        return ids.map(lambda x: decode_ids(np.asarray([] if x is None else x, np.int64), table).tobytes())

    return encoded.withColumn(to, decode(ids_col))


def _slices(batch: pa.RecordBatch, most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose last column has up to ``most`` characters, or one longer text alone."""
    sizes, first, total = pc.fill_null(pc.utf8_length(batch.column(batch.num_columns - 1)), 0).to_pylist(), 0, 0
    for k, n in enumerate(sizes):
        if k > first and total + n > most:
            yield batch.slice(first, k - first)
            first, total = k, 0
        total += n
    if first < len(sizes):
        yield batch.slice(first)
