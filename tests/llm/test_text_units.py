"""Shingle hashing, the minimal perfect hash, packing and the BPE codec against plain Python."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from newsweave.llm import bpe
from newsweave.llm.exact import _words, build_levels, find_slots
from newsweave.llm.near_dups import linked_in, needed_matches
from newsweave.llm.packing import PADDING, best_fit
from newsweave.llm.shingles import shingle_sets

# Made-up texts with odd white space, marks, cut characters and other scripts.
ODD = [None, "", " ", "one", "One  two\tTWO\nthree", "a b a b a b", "é à 漢字 😀 x", "x" * 70_000, "\n\n a \x0b b", "it's I'LL 12½ ①_", "a\u00a0b\u2003c "]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_sets_have_the_right_sizes_and_overlaps(width):
    texts = ODD + ["ONE two two three", "w " * 5000]
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(low))
        want.append({tuple(w[k: k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    got = [set(s.tolist()) for s in shingle_sets(pa.array(texts), width)]
    assert [len(s) for s in got] == [len(s) for s in want]
    assert all(len(got[i] & got[j]) == len(want[i] & want[j]) for i in range(len(texts)) for j in range(i))


def test_linked_in_joins_exactly_the_similar_sets():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, base[:80], base[:79], np.arange(500, 510, dtype=np.uint64), base[:64]]
    assert linked_in(sets, 80).tolist() == [0, 0, 0, 3, 0]
    assert linked_in([base, base[:79]], 80).tolist() == [0, 1]
    assert list(needed_matches(0.8, 1e-4)) == sorted(needed_matches(0.8, 1e-4))


def test_perfect_hash_gives_every_digest_its_own_slot():
    rng = np.random.default_rng(3)
    digests = np.frombuffer(rng.bytes(32 * 3000), "V32")
    levels = build_levels(digests)
    assert sorted(find_slots(levels, digests)) == list(range(3000))
    others = np.frombuffer(rng.bytes(32 * 500), "V32")
    assert (find_slots(levels, others) < 3000).all() and not (_words(others)[:, None] == _words(digests)[None]).all(axis=2).any()


def test_best_fit_loses_nothing_and_fills_rows():
    sizes = np.random.default_rng(1).integers(1, 101, 2000)
    rows = best_fit(sizes, 100)
    assert sorted(k for row in rows for k in row) == list(range(2000))
    assert all(sizes[row].sum() <= 100 for row in rows) and len(rows) <= 1.05 * sizes.sum() / 100 + 1
    assert best_fit(np.array([], int), 100) == [] and PADDING > 256


def test_bpe_agrees_with_tiktoken_and_round_trips():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    peer = tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    rng = random.Random(3)
    parts = [*spaces, *"'stmdab12éäß×÷жё漢.,!-—”…٣²_\x7f\x00😀", *" \n" * 20, "'ll", " a", "word"]
    texts = [*ODD, *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)), *(f"{c} a{c}, {c}" for c in spaces)]
    table = bpe.token_table(path)
    data, rows = bpe.text_buffer(pa.array(texts))
    found, ends = bpe.encoder(path)(pa.array(texts))
    places = bpe.character_offsets(found, ends, data, rows, table[2])
    for text, a, b in zip(texts, ends, ends[1:]):
        text, ids = text or "", found[a:b]
        assert ids.tolist() == peer.encode_ordinary(text)
        assert bpe.decode_ids(ids, table).tobytes() == text.encode()
        characters = [k for k, c in enumerate(text) for _ in c.encode()]
        assert places[a:b].tolist() == [characters[b] for b in (np.cumsum(table[2][ids]) - table[2][ids]).tolist()]
    assert [len(x) for x in bpe.encoder(path)(pa.array([], pa.string()))] == [0, 1]
