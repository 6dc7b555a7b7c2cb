"""Periodic stretches against a search of every period at every place."""

import random

import numpy as np

from newsweave.llm.repeats import SquareCatcher, repeated_stretches, runs_of, without_repeats


def brute_runs(words):
    """Longest stretches of each period, kept if no smaller period explains them."""
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                stretch = words[i:j + q]
                if not any(all(stretch[k] == stretch[k + p] for k in range(len(stretch) - p)) for p in range(1, q)):
                    found.append((i, j + q - i, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_texts(seed, n_texts):
    draw = random.Random(seed)
    for _ in range(n_texts):
        words = []
        while len(words) < draw.choice([0, 30, 120, 400]):
            unit = [str(draw.randrange(draw.choice([1, 2, 3, 50]))).encode() for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 17, 33, 40]))]
            words += (unit * draw.choice([1, 2, 3, 4, 9, 30]))[:draw.choice([7, 23, 24, 25, 60, 150, 300])]
        yield words


def test_runs_equal_brute_force():
    texts = list(random_texts(5, 300))
    want = [brute_runs(w) for w in texts]
    assert runs_of(texts) == want and sum(map(len, want)) > 100


def test_catcher_gives_the_same_runs_however_words_arrive():
    for k, words in enumerate(random_texts(11, 60)):
        numbers, pace = np.array([int(w) for w in words], np.int64), 1 + k % 37
        catcher = SquareCatcher(len(words) // 3)
        for i in range(0, len(numbers), pace):
            catcher.append(numbers[i:i + pace])
        got = sorted((s, e - s, p) for p, s, e in catcher.runs if e - s >= max(24, 3 * p))
        assert got == sorted(brute_runs(words)), k


def test_long_text_of_one_word_and_long_period():
    unit = [str(k).encode() for k in range(70_000)]
    assert runs_of([[b"a"] * 300_000, unit * 4]) == [[(0, 300_000, 1)], [(0, 280_000, 70_000)]]


def test_rows_and_collapsed_text(spark):
    rows = [(1, "x " + "tick tock " * 12 + "end", "a"), (1, "x " + "tick tock " * 12 + "end", "a"), (2, None, "b"), (3, "", "b"),
            (None, "no\tid here", None), (4, "a b " * 11, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_stretches(docs).collect()), key=str)
    assert got == sorted([(1, [(1, 24, 2)], "x tick tock end")] * 2 + [(2, [], ""), (3, [], ""), (None, [], "no id here".replace(" id", " id")),
                          (4, [], " ".join(["a b"] * 11))], key=str)
    assert repeated_stretches(docs.limit(0)).count() == 0
    assert without_repeats([b"a"] * 30, [(0, 30, 1)]) == b"a"
