"""Spelling variants against a comparison of every pair of words."""

import random

import pytest

from newsweave.llm.spelling import count_words, group_spellings, near_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_groups(counts, ratio=10):
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def vocabulary(seed, n_roots):
    draw, counts = random.Random(seed), {}
    letters = "abéßÿÀlz"
    for _ in range(n_roots):
        word = "".join(draw.choice(letters) for _ in range(draw.randint(7, 12)))
        for k in range(draw.randint(1, 6)):
            counts[word] = draw.choice([2, 3, 20, 30, 400, 5000, 60000])
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1:]])
    return {w: n for w, n in counts.items() if len(w) >= 7}


def test_groups_equal_brute_force(spark):
    counts = vocabulary(3, 250)
    counts |= {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "aaaaaaaaaa": 2000, "aaaaaaaaaaa": 20000}
    got = {tuple(r) for r in group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    want = brute_groups(counts)
    assert got == want and any(w[0] == "aaaaaaa" and w[2] == "aaaaaaaaaaa" for w in want)


def test_several_passes_find_the_same_pairs(spark):
    words = spark.createDataFrame(list(vocabulary(8, 120).items()), "word string, n long").cache()
    pairs = lambda df: sorted(tuple(sorted(r)) for r in df.collect())
    one = pairs(near_words(words))
    assert pairs(near_words(words, words_a_pass=100)) == one and len(set(one)) == len(one) > 100


def test_words_of_odd_texts(spark):
    rows = [("Straße1Straße, STRAßE schönste;Schönste", "x"), (None, "y"), ("", None), ("kurz kurz", "z"), ("ÉCLAIRS ÉCLAIRS éclairs " + "weiter " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "text string, word string")
    got = {tuple(r) for r in count_words(docs).collect()}
    assert got == {("schönste", 2), ("Éclairs", 2)}


def test_empty_vocabulary_and_low_ratio(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert group_spellings(empty).count() == 0
    with pytest.raises(ValueError):
        group_spellings(empty, ratio=1)
