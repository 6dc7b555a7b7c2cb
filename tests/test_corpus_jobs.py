"""Corpus and feed-order jobs against plain Python over their own outputs and inputs."""

import math
import os
import tempfile
from collections import Counter

import numpy as np

from newsweave.plans import corpus_jobs, feed_jobs


def test_feed_order_and_chunks(spark, mid_dir):
    shuffled = feed_jobs.shuffle_feed_rows(spark, mid_dir).collect()
    n = len(shuffled)
    assert sorted(r.position for r in shuffled) == list(range(n))
    chunks = sorted((r.chunk, r.n_rows, r.n_complete) for r in feed_jobs.feed_chunks(spark, mid_dir).collect())
    assert [c[0] for c in chunks] == list(range(math.ceil(n / 100)))
    assert all(c[1] == 100 for c in chunks[:-1]) and sum(c[1] for c in chunks) == n
    accepted = feed_jobs.quarantine_bad_feed_rows(spark, mid_dir, out_dir=os.path.join(tempfile.mkdtemp(prefix="fq-"), "out")) \
        .filter("accepted").count()
    assert sum(c[2] for c in chunks) == accepted


def test_split_quotas_and_corpus_words(spark, mid_dir):
    corpus = corpus_jobs.clean_corpus(spark, mid_dir).select("label", "content", "content_words").collect()
    n = len(corpus)
    per_class = Counter(r.label for r in corpus)
    parts = {(r.label, r.part): r.n for r in corpus_jobs.stratified_holdout_split(
        spark, mid_dir, out_dir=os.path.join(tempfile.mkdtemp(prefix="split-"), "out")).collect()}
    test_total = sum(v for (_, p), v in parts.items() if p == "test")
    assert test_total == math.ceil(n * 2 / 10)
    for label, count in per_class.items():
        assert parts[(label, "test")] + parts[(label, "train")] == count
        assert abs(parts[(label, "test")] - count * 0.2) < 1

    words = Counter(w for r in corpus for w in r.content.split())
    top = corpus_jobs.top_corpus_words(spark, mid_dir).collect()
    want = sorted(words.items(), key=lambda kv: (-kv[1], kv[0]))[:1000]
    assert [(r.word, r.n) for r in sorted(top, key=lambda r: r.rank)] == want
    assert top and max(r.weight for r in top) == 1.0


def test_length_summary_matches_numpy(spark, mid_dir):
    rows = {r.stage: r for r in corpus_jobs.content_length_summary(spark, mid_dir).collect()}
    after = np.array([r.content_words for r in corpus_jobs.clean_corpus(spark, mid_dir).collect()])
    q1, med, q3 = np.percentile(after, [25, 50, 75])
    r = rows["after"]
    assert (r.n, r.q1, r.median, r.q3) == (len(after), q1, med, q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = after[(after >= lo) & (after <= hi)]
    assert (r.low, r.high, r.outliers) == (inside.min(), inside.max(), len(after) - len(inside))
