"""Model fitting checked against plain-Python formulas and optimality conditions."""

import math
import re

import numpy as np
import pyarrow.parquet as pq
from newsweave.plans import corpus_jobs


def _terms(norm):
    words = re.findall(r"[a-z0-9_]{2,}", norm)
    return words + [a + " " + b for a, b in zip(words, words[1:])]


def test_vocabulary_drift_corpus_shares(spark, small_dir):
    from newsweave.plans import stream_jobs

    corpus = [r.content for r in corpus_jobs.clean_corpus(spark, small_dir).collect()]
    vocab = [r["term"] for r in pq.read_table(f"{small_dir}/vectorizer_terms.parquet").to_pylist()]
    doc_sets = [set(_terms(c)) for c in corpus]
    got = {r.term: r for r in stream_jobs.vocabulary_drift(spark, small_dir).collect()}
    assert set(got) == set(vocab)
    for t in vocab[:300]:
        want = sum(1 for d in doc_sets if t in d) / len(doc_sets)
        assert abs(got[t].corpus_share - want) < 1e-12
        assert 0.0 <= got[t].stream_share <= 1.0
