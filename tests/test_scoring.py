"""TF-IDF, linear scoring and Naive Bayes against plain-Python brute force."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsweave.operators.features import linear_scores
from newsweave.operators.normalize import WordLists
from newsweave.plans import feed_jobs
from newsweave.streaming.scoring import score_batch


def _py_terms(norm):
    words = re.findall(r"[a-z0-9_]{2,}", norm)
    return words + [a + " " + b for a, b in zip(words, words[1:])]


def test_scores_match_brute_force(spark, small_dir):
    norms = {r.row_no: r.text_norm for r in feed_jobs.normalize_feed_text(spark, small_dir).collect()}
    vocab = {r.term: r.idf for r in spark.read.parquet(f"{small_dir}/vectorizer_terms.parquet").collect()}
    weights = spark.read.parquet(f"{small_dir}/classifier_weights.parquet").collect()
    coef, icpt = {}, {}
    for r in weights:
        coef[(r.model, r.term)] = r.coef
        icpt[r.model] = r.intercept
    got = {(r.row_no, r.model): r for r in feed_jobs.score_feed_rows(spark, small_dir).collect()}
    assert len(got) == len(norms) * len(icpt)
    for row_no, norm in norms.items():
        c = Counter(t for t in _py_terms(norm) if t in vocab)
        raw = {t: n * vocab[t] for t, n in c.items()}
        nrm = math.sqrt(sum(v * v for v in raw.values()))
        for m, b in icpt.items():
            s = b + (sum(v / nrm * coef.get((m, t), 0.0) for t, v in raw.items()) if nrm else 0.0)
            assert got[(row_no, m)].score == pytest.approx(s, abs=1e-9)
            assert got[(row_no, m)].prediction == (1 if s > 0 else 0)


def test_unknown_text_scores_intercept(spark):
    vocab = spark.createDataFrame([("aa", 0, 1.0)], "term string, term_index int, idf double")
    weights = spark.createDataFrame([("m", "aa", 2.0, -0.5)], "model string, term string, coef double, intercept double")
    docs = spark.createDataFrame([(1, "zz"), (2, ""), (3, "aa")], "k int, norm string")
    got = {r.k: (r.score, r.prediction) for r in linear_scores(docs, "k", "norm", vocab, weights).collect()}
    assert got == {1: (-0.5, 0), 2: (-0.5, 0), 3: (1.5, 1)}


def test_tfidf_rows_have_unit_length(spark, small_dir):
    w = feed_jobs.tfidf_feed_features(spark, small_dir)
    sums = w.groupBy("row_no").agg(F.sum(F.col("weight") * F.col("weight")).alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_document_terms_match_python_counts(spark, small_dir):
    norms = {r.row_no: r.text_norm for r in feed_jobs.normalize_feed_text(spark, small_dir).collect()}
    got = {(r.row_no, r.term): r.n for r in feed_jobs.document_terms(spark, small_dir).collect()}
    want = {(k, t): n for k, norm in norms.items() for t, n in Counter(_py_terms(norm)).items()}
    assert got == want


def test_null_keys_score_like_any_other(spark):
    docs = spark.createDataFrame([(1, None, "alpha beta"), (2, "x", "alpha beta"), (3, None, "")], "k int, subject string, norm string")
    vocab = spark.createDataFrame([("alpha", 0, 1.0), ("beta", 1, 1.0)], "term string, term_index int, idf double")
    weights = spark.createDataFrame([("m", "alpha", 2.0, -1.0), ("m", "beta", 1.0, -1.0)], "model string, term string, coef double, intercept double")
    scores = {r.k: round(r.score, 6) for r in linear_scores(docs, ["k", "subject"], "norm", vocab, weights).collect()}
    assert scores == {1: round(3 / 2 ** 0.5 - 1, 6), 2: round(3 / 2 ** 0.5 - 1, 6), 3: -1.0}


def test_documents_without_known_terms_keep_their_row(spark):
    docs = spark.createDataFrame([(1, ""), (1, ""), (2, None), (None, "aa zz"), (3, "aa aa"), (3, "aa bb")], "k int, norm string")
    vocab = spark.createDataFrame([("aa", 0, 1.0), ("bb", 1, None)], "term string, term_index int, idf double")
    weights = spark.createDataFrame([("m", "aa", 2.0, -0.5)], "model string, term string, coef double, intercept double")
    got = {r.k: round(r.score, 6) for r in linear_scores(docs, "k", "norm", vocab, weights).collect()}
    assert got == {1: -0.5, 2: -0.5, None: 1.5, 3: round(-0.5 + 6 / 5 ** 0.5, 6)}


def test_a_batch_is_read_once_and_scored_by_whole_keys(spark):
    # Messages made up for the test: one twice, one without a known term, two without a whole key.
    rows = [("t", 0, 1, "alpha news", 1), ("t", 0, 1, "alpha news", 1), ("t", 0, 2, "nothing known", 0),
            (None, 0, 3, "alpha news", 1), ("t", None, 4, "alpha news", 1)]
    batch = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, clean_text string, label int") \
        .withColumn("kafka_ts", F.lit(None).cast("timestamp"))
    vocab = spark.createDataFrame([("alpha", 0, 1.0)], "term string, term_index int, idf double")
    weights = spark.createDataFrame([("m", "alpha", 2.0, -0.5)], "model string, term string, coef double, intercept double")
    scored = score_batch(batch, WordLists(("the",), ("alpha",), ()), vocab, weights)
    assert sorted((r.kafka_offset, r.text_short, r.label, r.prediction) for r in scored.collect()) == [
        (1, "alpha news", 1, 1.0), (2, "nothing known", 0, 0.0)]
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert sum("clean_text" in line and "RDD" in line for line in plan.splitlines()) == 1
