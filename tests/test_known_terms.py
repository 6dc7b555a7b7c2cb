"""Terms that the vectoriser knows, counted inside the row."""

from pyspark.sql import functions as F

from newsweave.functions.text import document_terms_of, word_count
from newsweave.operators import features
from newsweave.operators.corpus import filter_max_words
from newsweave.plans import stream_jobs

TEXTS = [(1, "big news big news today"), (2, ""), (3, None), (4, "nothing known here"), (5, "a news")]
WANTED = {1: (9, 6), 2: (0, 0), 3: (0, 0), 4: (5, 0), 5: (1, 1)}


def coverage(spark):
    vocab = spark.createDataFrame([("news",), ("big news",), ("big",)], "term string")
    return features.known_term_coverage(spark.createDataFrame(TEXTS, "id long, norm string"), "id", "norm", vocab)


def test_coverage_needs_no_shuffle(spark, capsys):
    found = coverage(spark)
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert {r.id: (r.n_terms, r.n_known) for r in found.collect()} == WANTED


def test_a_large_vectoriser_is_joined(spark, monkeypatch):
    monkeypatch.setattr(features, "known_terms", lambda *_: None)
    assert {r.id: (r.n_terms, r.n_known) for r in coverage(spark).collect()} == WANTED


def test_words_are_found_once_per_row(spark, capsys):
    spark.createDataFrame(TEXTS, "id long, norm string").select(document_terms_of(F.col("norm")).alias("terms")).explain()
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1


def test_drift_reads_and_normalises_each_text_once(spark, small_dir, capsys):
    stream_jobs.vocabulary_drift(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("fake_articles.parquet") == plan.count("news_messages.parquet") == 1


def test_length_filter_stays_above_the_normaliser(spark, capsys):
    rows = spark.createDataFrame([("one two",), ("one two three",)], "text string")
    kept = filter_max_words(rows.select(F.upper("text").alias("content")).withColumn("content_words", word_count(F.col("content"))), 3)
    kept.explain()
    assert "Filter (" not in capsys.readouterr().out and [tuple(r) for r in kept.collect()] == [("ONE TWO", 2)]
