"""Reports on a feed without usable rows and on empty article files still name every model and stage."""

import os

import pytest

from newsweave.plans import corpus_jobs, feed_jobs


@pytest.fixture(scope="module")
def barren_dir(spark, small_dir, tmp_path_factory):
    """The small tables, with a feed whose labels are all missing and article files without rows."""
    folder = tmp_path_factory.mktemp("barren")
    for name in ("stop_words", "noun_lexicon", "noun_exceptions", "vectorizer_terms", "classifier_weights"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    read = lambda name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
    feed = read("news_feed")
    feed.withColumn("label", feed.label.substr(1, 0)).write.parquet(str(folder / "news_feed.parquet"))
    for name in ("fake_articles", "true_articles"):
        read(name).limit(0).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_every_model_is_reported_without_labelled_rows(spark, barren_dir):
    models = ("naive_bayes", "svm")
    cells = {tuple(r) for r in feed_jobs.feed_confusion_matrix(spark, barren_dir).collect()}
    assert cells == {(m, label, prediction, 0) for m in models for label in (0, 1) for prediction in (0, 1)}
    assert {tuple(r) for r in feed_jobs.evaluate_feed_texts(spark, barren_dir).collect()} == {(m, 0, 0, 0.0) for m in models}
    report = {(r.model, r.row): (r.precision, r.recall, r.f1, r.support) for r in feed_jobs.feed_classification_report(spark, barren_dir).collect()}
    assert report == {(m, row): (None, None, 0.0, 0) if row == "accuracy" else (0.0, 0.0, 0.0, 0)
                      for m in models for row in ("0", "1", "accuracy", "macro avg", "weighted avg")}


def test_both_stages_are_summarised_without_articles(spark, barren_dir):
    got = {tuple(r) for r in corpus_jobs.content_length_summary(spark, barren_dir).collect()}
    assert got == {(stage, 0, None, None, None, None, None, 0) for stage in ("before", "after")}
