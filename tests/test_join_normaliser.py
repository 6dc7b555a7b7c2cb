"""The join path for word lists beyond the size bound gives the same texts and lemmas."""

from pyspark.sql import functions as F

from newsweave.operators.normalize import WordLists, add_normalized, token_lemma_counts


def _frames(spark, folder):
    return [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("stop_words", "noun_lexicon", "noun_exceptions")]


def test_join_path_matches_inline(spark, small_dir):
    inline = WordLists.from_frames(*_frames(spark, small_dir))
    joined = WordLists.from_frames(*_frames(spark, small_dir), limit=10)
    assert inline.inline and not joined.inline
    feed = spark.read.parquet(f"{small_dir}/news_feed.parquet").select("row_no", "title", "text")
    cols = {"title_norm": "title", "text_norm": "text"}
    a = add_normalized(feed, cols, inline).select("row_no", "title_norm", "text_norm")
    b = add_normalized(feed, cols, joined).select("row_no", "title_norm", "text_norm")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_join_path_lemmas_match_inline(spark, small_dir):
    inline = WordLists.from_frames(*_frames(spark, small_dir))
    joined = WordLists.from_frames(*_frames(spark, small_dir), limit=10)
    feed = spark.read.parquet(f"{small_dir}/news_feed.parquet")
    a = token_lemma_counts(feed, "text", inline)
    b = token_lemma_counts(feed, "text", joined)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.filter(F.col("token") != F.col("lemma")).count() > 0


def test_equally_long_lemmas_keep_their_stored_order(spark):
    """Made-up words: both listed lemmas are nouns of one length, the later one first in the alphabet."""
    frames = [spark.createDataFrame([("the",)], "word string"), spark.createDataFrame([("zork",), ("bork",)], "word string"),
              spark.createDataFrame([("zorken", "zork"), ("zorken", "bork"), ("zorken", "zork")], "form string, lemma string")]
    texts = spark.createDataFrame([("the zorken",)], "text string")
    for limit in (10, 1):
        lists = WordLists.from_frames(*frames, limit=limit)
        assert lists.inline == (limit == 10)
        assert [r.n for r in add_normalized(texts, {"n": "text"}, lists).collect()] == ["zork"]
