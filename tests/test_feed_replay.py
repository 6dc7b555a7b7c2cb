"""The feed through the topic, the stream and the store, with stops, restarts and late publications."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from newsweave.operators.features import linear_scores
from newsweave.operators.messages import clean_records, decode_records
from newsweave.operators.normalize import WordLists, normalize
from newsweave.plans import feed_jobs, stream_jobs
from newsweave.sources.evaluation_table import read_evaluations
from newsweave.sources.topic import publish, read_topic
from newsweave.streaming.scoring import latest_epoch, read_store


def test_messages_published_while_the_stream_is_down_are_scored_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="replay-")
    topic, messages = f"{folder}/messages", feed_jobs.publish_feed_messages(spark, small_dir).select("value", "chunk").cache()
    parts = [messages.where(F.pmod(F.xxhash64("value"), F.lit(3)) == k) for k in range(3)]
    for part in parts[:2]:
        publish(part, topic)
        stream_jobs.score_stream(spark, small_dir, read_topic(spark, topic, "earliest"), folder)
    stream_jobs.score_stream(spark, small_dir, read_topic(spark, topic, "earliest"), folder)
    publish(parts[2], topic)
    stream_jobs.score_stream(spark, small_dir, read_topic(spark, topic, "earliest"), folder)
    rows = read_store(spark, f"{folder}/store").collect()
    got = Counter((r.model, r.text_short, r.label, r.prediction) for r in rows)

    valid = clean_records(decode_records(messages.withColumn("row", F.monotonically_increasing_id()))).where("valid")
    docs = valid.withColumn("norm", normalize("clean_text", WordLists.load(spark, small_dir)))
    want = linear_scores(docs, ["row", "label"], "norm",
                         spark.read.parquet(f"{small_dir}/vectorizer_terms.parquet"), spark.read.parquet(f"{small_dir}/classifier_weights.parquet"))
    texts = docs.select("row", F.substring("norm", 1, 100).alias("text_short"))
    assert got == Counter((r.model, r.text_short, r.label, float(r.prediction)) for r in want.join(texts, "row").collect())
    assert got == Counter(map(tuple, stream_jobs.replay_feed_through_stream(spark, small_dir).collect()))

    evaluations = read_evaluations(spark, f"{folder}/evaluations").collect()
    assert len(evaluations) == len({(r.run, r.batch_id, r.model) for r in evaluations}) == 6 and len({r.run for r in evaluations}) == 1
    totals = {r.model: r for r in stream_jobs.model_totals(spark, folder).collect()}
    for model in ("naive_bayes", "svm"):
        mine = [r for r in rows if r.model == model]
        assert (totals[model].total, totals[model].correct) == (len(mine), sum(r.label == r.prediction for r in mine))


def test_live_totals_go_on_from_their_last_state(spark, small_dir):
    data, folder = tempfile.mkdtemp(prefix="totals-data-"), tempfile.mkdtemp(prefix="totals-")
    rows = spark.read.parquet(f"{small_dir}/prediction_store.parquet").cache()
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    rows.where(half).coalesce(1).write.parquet(f"{data}/prediction_store.parquet")
    first = {r.model: r.total for r in stream_jobs.live_model_totals(spark, data, folder).collect()}
    rows.coalesce(1).write.mode("append").parquet(f"{data}/prediction_store.parquet")
    second = sorted(map(tuple, stream_jobs.live_model_totals(spark, data, folder).collect()))
    assert second == sorted(map(tuple, stream_jobs.live_model_totals(spark, small_dir).collect()))
    assert sum(first.values()) == rows.where(half).count() and "epoch=1-" in latest_epoch(spark, os.path.join(folder, "totals"))
