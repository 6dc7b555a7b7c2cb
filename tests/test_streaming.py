"""The scoring stream: same rows as the batch path, and restarts or replays add nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from newsweave.operators.features import linear_scores
from newsweave.operators.messages import clean_records, decode_records, dedupe_records
from newsweave.operators.normalize import WordLists, normalize
from newsweave.plans import stream_jobs
from newsweave.sources.evaluation_table import read_evaluations
from newsweave.streaming.scoring import read_store, read_table_stream, run_scoring_stream


def test_stream_equals_batch_and_restart_adds_nothing(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    stream_jobs.score_landed_messages(spark, small_dir, folder)
    store = os.path.join(folder, "store")
    first = sorted(tuple(r) for r in read_store(spark, store).select("id", "model", "label", "prediction").collect())
    raw_rows = spark.read.parquet(store).count()

    # A second run on the same checkpoint finds no new input and writes nothing.
    stream_jobs.score_landed_messages(spark, small_dir, folder)
    assert spark.read.parquet(store).count() == raw_rows

    lists = WordLists.load(spark, small_dir)
    recs = clean_records(decode_records(dedupe_records(spark.read.parquet(f"{small_dir}/news_messages.parquet"))))
    docs = recs.filter("valid").withColumn("norm", normalize("clean_text", lists))
    batch = linear_scores(docs, ["topic", "kafka_partition", "kafka_offset", "label"], "norm",
                          spark.read.parquet(f"{small_dir}/vectorizer_terms.parquet"),
                          spark.read.parquet(f"{small_dir}/classifier_weights.parquet"))
    expected = batch.select("topic", "kafka_partition", "kafka_offset", "model", "label",
                            F.col("prediction").cast("double").alias("prediction"))
    got = read_store(spark, store).select("topic", "kafka_partition", "kafka_offset", "model", "label", "prediction")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert len({r[0] for r in first}) == len(first)


def test_evaluations_written_per_batch(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-eval-test-")
    stream_jobs.score_landed_messages(spark, small_dir, folder)
    ev = read_evaluations(spark, os.path.join(folder, "evaluations")).collect()
    keys = [(r.run, r.batch_id, r.model) for r in ev]
    assert keys and len(keys) == len(set(keys))
    assert all(0.0 <= r.accuracy <= 1.0 for r in ev)


def test_daily_volume_counts_each_record_once(spark, small_dir):
    import duckdb

    got = sorted((str(r.day), r.n_records) for r in stream_jobs.daily_message_volume(spark, small_dir).collect())
    sql = ("SELECT CAST(kafka_ts AS DATE) AS d, count(*) FROM (SELECT DISTINCT topic, kafka_partition, "
           f"kafka_offset, kafka_ts FROM read_parquet('{small_dir}/news_messages.parquet')) GROUP BY d")
    assert got == sorted((str(a), b) for a, b in duckdb.connect().execute(sql).fetchall())


def _landed(spark, small_dir, parts):
    """The landed records dealt over several files, newest first, beside the other tables."""
    folder = tempfile.mkdtemp(prefix="landed-")
    for name in os.listdir(small_dir):
        if name != "news_messages.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    rows = spark.read.parquet(f"{small_dir}/news_messages.parquet").orderBy(F.desc("kafka_ts")).collect()
    schema = spark.read.parquet(f"{small_dir}/news_messages.parquet").schema
    for k in range(parts):
        some = rows[k * len(rows) // parts: (k + 1) * len(rows) // parts]
        spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(f"{folder}/news_messages.parquet")
    return folder


def test_late_records_count_in_their_own_day(spark, small_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    late = stream_jobs.daily_message_volume(spark, _landed(spark, small_dir, 4)).collect()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(late) == sorted(stream_jobs.daily_message_volume(spark, small_dir).collect())


def test_lost_attempts_and_second_checkpoints_neither_lose_nor_repeat(spark, small_dir):
    folder, twice = tempfile.mkdtemp(prefix="stream-replay-"), _landed(spark, small_dir, 2)
    stream_jobs.score_landed_messages(spark, small_dir, folder)
    whole = sorted(r.id for r in read_store(spark, f"{folder}/store").collect())
    # A part-written attempt: rows without a marker, as a crash leaves them.
    read_store(spark, f"{folder}/store").drop("batch_id", "attempt").limit(3).write.parquet(f"{folder}/store/batch_id=7/attempt=lost")
    assert sorted(r.id for r in read_store(spark, f"{folder}/store").collect()) == whole
    # The same records again, from other files and with a new checkpoint on the same store.
    vocab, weights = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("vectorizer_terms", "classifier_weights"))
    run_scoring_stream(spark, read_table_stream(spark, twice, "news_messages", 1), WordLists.load(spark, small_dir), vocab, weights,
                       f"{folder}/store", f"{folder}/evaluations", f"{folder}/second").awaitTermination()
    assert sorted(r.id for r in read_store(spark, f"{folder}/store").collect()) == whole


def test_the_stream_decodes_no_record_again_for_a_filter(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-plan-")
    vocab, weights = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("vectorizer_terms", "classifier_weights"))
    query = run_scoring_stream(spark, read_table_stream(spark, small_dir, "news_messages"), WordLists.load(spark, small_dir), vocab, weights,
                               f"{folder}/store", f"{folder}/evaluations", f"{folder}/checkpoint")
    query.awaitTermination()
    plan = query._jsq.explainInternal(True).splitlines()
    assert any("from_json" in line for line in plan)
    optimized = plan[next(i for i, line in enumerate(plan) if "Optimized" in line):]
    assert not any("Filter" in line and "from_json" in line for line in optimized)
