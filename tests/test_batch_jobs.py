"""Records of finished micro-batches against a plain check of every record and range."""

import os
import tempfile

from newsweave.operators.batches import missed_records, records_of_batches
from newsweave.plans import batch_jobs, store_jobs, stream_jobs
from newsweave.streaming.scoring import read_store

KEY = ("topic", "kafka_partition", "kafka_offset")


def _covers(batch, record):
    return (batch.topic, batch.kafka_partition) == (record.topic, record.kafka_partition) and batch.from_offset <= record.kafka_offset < batch.until_offset


def test_overlapping_empty_and_long_ranges(spark):
    records = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in (0, 5, 5, 999, 1000, 2500, 9000)],
                                    "topic string, kafka_partition int, kafka_offset long")
    batches = spark.createDataFrame([(1, "t", 0, 0, 1000), (1, "t", 0, 5, 1001), (2, "t", 0, 5, 5), (3, "t", 1, 999, 3000), (3, "u", 0, 0, 9999)],
                                    "batch_id long, topic string, kafka_partition int, from_offset long, until_offset long")
    rows, ranges = set(records.collect()), batches.collect()
    got = records_of_batches(records, batches).select("batch_id", *KEY).collect()
    assert sorted(map(tuple, got)) == sorted({(b.batch_id, *r) for b in ranges for r in rows if _covers(b, r)})
    missed = {tuple(r) for r in missed_records(records, batches).select(*KEY).collect()}
    assert missed == {tuple(r) for r in rows if not any(_covers(b, r) for b in ranges)}


def test_latency_matches_plain_python(spark, mid_dir):
    batches = spark.read.parquet(f"{mid_dir}/stream_batches.parquet").collect()
    records = {(r.topic, r.kafka_partition, r.kafka_offset): r for r in
               spark.read.parquet(f"{mid_dir}/news_messages.parquet").select(*KEY, "kafka_ts").collect()}
    times = {b.batch_id: {} for b in batches}
    for b in batches:
        times[b.batch_id].update({k: r.kafka_ts for k, r in records.items() if _covers(b, r)})
    got = {r.batch_id: r for r in batch_jobs.stream_batch_latency(spark, mid_dir).collect()}
    assert got.keys() == times.keys()
    for batch, held in times.items():
        r = got[batch]
        assert r.n_records == len(held)
        if held:
            first, last = min(held.values()), max(held.values())
            assert (r.first_ts, r.last_ts) == (first, last) and abs(r.spread_seconds - (last - first).total_seconds()) < 1e-6
        else:
            assert r.first_ts is r.last_ts is r.spread_seconds is None


def test_catching_up_scores_exactly_what_was_missed(spark, mid_dir):
    folder = tempfile.mkdtemp(prefix="catch-up-test-")
    key = lambda r: (*[r[k] for k in KEY], r.model)
    ranges = spark.read.parquet(f"{mid_dir}/stream_batches.parquet").collect()
    everything = {key(r): r for r in stream_jobs.stream_score_messages(spark, mid_dir).collect()}
    want = {k: r for k, r in everything.items() if not any(_covers(b, r) for b in ranges)}
    # The first run looks at one partition's later half only; the second one adds the rest.
    some = sorted(want)[len(want) // 2]
    starts = {(r.topic, r.kafka_partition): 1 << 40 for r in everything.values()} | {some[:2]: some[2]}
    first = {key(r) for r in batch_jobs.catch_up_stream_scoring(spark, mid_dir, folder, starts).collect()}
    assert first == {k for k in want if k[:2] == some[:2] and k[2] >= some[2]}
    for _ in range(2):
        got = batch_jobs.catch_up_stream_scoring(spark, mid_dir, folder).collect()
        assert len(got) == len(want) and {key(r): r for r in got} == want
    assert read_store(spark, os.path.join(folder, "store")).count() == len(want)


def test_batch_metrics_replace_only_their_own_rows(spark, mid_dir):
    before = {(r.batch_id, r.model): r for r in store_jobs.upsert_batch_evaluations(spark, mid_dir).collect()}
    after = {(r.batch_id, r.model): r for r in batch_jobs.evaluate_stream_batches(spark, mid_dir).collect()}
    ranges = spark.read.parquet(f"{mid_dir}/stream_batches.parquet").collect()
    hits = {}
    for r in stream_jobs.stream_score_messages(spark, mid_dir).collect():
        for batch in {b.batch_id for b in ranges if _covers(b, r)}:
            hits.setdefault((batch, r.model), []).append(r.prediction == r.label)
    assert after.keys() == before.keys() | hits.keys()
    assert all(after[k] == before[k] for k in before.keys() - hits.keys())
    assert all(after[k].accuracy == round(sum(h) / len(h), 4) for k, h in hits.items())
