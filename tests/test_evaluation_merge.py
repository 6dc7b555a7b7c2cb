"""Merging metric writes into an evaluation table that already exists."""

import os
import tempfile

from newsweave.plans.store_jobs import upsert_batch_evaluations
from newsweave.sources.evaluation_table import merge_evaluations, read_evaluations

SCHEMA = "batch_id long, model string, timestamp string, accuracy double, precision double, recall double, f1_score double"


def _write(batch, model, second, accuracy):
    return batch, model, f"2024-05-01T10:00:{second}", accuracy, 0.5, 0.5, 0.5


def test_a_repeated_key_replaces_its_row(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="evaluations-"), "table")
    assert read_evaluations(spark, store) is None
    first = [_write(1, "svm", "01", 0.1), _write(2, "svm", "05.5", 0.2), _write(1, "", "01", 0.3), _write(None, None, "01", 0.4)]
    merge_evaluations(spark, spark.createDataFrame(first, SCHEMA), store)
    second = [_write(1, "svm", "02", 0.6), _write(2, "svm", "05", 0.9), _write(3, "svm", "01", 0.7)]
    got = merge_evaluations(spark, spark.createDataFrame(second, SCHEMA), store)
    want = [second[0], first[1], second[2], first[2], first[3]]
    assert set(map(tuple, got.collect())) == set(want) and got.count() == 5


def test_an_unpublished_version_is_not_read(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="evaluations-"), "table")
    merge_evaluations(spark, spark.createDataFrame([_write(1, "svm", "01", 0.1)], SCHEMA), store)
    spark.createDataFrame([_write(1, "svm", "09", 0.9)], SCHEMA).write.parquet(os.path.join(store, "0000000002-half-written"))
    assert [r.accuracy for r in read_evaluations(spark, store).collect()] == [0.1]
    again = merge_evaluations(spark, spark.createDataFrame([_write(2, "svm", "02", 0.2)], SCHEMA), store)
    assert sorted(r.accuracy for r in again.collect()) == [0.1, 0.2]


def test_merging_the_same_log_again_changes_nothing(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="evaluations-"), "table")
    once = sorted(map(tuple, upsert_batch_evaluations(spark, small_dir, store).collect()), key=str)
    assert once == sorted(map(tuple, upsert_batch_evaluations(spark, small_dir, store).collect()), key=str)


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="evaluations-"), "table")
    before = merge_evaluations(spark, spark.createDataFrame([_write(b, "svm", "01", 0.1) for b in (5, 999, 1000, 70_000)], SCHEMA), store)
    after = merge_evaluations(spark, spark.createDataFrame([_write(1000, "svm", "02", 0.9)], SCHEMA), store)
    old, new = set(before.inputFiles()), set(after.inputFiles())
    assert {f.split("/")[-2] for f in old - new} == {f.split("/")[-2] for f in new - old} == {"bucket=1"} and len(old & new) == 2
    assert sorted((r.batch_id, r.accuracy) for r in after.collect()) == [(5, 0.1), (999, 0.1), (1000, 0.9), (70_000, 0.1)]
    assert merge_evaluations(spark, spark.createDataFrame([], SCHEMA), store).count() == 4
