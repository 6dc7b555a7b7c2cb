"""Metrics, evaluation merging, quotas, seeded order and the box summary."""

from pyspark.sql import functions as F

from newsweave.operators.corpus import box_summary
from newsweave.operators.evaluations import current_evaluations
from newsweave.operators.messages import decode_records, lateness


def _preds(spark):
    rows = [(0, "naive_bayes", l, p) for l, p in zip([1, 1, 1, 0, 0], [1, 1, 0, 1, 0])]
    rows += [(0, "svm", l, p) for l, p in zip([1, 1, 1, 0, 0], [1, 0, 0, 0, 0])]
    rows += [(1, "naive_bayes", 0, 0), (1, "naive_bayes", 0, 0), (1, "svm", 0, 0), (1, "svm", 0, 1)]
    return spark.createDataFrame(rows, "batch_id long, model string, label int, prediction int")


def test_current_evaluations_latest_write_wins(spark):
    writes = spark.createDataFrame([
        (0, "svm", "2026-03-01T10:00:00", 0.5, 0.5, 0.5, 0.5),
        (0, "svm", "2026-03-01T10:00:00.5", 0.7, 0.7, 0.7, 0.7),
        (0, "svm", "2026-03-01T09:59:59.999999", 0.9, 0.9, 0.9, 0.9),
        (1, "svm", "2026-03-01T10:00:00", 0.1, 0.1, 0.1, 0.1),
        (1, "svm", "2026-03-01T10:00:00", 0.2, 0.1, 0.1, 0.1),
    ], "batch_id long, model string, timestamp string, accuracy double, precision double, recall double, "
       "f1_score double")
    got = {r.batch_id: r.accuracy for r in current_evaluations(writes).collect()}
    assert got == {0: 0.7, 1: 0.2}
    again = current_evaluations(writes.unionByName(current_evaluations(writes)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current_evaluations(writes).collect()))


def test_box_summary(spark):
    df = spark.createDataFrame([("s", v) for v in [1, 2, 3, 4, 5, 100]], "stage string, w long")
    r = box_summary(df, "w", ["stage"]).collect()[0]
    assert (r.q1, r.median, r.q3, r.low, r.high, r.outliers) == (2.25, 3.5, 4.75, 1, 5, 1)


def test_decode_payloads(spark):
    # Made-up payloads covering each decoding rule.
    vals = [b'{"text":"a","label":1}', b'{"text":"a","label":1.0}', b'{"text":"a","label":"1"}',
            b'{"text":"a","label":true}', b'{"text":12,"label":1,"x":2}', b'{"Text":"a","label":1}', b'{oops', b'']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, value binary")
    got = [(r.text, r.label) for r in decode_records(df).orderBy("i").collect()]
    assert got == [("a", 1), ("a", None), ("a", None), ("a", None), ("12", 1), (None, 1), (None, None),
                   (None, None)]


def test_lateness_across_blocks(spark):
    rows = [("t", 0, o, ts) for o, ts in [(0, 10), (1, 20), (2, 15), (3, 30), (4, 5), (5, 31)]]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, s long") \
        .withColumn("kafka_ts", F.timestamp_seconds("s"))
    got = {r.kafka_offset: r.prior_max_ts for r in lateness(df, block=2).collect()}
    assert got[2].timestamp() == 20 and got[4].timestamp() == 30 and got[0] is None
