"""A topic of files: every message is read once, from the chosen start, through stops and restarts."""

import tempfile

import pytest

from newsweave.sources.topic import publish, read_topic


def run(spark, topic, folder, starting="earliest"):
    """Read what is new in the topic and append it to a table; all rows read so far."""
    query = (read_topic(spark, topic, starting).writeStream.format("parquet").option("path", f"{folder}/rows")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.read.schema("topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key binary, value binary").parquet(f"{folder}/rows")
    return sorted((r.kafka_partition, r.kafka_offset, bytes(r.value).decode()) for r in rows.collect())


def messages(spark, first, last):
    return spark.range(first, last).selectExpr("concat('{\"text\": \"é ', id, '\"}') as value", "id div 10 as chunk")


@pytest.fixture
def topic():
    return tempfile.mkdtemp(prefix="topic-") + "/news"


def test_messages_published_before_between_and_after_runs_come_once(spark, topic):
    folder = tempfile.mkdtemp(prefix="topic-run-")
    publish(messages(spark, 0, 100), topic, partitions=3)
    assert len(run(spark, topic, folder)) == 100
    publish(messages(spark, 100, 130), topic, partitions=3)
    publish(messages(spark, 130, 131), topic, partitions=4)
    ends = publish(messages(spark, 131, 131), topic)
    rows = run(spark, topic, folder)
    assert run(spark, topic, folder) == rows and len(rows) == 131
    assert sorted(v for _, _, v in rows) == sorted(r.value for r in messages(spark, 0, 131).collect())
    assert [r[:2] for r in rows] == [(int(p), o) for p in sorted(ends) for o in range(ends[p])]


def test_starts(spark, topic):
    folder = lambda: tempfile.mkdtemp(prefix="topic-start-")
    ends = publish(messages(spark, 0, 60), topic, partitions=2, order="chunk")
    latest, chosen = folder(), folder()
    assert ends == {"0": 30, "1": 30} and run(spark, topic, latest, "latest") == []
    everything = run(spark, topic, folder())
    assert [int(r[2].split()[2][:-2]) // 10 for r in everything] == [c for c in (0, 2, 4, 1, 3, 5) for _ in range(10)]
    assert run(spark, topic, chosen, {1: 25}) == [r for r in everything if r[0] == 0 or r[1] >= 25]
    publish(messages(spark, 60, 70), topic, partitions=2)
    new = run(spark, topic, latest, "latest")
    assert len(new) == 10 and all(offset >= 30 for _, offset, _ in new)
    assert run(spark, topic, chosen, "latest") == sorted([r for r in everything if r[0] == 0 or r[1] >= 25] + new)


def test_half_written_publications_and_broken_lines(spark, topic):
    publish(messages(spark, 0, 5), topic)
    messages(spark, 5, 9).select("value").write.text(f"{topic}/lost/partition=0")
    assert len(run(spark, topic, tempfile.mkdtemp(prefix="topic-half-"))) == 5
    with pytest.raises(Exception, match="single line"):
        publish(spark.createDataFrame([("a\nb",)], "value string"), topic)
    publish(spark.createDataFrame([(None,), ("",)], "value string"), topic)
    assert [r[2] for r in run(spark, topic, tempfile.mkdtemp(prefix="topic-half-"))].count("") == 2
