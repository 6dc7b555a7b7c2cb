"""Published feed messages: one JSON object per complete row, integer labels, chunks of 100."""

import json
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from newsweave.plans import feed_jobs


def test_published_messages(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="publish-")
    msgs = feed_jobs.publish_feed_messages(spark, mid_dir, out_dir=out).collect()
    feed = {r["row_no"]: r for r in pq.read_table(f"{mid_dir}/news_feed.parquet").to_pylist()}
    accepted = {r.row_no: r.label_value for r in
                feed_jobs.quarantine_bad_feed_rows(spark, mid_dir, out_dir=os.path.join(tempfile.mkdtemp(), "out")).collect() if r.accepted}
    assert {m.row_no for m in msgs} == set(accepted)
    for m in msgs:
        body = json.loads(m.value)
        assert set(body) == {"text", "label"}
        assert body["text"] == feed[m.row_no]["text"]
        assert type(body["label"]) is int and body["label"] == accepted[m.row_no]
    positions = {r.row_no: r.position for r in feed_jobs.shuffle_feed_rows(spark, mid_dir).collect()}
    assert all(m.chunk == positions[m.row_no] // 100 for m in msgs)
    written = Counter()
    for root, _, files in os.walk(os.path.join(out, "messages")):
        for f in files:
            if f.startswith("part-"):
                with open(os.path.join(root, f), encoding="utf-8") as fh:
                    written[os.path.basename(root)] += sum(1 for _ in fh)
    assert sum(written.values()) == len(msgs)
