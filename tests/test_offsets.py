"""Ranges of offsets against plain sets."""

import random

import numpy as np

from newsweave.streaming.offsets import held, offset_ranges, with_offsets


def test_ranges_hold_what_was_added():
    draw, starts, ends, added = random.Random(3), np.empty(0, np.int64), np.empty(0, np.int64), set()
    for _ in range(200):
        new = np.array(sorted({draw.randrange(400) for _ in range(draw.randrange(9))} - added), np.int64)
        draw.shuffle(new)
        starts, ends = with_offsets(starts, ends, new)
        added |= set(new.tolist())
        assert [k for k in range(-1, 401) if held(starts, ends, np.array([k]))[0]] == sorted(added)
        assert len(starts) == sum(k - 1 not in added for k in added)


def test_ranges_of_stored_records(spark):
    rows = [("t", p, o) for p in (0, 1) for o in [*range(65_000, 66_000), 70_000, 70_000, 70_002]]
    got = offset_ranges(spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long"))
    want = [(65_000, 65_536), (65_536, 66_000), (70_000, 70_001), (70_002, 70_003)]
    assert sorted(map(tuple, got.collect())) == [("t", p, a, b) for p in (0, 1) for a, b in want]


def test_a_state_covers_few_records(spark):
    got = offset_ranges(spark.range(10_000).selectExpr("'t' topic", "0 kafka_partition", "id kafka_offset"))
    assert max(r.until_offset - r.from_offset for r in got.collect()) <= 4096
