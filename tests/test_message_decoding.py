"""Message payloads decode under strict JSON rules. All payloads here are made up for the test."""

import json

import pyarrow.parquet as pq

from newsweave.operators.messages import decode_records

CASES = [
    ('{"text":"a b","label":1}', True, "a b", 1),
    (' {"text":"a","label":0}\n', True, "a", 0),
    ('{"text":"a","label":1} x', False, None, None),
    ('{"text":"a"} {"text":"b"}', False, None, None),
    ('{"text":"a"},{"text":"b"}', False, None, None),
    ('{"text":"a"}] x', False, None, None),
    ("{'text':'a','label':1}", False, None, None),
    ('{"text":"a"', False, None, None),
    ('"{}"', False, None, None),
    ("[]", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
    ("{}", True, None, None),
    ('{"Text":"a","label":1}', True, None, 1),
    ('{"text":true,"label":"1"}', True, None, None),
    ('{"text":{"text":"a"},"label":1.0}', True, None, None),
    ('{"text":["a"],"label":true}', True, None, None),
    ('{"text":12,"label":3000000000}', True, "12", None),
    ('{"text":null,"label":null}', True, None, None),
    ('{"text" : 1.50, "label":1}', True, "1.50", 1),
    ('{"label":0,"text":-1e5}', True, "-1e5", 0),
    ('{"text":' + "9" * 50 + "}", True, "9" * 50, None),
    ('{"text":01,"label":1}', False, None, None),
    ('{"text":{"text":1.50},"label":1}', True, None, 1),
    (r'{"text":"the \"text\": 1.50","label":1}', True, 'the "text": 1.50', 1),
]


def test_only_one_whole_object_decodes(spark):
    rows = [(k, None if c[0] is None else bytearray(c[0].encode())) for k, c in enumerate(CASES)]
    got = decode_records(spark.createDataFrame(rows, "k int, value binary")).orderBy("k").collect()
    assert [(r.is_object, r.text, r.label) for r in got] == [c[1:] for c in CASES]


def _plain_decode(value):
    try:
        body = json.loads((value or b"").decode("utf-8", "replace"))
    except ValueError:
        return None, None
    if not isinstance(body, dict):
        return None, None
    text, label = body.get("text"), body.get("label")
    if type(text) is int:
        text = str(text)
    return text if isinstance(text, str) else None, label if type(label) is int and abs(label) < 2 ** 31 else None
