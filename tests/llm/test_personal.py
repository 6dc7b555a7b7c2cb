"""Personal data in texts that the tests make up."""

import hashlib
import random
import re

import pytest

from newsweave.llm import personal, queries


def spans_by_pattern(text):
    """The usual forms, by one plain pattern for each kind."""
    found = []
    for kind, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * 2 if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) or kind == 3 and 10 <= len(digits) <= 15
                    or kind == 2 and 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in double) % 10 == 0):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def card(draw, valid=True):
    """An invented 16-digit number whose check digit fits or not."""
    head = "".join(draw.choice("0123456789") for _ in range(15))
    return next(head + d for d in "0123456789" if personal.luhn(head + d) == valid)


def test_usual_forms_equal_plain_patterns():
    draw = random.Random(2)
    pieces = ["a@b.c", "@", "x.y+z@", "host", ".", "-", " ", "+", "+1 (555) 555-0100", "10.0.0.1", "256.1.1.1", "(", "é", "4", "0", "4111 1111 1111 1111"]
    for _ in range(3000):
        text = "".join(draw.choice([*pieces, card(draw)]) for _ in range(draw.randint(0, 12)))
        assert personal.plain_spans(text) == spans_by_pattern(text), text


def test_long_texts_take_no_longer_for_long_words():
    text = "a" * 400_000 + " " + "7" * 400_000 + "@" * 1000 + "1." * 1000
    assert all(kind == 1 for _, kind, _ in personal.plain_spans(text)) and personal.candidates_of("9" * 200_000, []) == []


def test_trees_add_what_usual_forms_miss(spark):
    """Invented values: a valid card number behind another number isn't in the usual form."""
    draw, rows = random.Random(4), []
    for k in range(400):
        rows.append((k, f"pay {card(draw)} or {card(draw, False)} now, call +1 (555) 555-{k:04d} at 10.0.{k % 250}.7, ann.{k}@example.com", "x"))
    hidden = card(draw)
    rows += [(900, f"ids {card(draw, False)} {hidden} end", None), (901, "no data in 1999, 2001 or 2024", "y"), (902, None, "y"), (903, "", "y"), (None, "me@example.org", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    found = {r.doc_id: r.spans for r in personal.personal_data(docs).collect()}
    texts = {r[0]: r[1] for r in rows}
    assert [(s.kind, texts[900][s.start:s.end], s.plain) for s in found[900]] == [("card", hidden, False)]
    assert found[901] == found[902] == found[903] == [] and [tuple(s) for s in found[None]] == [(0, "email", 14, True)]
    for k in range(400):
        assert [(s.start, personal.KINDS.index(s.kind), s.end) for s in found[k]] == spans_by_pattern(texts[k])


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "mail ann@example.com"), (1, "mail ann@example.com")], "doc_id long, text string")
    assert [len(r.spans) for r in personal.personal_data(docs).collect()] == [1, 1]
    assert personal.personal_data(docs.limit(0)).count() == 0


def test_trees_learn_from_every_labelled_span(spark, monkeypatch):
    class Seen(Exception):
        pass

    def fit(self, spans):
        raise Seen(spans.count())

    monkeypatch.setattr(personal.GBTClassifier, "fit", fit)
    spans = spark.range(120_000).selectExpr("id row", "0 start", "9 end", "int(id % 4) kind", "int(id % 2) label", "array(double(id)) features")
    with pytest.raises(Seen) as seen:
        personal.fit_spans(spans)
    assert abs(seen.value.args[0] - 90_000) < 1000


def test_redaction(spark):
    docs = spark.createDataFrame([("é ann@example.com, 10.0.0.1!", [("email", 2, 17), ("ip", 19, 27)]), (None, []), ("none", None)],
                                 "text string, spans array<struct<kind: string, start: int, end: int>>")
    assert [r[0] for r in docs.select(personal.redact("text", "spans")).collect()] == ["é [email], [ip]!", None, "none"]


def test_documents(spark, mid_dir):
    got = {r.doc_id: r for r in queries.document_personal_data(spark, mid_dir).collect()}
    for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect():
        base, row = spans_by_pattern(r.text or ""), got.pop(r.doc_id)
        listed = [f"{personal.KINDS[k]}:{s}:{e}" for s, k, e in base]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(row.spans.split(",")) | {""}
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(b[1] == k for b in base) for k in range(4)]
    assert not got
