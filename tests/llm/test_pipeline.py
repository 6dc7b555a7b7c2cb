"""The stages of the corpus pipeline on rows without ids, with shared ids and with odd texts."""

from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, kept string"
ENGLISH = ["the house by the river was old", "she walked to the market in the rain", "they said that the road was closed", "we have the time to wait for them"]
GERMAN = ["das haus am fluss war sehr alt", "sie ging im regen auf den markt", "man sagte dass die strasse gesperrt sei", "wir haben zeit um auf sie zu warten"]


def docs(spark, rows):
    """Rows (doc_id, text, lang, source) with columns whose names the stages use inside."""
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y") for r in rows], SCHEMA)


def texts(df):
    return Counter(r.text for r in df.collect())


def test_language_stage_rejects_what_it_cannot_place(spark):
    rows = [(k, t, lang, "a") for lang, known in (("en", ENGLISH), ("de", GERMAN)) for k, t in enumerate(known * 5)]
    odd = [(None, "the river was closed", None, None), (1, "12 34 !!", None, "a"), (1, None, None, "a"), (2, "", None, "a"), (3, "жжж щщщ", None, "a")]
    got = texts(pipeline.keep_languages(spark, docs(spark, rows + odd), ""))
    assert got == Counter([r[1] for r in rows] + ["the river was closed"])


def test_copies_go_and_texts_that_share_an_id_stay(spark):
    long_text = " ".join(f"w{k}" for k in range(200))
    rows = [(None, "one text", "en", "a"), (None, "another text", "en", "a"), (7, "third text", "en", "a"), (7, "fourth text", "en", "b"), (8, "One Text", "en", "a"),
            (9, long_text, "en", "a"), (9, long_text + " end", "en", "a"), (None, long_text, "de", None), (None, None, None, None), (1, "", "en", "a")]
    once = pipeline.cut(pipeline.drop_exact_copies(spark, docs(spark, rows), ""))
    assert Counter((t or "").lower() for t in texts(once).elements()) == Counter({(r[1] or "").lower() for r in rows})
    near = texts(pipeline.drop_near_copies(spark, once, ""))
    assert sum(near.values()) == once.count() - 1 and sum(near[t] for t in (long_text, long_text + " end")) == 1


def test_numbers_of_a_written_table(spark, monkeypatch):
    """Each row has its own number, the same at every reading, and texts are not written again."""
    rows = pipeline.cut(docs(spark, [(None, f"text {k}", "en", "a") for k in range(90)]).repartition(4))
    monkeypatch.setattr(pipeline, "cut", None)
    numbers = {r.text: r.row for r in pipeline.numbered(rows).collect()}
    assert len(set(numbers.values())) == 90 and numbers == {r.text: r.row for r in pipeline.numbered(rows).repartition(3).collect()}


def test_mix_takes_whole_rows_whatever_their_ids(spark):
    rows = [(None if k % 2 else 5, f"{source} number {k} has some words", "en", source) for source, n in (("a", 40), ("b", 40), (None, 10)) for k in range(n)]
    got = texts(pipeline.mix_sources(spark, docs(spark, rows + [(5, None, "en", "a")]), ""))
    assert set(got) <= {r[1] for r in rows} and max(got.values()) <= 2 and abs(sum(got.values()) - 1.5 * len(rows)) <= 3


def test_empty_tables(spark):
    empty = docs(spark, [])
    for _, stage in pipeline.STAGES[:4]:
        assert stage(spark, empty, "").columns == pipeline.COLUMNS and stage(spark, empty, "").count() == 0


def test_all_stages(spark, small_dir):
    assert pipeline.run(spark, small_dir).where("size(ids) > 0").count() > 0
