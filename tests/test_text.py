"""Text chains: the model normaliser, the stream cleaner, lemmas and terms."""

from pyspark.sql import functions as F

from newsweave.functions.text import MODEL_DROP_PATTERN, clean_stream_text, document_terms_of, word_count
from newsweave.operators.normalize import WordLists, normalize


def _lists(spark, stops="the is on a at they were there won t", lexicon="city box wolf woman child glass glasses news",
           exceptions=(("children", "child"),)):
    stop = spark.createDataFrame([(w,) for w in stops.split()], "word string")
    lex = spark.createDataFrame([(w,) for w in lexicon.split()], "word string")
    exc = spark.createDataFrame(list(exceptions), "form string, lemma string")
    return WordLists.from_frames(stop, lex, exc)


def _apply(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


def test_normaliser_cases(spark):
    lists = _lists(spark)
    got = _apply(spark, ["The U.S. won't pay $5,000!", "state-of-the-art radar", "Café costs 3€",
                         "cat is on a at dog", "vote vote the vote", "they were there", "2024 !!!", None,
                         "A B c\u001cd", "VOTE Vote"], lambda c: normalize("t", lists))
    assert got == ["us wont pay", "stateoftheart radar", "caf costs", "cat dog", "vote vote vote", "", "", "",
                   "ab c d", "vote vote"]


def test_characters_that_the_normaliser_deletes(spark):
    points = spark.range(0x110000).where(~F.col("id").between(0xD800, 0xDFFF))
    char = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32")
    kept = points.where(F.regexp_replace(char, MODEL_DROP_PATTERN, "") != "").collect()
    assert sorted(r.id for r in kept) == [*range(0x21), *range(ord("a"), ord("z") + 1), 0x7F]


def test_lemmas(spark):
    lists = _lists(spark)
    got = _apply(spark, ["cities boxes wolves women children glasses news voted"], lambda c: normalize("t", lists))
    assert got == ["city box wolf woman child glass news voted"]


def test_lemma_second_round_and_ties(spark):
    # Made-up lexicon: 'bus' is only reachable by applying the rules twice.
    lists = _lists(spark, stops="", lexicon="bus ba", exceptions=(("geese", "goose"),))
    got = _apply(spark, ["busses", "geese", "bas"], lambda c: normalize("t", lists))
    assert got == ["bus", "geese", "ba"]


def test_stream_cleaner(spark):
    got = _apply(spark, ["The U.S. won't pay $5,000!", "state-of-the-art radar", "cat is on a at dog",
                         "2024 !!!", None], clean_stream_text)
    assert got == ["the   won  pay", "state  the art radar", "cat     dog", "", None]


def test_terms_and_word_count(spark):
    got = _apply(spark, ["aa x bb", "", "aa bb aa"], document_terms_of)
    assert got == [["aa", "bb", "aa bb"], [], ["aa", "bb", "aa", "aa bb", "bb aa"]]
    counts = _apply(spark, ["a  b\tc\u001cd", "", None], word_count)
    assert counts == [4, 0, 0]
