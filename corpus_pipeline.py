"""From raw documents to token ids: language, exact and near copies, source mix, encoding.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.llm import bpe, exact, language, mixing, near_dups
from newsweave.llm.common import cut
from newsweave.llm.queries import rank_file
from newsweave.sources.tables import table

FILE_BITS = 40
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def numbered(docs: DataFrame) -> DataFrame:
    """The documents of a written table with a number of their own, ``row``: file and place in it.

    Stages decide on rows by this number, so documents without an id, or with one that others
    have too, are treated like all others. It is the same at every reading, so the texts need not
    be written again; only documents that are not in files yet are."""
    docs = docs if docs.inputFiles() else cut(docs.select(*COLUMNS))
    placed = docs.select(*COLUMNS, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
    return placed.join(F.broadcast(numbers), "_file").select(*COLUMNS, (F.shiftleft("_number", FILE_BITS) + F.col("_place")).alias("row"))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised. Texts without letters go, and so do those
    in which no word or part of a word is known, so that no language is likelier than others."""
    model = language.fit_languages(docs)
    identify = language.language_of(spark, model)
    even = 1 / len(model.languages) + 1e-9 if len(model.languages) > 1 else 0.0
    found = docs.withColumn("_found", identify("text"))
    return found.where((F.col("_found.lang_pred") != language.UNKNOWN) & (F.col("_found.score") > even)).select(*COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text; null texts count as empty."""
    rows = numbered(docs)
    return rows.join(exact.exact_duplicates(rows, "row").where("kept").select("row"), "row", "semi").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    rows = numbered(docs)
    return rows.join(near_dups.near_duplicates(rows, "row").where("kept").select("row"), "row", "semi").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks: not at all, once or more.

    A document without words is never taken; a null source is a source of its own."""
    rows = numbered(docs)
    mixed = mixing.mix_sources(rows, "row").where("taken > 0").select("row", (F.col("taken") / F.col("size")).cast("int").alias("times"))
    return rows.join(mixed, "row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the character at which each token starts; none for a null text."""
    return bpe.encode_texts(docs, rank_file())


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on the written result of the last."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs
