"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.llm import bpe, exact, hosts, language, line_templates, mixing, near_dups, packing, personal, toxicity, vectors
from newsweave.sources.tables import table

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def rank_file(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that hasn't seen the held-out fold."""
    docs, held_out = table(spark, data_dir, "documents"), F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    identify = language.language_of(spark, language.fit_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("found")).select("doc_id", "held_out", "found.*")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have too."""
    return line_templates.drop_recurring_lines(table(spark, data_dir, "documents"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that hasn't seen the held-out fold."""
    docs, held_out = table(spark, data_dir, "documents"), F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    score = toxicity.toxicity_of(spark, toxicity.fit_toxicity(docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id")))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    path = rank_file()
    both = bpe.decode_texts(bpe.encode_texts(table(spark, data_dir, "documents"), path), path)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their distinct word pairs."""
    return near_dups.near_duplicates(table(spark, data_dir, "documents"), width=2)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page, by its URL and its host's reputation."""
    return hosts.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 4,096 token ids for training. The first two ids that no token
    has close each document and fill up rows."""
    path = rank_file()
    end = len(bpe.token_table(path)[2])
    return packing.pack_rows(table(spark, data_dir, "documents"), read=bpe.closed_ids(path, end), padding=end + 1)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are identical but for the case of A-Z."""
    return exact.exact_duplicates(table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in their usual form in every document, and where all that was found stands."""
    found = personal.personal_data(table(spark, data_dir, "documents"))
    usual = F.filter("spans", lambda s: s["plain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = map(number, personal.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(usual), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
