"""From raw documents to token ids, in stages that each write a table.

``run(spark, data_dir)`` reads the table ``documents`` of ``data_dir`` and sends it
through ``STAGES``.  Each stage gets what the one before has written, so a run that
breaks off can go on from there.  All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import bpe, language, mixing, near_duplicates, toxicity
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labels in ``sf_dir`` don't make look toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    return toxicity.keep_harmless(docs, toxicity.learn_toxicity(docs, labels))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``docs`` names."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    tokens = bpe.tokenized(docs, bpe.default_vocabulary())
    return tokens.selectExpr("doc_id", "source", "lang", "token_ids", "size(token_ids) AS n_tokens",
                             "decoded = coalesce(text, '') AS decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
