"""Prepare a document table for training, stage by stage.

Each stage takes the documents that the one before it kept and decides on all of
them; results are written between stages. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.llm import bpe_encoding, decontamination, jaccard_join, language_id, toxicity_crf
from natalis.llm.queries import held_out, tokenizer_model
from natalis.llm.storage import stored

# A text in a language needs this part of the score that is usual for the language.
LEAST_LANGUAGE_SCORE = 0.3


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    model = toxicity_crf.fit_toxicity(docs, _table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(~toxicity_crf.is_toxic(F.col("text"), model))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    filters = language_id.fit_languages(docs.where(~held_out()))
    return docs.where(language_id.is_known_language(F.col("text"), filters, LEAST_LANGUAGE_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return decontamination.decontaminate(docs, _table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, ready to be packed for training."""
    return bpe_encoding.encode_documents(docs, tokenizer_model(), keep_ids=True).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = _table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
