"""The text operations applied to a folder of tables, each to its whole table.

Every function takes a session and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.llm import (bpe_encoding, collocations, decontamination, hash_ring, jaccard_join, language_id, page_text,
                         source_quality, token_alignment, token_files, toxicity_crf, url_filter, warc_archive)
from natalis.llm.storage import shared_folder

# Host, beginning of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """A fifth of the documents, by doc_id alone, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def tokenizer_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, prediction and toxic spans of every document."""
    docs = _table(spark, folder, "documents")
    model = toxicity_crf.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return toxicity_crf.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "toxic_spans")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nearly equal sets of word trigrams."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), width=3, percent=90)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts, with each document's place in its shard."""
    return hash_ring.shard_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and verdicts by document and source."""
    return source_quality.judge_documents(_table(spark, folder, "documents"))


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    archives = shared_folder(spark)
    warc_archive.write_archives(_table(spark, folder, "pages"), archives)
    return warc_archive.read_records(spark, archives)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return bpe_encoding.encode_documents(_table(spark, folder, "documents"), tokenizer_model())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the texts of the others."""
    docs = _table(spark, folder, "documents")
    filters = language_id.fit_languages(docs.where(~held_out()))
    return language_id.identify(docs, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL by host and path rules."""
    rule = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), r)]) for r in URL_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rule)))
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and read every document back."""
    files = shared_folder(spark)
    token_files.write_token_files(_table(spark, folder, "documents"), byte_tokenizer(), files)
    return token_files.read_token_files(spark, files, keep_ids=False)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document align."""
    return token_alignment.align_tokens(_table(spark, folder, "documents"), byte_tokenizer(), tokenizer_model())
