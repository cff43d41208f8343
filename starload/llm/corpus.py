"""The corpus operators applied to the whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and sets the operator's production
parameters. Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names,
which must exist on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    decontamination, exact_search, interpolated_lm, language_id, license_scan, line_index, packing, repetition, similarity_join,
    token_alignment, token_counts, url_filter,
)
from starload.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with other values or without."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that link by 85 percent of their runs of four words."""
    return similarity_join.similarity_components(_table(spark, data_dir, "documents"), shingle=4, percent=85)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses to line dedup, and the digest of what it keeps."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_index.drop_repeated_lines(docs, line_index.insert_in_batches(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each page."""
    return language_id.page_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.judge_pages(_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document piece in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of repetition and the verdict for each document."""
    return repetition.repetition_report(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    return interpolated_lm.score_texts(_table(spark, data_dir, "documents"),
                                       held_out="crc32(cast(doc_id as string)) % 10 = 0")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, scored by the corpus."""
    return token_alignment.align(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                 _tokenizer("piece_bpe_32k.model")).documents


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return exact_search.nearest(_table(spark, data_dir, "embeddings"), is_query="vec_id % 50 = 0")
