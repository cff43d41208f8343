"""Turn a folder's documents into packed training sequences.

The stages run in order. Each works on all documents that the one before it kept;
its result is written to the shared folder and read back for the next. All but the
last return the columns of ``documents``; the last returns the places of all pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starload.llm import decontamination, line_index, packing, repetition, similarity_join
from starload.session import stored, table_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or full of symbols.

    A null or empty text is short. Each row is judged by itself.
    """
    return repetition.keep_unrepetitive(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that three or more documents share, except in one of them.

    Null and empty texts stay as they are, and so does every row. Rows that share an id are one document.
    """
    return line_index.drop_repeated_lines(docs, line_index.insert_in_batches(docs), counts=False)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Repeated rows are copies too. Rows without words or without an id stay.
    """
    return similarity_join.drop_near_copies(docs, shingle=5, percent=80)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Rows that share an id go together. Null and empty texts hold no item, and rows without an id stay.
    """
    found = decontamination.contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(stored(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens.

    Each row is packed by itself; a null text is an empty one.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
