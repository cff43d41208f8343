"""Shared input frames of the jobs: raw records, the fact, label pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators import codelists
from starload.operators.transforms import build_fact
from starload.session import table_path
from starload.sources.readers import read_raw_arrivals, read_table


def raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw arrival records with their declared schema."""
    return read_raw_arrivals(spark, table_path(data_dir, "arrivals_raw"))


def fact(spark: SparkSession, data_dir: str, whole_rows: bool = False) -> DataFrame:
    """The arrivals fact as the fact load builds it, without writing it.

    ``whole_rows`` is for jobs that store the fact rather than read a few of its columns.
    """
    return build_fact(raw_arrivals(spark, data_dir), whole_rows)


def label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code-list description files as (file_name, body)."""
    return read_table(spark, data_dir, "label_texts").select("file_name", "body")


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned, title-cased code/label pair of the label files."""
    return codelists.label_pairs(label_files(spark, data_dir))


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """City demographics by race group."""
    return read_table(spark, data_dir, "city_demographics")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport list."""
    return read_table(spark, data_dir, "airport_list")
