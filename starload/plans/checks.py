"""Quality checks over the input tables and the fact.

Each registered check returns its report; ``starload.operators.quality.raise_on_failure``
is the separate call that fails a run when any row of a report failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import quality
from starload.plans.inputs import airports, demographics, fact, label_files, raw_arrivals
from starload.sources.readers import read_table

INPUT_TABLES = ("arrivals_raw", "city_demographics", "airport_list", "label_texts")


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in INPUT_TABLES}


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table, repeats included."""
    return quality.count_rows(_inputs(spark, data_dir))


# Columns whose distinct values are counted, per input table.
DISTINCT_COLUMNS = {
    "arrivals_raw": ("cicid", "admnum", "i94port", "insnum"),
    "city_demographics": ("city",),
    "airport_list": ("ident",),
}


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of chosen input columns."""
    return quality.count_distinct(_inputs(spark, data_dir), DISTINCT_COLUMNS)


# Columns expected to hold no value twice and no null, per input table.
UNIQUE_COLUMNS = {
    "arrivals_raw": ("cicid", "admnum"),
    "city_demographics": ("city",),
    "airport_list": ("ident",),
    "label_texts": ("file_name",),
}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether chosen input columns hold no repeat and no null."""
    return quality.check_unique(_inputs(spark, data_dir), UNIQUE_COLUMNS)


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input table has rows; ``arrivals_1900`` (records of year 1900) should have none."""
    tables = {
        "arrivals_raw": raw_arrivals(spark, data_dir),
        "city_demographics": demographics(spark, data_dir),
        "airport_list": airports(spark, data_dir),
        "label_texts": label_files(spark, data_dir),
        "arrivals_1900": raw_arrivals(spark, data_dir).where(F.col("i94yr") == 1900),
    }
    return quality.check_non_empty(tables)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact against its declared not-null, primary-key and unique constraints."""
    return quality.check_constraints(fact(spark, data_dir), "immigrations",
                                     ("cicid", "admission_number"), ("cicid",), (("admission_number",),))
