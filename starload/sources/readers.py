"""Readers. Every reader takes its schema up front, so no job infers types from data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas
from starload.session import table_path


# Text that stands for null in delimited files besides an unquoted empty field.
# A control character that no exporter writes keeps quoted "" as the empty string.
NULL_MARK = "\u0001"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` from a folder holding one Parquet file or folder per table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Raw arrival records (a Parquet file or folder) with the 28 declared columns."""
    return spark.read.schema(schemas.RAW_ARRIVALS).parquet(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = True, check_header: bool = True, multi_line: bool = False) -> DataFrame:
    """Delimited text with a declared schema.

    Quotes inside quoted values are doubled, as most exporters write them, and
    values keep their leading and trailing spaces. An empty field is null and
    a quoted empty field ``""`` is the empty string. A malformed line, or a
    header whose names differ from the schema, fails the read instead of
    shifting or nulling values; ``check_header=False`` applies the schema by
    position, for files whose header uses other names. ``multi_line`` allows line
    breaks inside quoted values; a file is then read by one task, so it is for
    small files.
    """
    return (spark.read
            .schema(schema)
            .option("header", header)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARK)
            .option("mode", "FAILFAST")
            .option("enforceSchema", not check_header)
            .csv(path))


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any quoted value of delimited files runs over several lines.

    The line where such a value starts holds an odd number of quotes. Files without one can
    be read line by line, by many tasks each.
    """
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_label_files(spark: SparkSession, path: str) -> DataFrame:
    """Code-list description files as ``(file_name, body)``, one row per file.

    ``path`` may be a folder or a glob. Each file is read whole, so the work
    spreads over files, one task each.
    """
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")))
