"""Loading the nine star tables and checking them.

Each load resets its table (an empty table with the registered schema) and
then appends, matching columns by name. ``build_star`` runs every load as one
Spark application and returns the report of every check; it raises after the
report is complete when a check failed, so one run shows every failure.
A second run overwrites the same tables with the same rows.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.operators import quality
from starload.operators.codelists import COUNTRY_FIELD, label_dictionary
from starload.operators.transforms import first_rows, sample_exact, surrogate_key
from starload.plans.arrivals import load_fact
from starload.plans.labels import write_code_lists
from starload.sources.readers import read_delimited, read_raw_arrivals
from starload.sources.sinks import PathTables, export_jdbc, read_jdbc_count

log = logging.getLogger(__name__)


def load_demographics_csv(spark: SparkSession, csv_path: str, tables: PathTables) -> DataFrame:
    """Load the ``;``-separated demographics file (header, file column order) by column name."""
    tables.reset("demographics")
    rows = read_delimited(spark, csv_path, schemas.DEMOGRAPHICS_FILE, sep=";", multi_line=True)
    tables.append("demographics", rows)
    return tables.read("demographics")


def load_airports_csv(spark: SparkSession, csv_path: str, tables: PathTables,
                      check: bool = True) -> DataFrame:
    """Load the comma-separated airport file unchanged; ``ident`` becomes ``id_airport``."""
    tables.reset("airport_codes")
    rows = read_delimited(spark, csv_path, schemas.AIRPORTS_FILE, multi_line=True).withColumnRenamed("ident", "id_airport")
    tables.append("airport_codes", rows)
    loaded = tables.read("airport_codes")
    if check:
        quality.raise_on_failure(quality.check_unique({"airport_codes": loaded}, {"airport_codes": ("id_airport",)}),
                                 "airport key check")
    return loaded


# Star table loaded from each lookup, with its id and label columns.
LOOKUP_TABLES = (
    ("countries", "countries", "country_id", "country"),
    ("visas", "visa_codes", "visa_id", "type"),
    ("modes", "travel_mode", "travel_id", "transportation"),
    ("ports", "ports", "port_code", "port_name"),
    ("states", "states", "state_code", "state_name"),
)


def load_lookup_tables(spark: SparkSession, lookups: DataFrame, tables: PathTables) -> DataFrame:
    """Reset and load the five lookup tables from the long lookup table.

    Numeric ids are the source codes as integers, never renumbered; repeated
    codes are loaded as they come. Returns ``(table_name, code, label)`` read
    back from the five tables.
    """
    out = []
    for lookup, table, id_col, label_col in LOOKUP_TABLES:
        rows = lookups.where(F.col("lookup") == lookup)
        if table == "ports":
            rows = rows.select(F.col("code").alias("port_code"), F.col("name").alias("port_name"),
                               "port_city", "port_state")
        else:
            rows = rows.select(F.col("code").alias(id_col), F.col("name").alias(label_col))
        tables.reset(table)
        tables.append(table, rows)
        out.append(tables.read(table).select(F.lit(table).alias("table_name"),
                                             F.col(id_col).cast("string").alias("code"),
                                             F.col(label_col).alias("label")))
    result = out[0]
    for f in out[1:]:
        result = result.unionByName(f)
    return result


def lookup_key_checks(tables: PathTables) -> DataFrame:
    """Uniqueness of each lookup table's id, one verdict per table, written to ``_lookup_report``
    beside the tables. ``quality.raise_on_failure`` fails a run on it."""
    frames = {table: tables.read(table) for _, table, _, _ in LOOKUP_TABLES}
    path = os.path.join(tables.root, "_lookup_report")
    (quality.check_unique(frames, {table: (id_col,) for _, table, id_col, _ in LOOKUP_TABLES})
     .write.mode("overwrite").parquet(path))
    return tables.spark.read.parquet(path)


def load_cities(spark: SparkSession, demographics_rows: DataFrame, tables: PathTables,
                check: bool = True) -> DataFrame:
    """Reset and load ``cities``: distinct (state_code, state, city), numbered from 0
    in that order, strings by code point and nulls first. Repeated ids fail the load,
    unless the caller checks them."""
    tables.reset("cities")
    distinct = demographics_rows.select("state_code", "state", F.col("city").alias("name")).distinct()
    keyed = surrogate_key(distinct, ["state_code", "state", "name"], "city_id")
    tables.append("cities", keyed)
    loaded = tables.read("cities")
    if check:
        quality.raise_on_failure(quality.check_unique({"cities": loaded}, {"cities": ("city_id",)}), "city key check")
    return loaded


# Key columns checked for uniqueness after a full refresh.
BUILD_UNIQUE = (
    ("immigrations", "admission_number"), ("cities", "city_id"), ("countries", "country_id"),
    ("airport_codes", "id_airport"), ("visa_codes", "visa_id"), ("travel_mode", "travel_id"),
)


def build_star(spark: SparkSession, raw_path: str, demographics_csv: str, airports_csv: str,
               label_files: DataFrame, root: str, raise_on_failure: bool = True) -> DataFrame:
    """Full refresh of the nine star tables under ``root``, then every check.

    Returns ``(table_name, check_name, column_name, observed, expected, passed)``.
    Lookup CSV files are written under ``root/code_lists``; the report is
    written to ``root/_checks_report`` and logged (one row per check) before
    any failure is raised.
    """
    tables = PathTables(spark, root)
    load_fact(spark, read_raw_arrivals(spark, raw_path), tables, check=False)
    demo = load_demographics_csv(spark, demographics_csv, tables)
    load_airports_csv(spark, airports_csv, tables, check=False)
    load_cities(spark, demo, tables, check=False)
    lookups = write_code_lists(spark, label_files, os.path.join(root, "code_lists"))
    load_lookup_tables(spark, lookups, tables)
    report_path = os.path.join(root, "_checks_report")
    star_report(tables).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    for row in report.collect():
        log.info("check %s %s.%s: observed %s, expected %s, passed %s", row.check_name, row.table_name,
                 row.column_name, row.observed, row.expected, row.passed)
    if raise_on_failure:
        quality.raise_on_failure(report, "star table check")
    return report


def star_report(tables: PathTables) -> DataFrame:
    """Uniqueness of the six key columns and non-emptiness of all nine tables."""
    frames = []
    for table, column in BUILD_UNIQUE:
        df = tables.read(table)
        frames.append(df.agg(F.count_distinct(column).alias("observed"), F.count(F.lit(1)).alias("expected"))
                      .select(F.lit(table).alias("table_name"), F.lit("check_unique").alias("check_name"),
                              F.lit(column).alias("column_name"), "observed", "expected"))
    for table in schemas.STAR_TABLES:
        frames.append(tables.read(table).agg(F.count(F.lit(1)).alias("observed"))
                      .select(F.lit(table).alias("table_name"), F.lit("check_non_empty").alias("check_name"),
                              F.lit(None).cast("string").alias("column_name"), "observed",
                              F.lit(1).cast("bigint").alias("expected")))
    report = quality.union_reports(frames)
    passed = (F.when(F.col("check_name") == "check_non_empty", F.col("observed") >= F.col("expected"))
              .otherwise(F.col("observed") == F.col("expected")))
    return report.withColumn("passed", passed)


def quality_report(tables: PathTables, raise_on_failure: bool = True) -> DataFrame:
    """Row-count, uniqueness and not-null checks of all nine star tables, one scan per table.

    The report is written to ``_quality_report`` beside the tables before a failed check raises.
    """
    path = os.path.join(tables.root, "_quality_report")
    quality.union_reports([quality.table_checks(tables.read(name), schemas.spec(name))
                           for name in schemas.STAR_TABLES]).write.mode("overwrite").parquet(path)
    report = tables.spark.read.parquet(path)
    if raise_on_failure:
        quality.raise_on_failure(report, "star table check")
    return report


def append_rows(spark: SparkSession, rows: DataFrame, tables: PathTables, table: str, times: int = 1) -> DataFrame:
    """Append ``rows`` to ``table`` ``times`` times, matching columns by name; returns the table."""
    for _ in range(times):
        tables.append(table, rows)
    return tables.read(table)


def export_to_warehouse(spark: SparkSession, tables: PathTables, url: str,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Copy the nine star tables into an outside SQL database, replacing their rows,
    and report ``(table_name, source_rows, target_rows)``.

    Connection options go straight to the JDBC writer and are never logged.
    """
    rows = []
    for name in schemas.STAR_TABLES:
        df = tables.read(name)
        export_jdbc(df, url, name, options)
        rows.append((name, df.count(), read_jdbc_count(spark, url, name, options)))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, target_rows bigint")


def label_lookups(spark: SparkSession, label_files: DataFrame, out_dir: str) -> DataFrame:
    """The long lookup table of the label files, written as CSV files under ``out_dir``."""
    return write_code_lists(spark, label_files, out_dir)


def load_table(spark: SparkSession, tables: PathTables, table: str,
               read: Callable[[SparkSession], DataFrame], clean: Callable[[DataFrame], DataFrame],
               first_n: int | None = None, sample_n: int = 0, seed: int = 42,
               order: Sequence[str] | None = None, reset: bool = True) -> DataFrame:
    """Generic load: read, clean, optionally cut to the first ``first_n`` rows by
    ``order`` and/or an exact seeded sample of ``sample_n`` rows, then append to
    ``table`` by column name. Returns the table read back.

    Everything is loaded by default; ``sample_n`` must be a whole number (``0``
    turns sampling off), and a larger ``sample_n`` than rows loads all rows.
    """
    rows = clean(read(spark))
    key = list(order) if order else [rows.columns[0]]
    if first_n is not None:
        rows = first_rows(rows, key, first_n)
    rows = sample_exact(rows, sample_n, seed, key)
    if reset:
        tables.reset(table)
    tables.append(table, rows)
    return tables.read(table)


def load_from_query(spark: SparkSession, tables: PathTables, table: str, select_sql: str,
                    views: dict[str, DataFrame], id_col: str | None = None,
                    id_order: Sequence[str] = (), reset: bool = True) -> DataFrame:
    """Load ``table`` from a caller's ``SELECT`` over named views.

    When ``id_col`` is given, rows get a dense id from 0 in ``id_order`` order
    (a distributed rank, not a single-partition window). Returns the table read back.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    rows = spark.sql(select_sql)
    if id_col:
        rows = surrogate_key(rows, list(id_order), id_col)
    if reset:
        tables.reset(table)
    tables.append(table, rows)
    return tables.read(table)


def data_dictionary(tables: PathTables, label_files: DataFrame) -> DataFrame:
    """One row per column of the star tables: type, origin, meaning and number of nulls.

    What a column holds is said by the label files where they describe its raw field (the
    first description by file and line), otherwise by ``schemas.ORIGINS``.
    """
    described = (label_dictionary(label_files).where("description <> ''").groupBy("field")
                 .agg(F.min_by("description", F.struct("file_name", "line_no")).alias("_described")))
    columns = []
    for name in schemas.STAR_TABLES:
        spec = schemas.spec(name)
        nulls = tables.read(name).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.columns])
        rows = []
        for f in spec.schema.fields:
            source, field, meaning = schemas.ORIGINS[name][f.name]
            rows.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(source).alias("source_table"),
                F.lit(field).cast("string").alias("source_field"), F.lit(meaning).alias("_meaning"),
                F.col(f.name).alias("null_rows")))
        columns.append(nulls.select(F.inline(F.array(*rows))))
    # Citizenship and residence share one list of codes, described under both names.
    field = F.when(F.col("source_field").isin("i94cit", "i94res"), COUNTRY_FIELD).otherwise(F.col("source_field"))
    fact = F.col("table_name") == "immigrations"
    return (quality.union_reports(columns).withColumn("field", F.when(fact, field)).join(described, "field", "left")
            .select("table_name", "column_name", "data_type", "source_table", "source_field",
                    F.coalesce("_described", "_meaning").alias("description"), "null_rows"))
