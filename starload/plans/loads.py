"""Loads that read the input tables directly: lookups from the label files, the
cities dimension from the demographics, and the generic loaders applied to them."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans import star
from starload.plans.inputs import airports, demographics, label_files
from starload.session import run_dir
from starload.sources.sinks import PathTables

log = logging.getLogger(__name__)


def load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lookups to CSV files, load the five lookup tables from them and
    check each table's id for repeats. Every verdict is written beside the tables and
    logged; none stops the load, since repeated codes are loaded as they come."""
    root = run_dir(spark, "load_lookups")
    tables = PathTables(spark, root)
    lookups = star.label_lookups(spark, label_files(spark, data_dir), os.path.join(root, "code_lists"))
    loaded = star.load_lookup_tables(spark, lookups, tables)
    for row in star.lookup_key_checks(tables).collect():
        log.log(logging.INFO if row.passed else logging.WARNING,
                "lookup table %s: %s has %d distinct values in %d rows, passed %s",
                row.table_name, row.column_name, row.observed, row.expected, row.passed)
    return loaded


def load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and load the cities dimension from the demographics rows."""
    tables = PathTables(spark, run_dir(spark, "load_cities"))
    return star.load_cities(spark, demographics(spark, data_dir), tables)


# Distinct cities of the demographics, as a caller's select for ``load_from_query``.
CITIES_SELECT = "SELECT DISTINCT city AS name, state, state_code FROM demographics"


def load_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``cities`` from a SQL select over the demographics, numbered by natural key."""
    tables = PathTables(spark, run_dir(spark, "load_from_query"))
    return star.load_from_query(spark, tables, "cities", CITIES_SELECT,
                                {"demographics": demographics(spark, data_dir)},
                                id_col="city_id", id_order=("state_code", "state", "name"))


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic load applied to the airport list: read, rename the id, append all rows."""
    tables = PathTables(spark, run_dir(spark, "load_table"))
    return star.load_table(spark, tables, "airport_codes",
                           read=lambda s: airports(s, data_dir),
                           clean=lambda df: df.withColumnRenamed("ident", "id_airport"),
                           order=("id_airport",))


def reset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cities, then reset their table: its name and row counts before and after."""
    tables = PathTables(spark, run_dir(spark, "reset_table"))
    before = star.load_cities(spark, demographics(spark, data_dir), tables).count()
    tables.reset("cities")
    return (tables.read("cities").agg(F.count(F.lit(1)).alias("rows_after"))
            .select(F.lit("cities").alias("table_name"), F.lit(before).cast("bigint").alias("rows_before"), "rows_after"))
