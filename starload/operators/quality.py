"""Data-quality checks. Each check is one aggregate per table (a single scan),
and every check returns a report row instead of raising, so one run reports
all failures; ``raise_on_failure`` then fails the job if any row failed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.schemas import TableSpec


class QualityCheckError(RuntimeError):
    """Raised when a quality report holds a failed check."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _no_null_key(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def distinct_keys(columns: Sequence[str]) -> Column:
    """Exact number of distinct key values with no null part."""
    if len(columns) == 1:
        return F.count_distinct(F.col(columns[0]))
    return F.count_distinct(F.when(_no_null_key(columns), F.struct(*columns)))


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)``, one row per table; repeats and all-null rows count."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "rows")
                   for name, df in tables.items()])


def count_distinct(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(table_name, column_name, distinct_values)``: exact, nulls not counted.

    All columns of one table are counted in one aggregate.
    """
    frames = []
    for name, cols in columns.items():
        agg = tables[name].agg(*[F.count_distinct(F.col(c)).alias(f"_{i}") for i, c in enumerate(cols)])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("distinct_values"))
            for i, c in enumerate(cols)])).alias("r"))
            .select(F.lit(name).alias("table_name"), "r.column_name", "r.distinct_values"))
    return _union(frames)


def check_unique(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(table_name, column_name, observed, expected, passed)``.

    observed is the number of distinct non-null values, expected the row count;
    so a repeat or a null fails, and an empty table passes.
    """
    frames = []
    for name, cols in columns.items():
        agg = tables[name].agg(F.count(F.lit(1)).alias("_rows"),
                               *[F.count_distinct(F.col(c)).alias(f"_{i}") for i, c in enumerate(cols)])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("observed"),
                     F.col("_rows").alias("expected"))
            for i, c in enumerate(cols)])).alias("r"))
            .select(F.lit(name).alias("table_name"), "r.column_name", "r.observed", "r.expected"))
    return _union(frames).withColumn("passed", F.col("observed") == F.col("expected"))


def check_non_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, observed, expected, passed)``: passes with at least one row."""
    return (count_rows(tables)
            .select("table_name", F.col("rows").alias("observed"), F.lit(1).cast("bigint").alias("expected"))
            .withColumn("passed", F.col("observed") >= F.col("expected")))


def check_constraints(df: DataFrame, table_name: str, not_null: Sequence[str],
                      primary_key: Sequence[str], unique: Sequence[Sequence[str]]) -> DataFrame:
    """``(table_name, constraint_name, column_name, violations, passed)`` in one scan.

    not_null violations are null counts; primary_key and unique violations are
    the row count minus the distinct key values with no null part.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    rows = []
    for i, c in enumerate(not_null):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        rows.append(("not_null", c, F.col(f"_n{i}")))
    keys = ([("primary_key", list(primary_key))] if primary_key else []) + [("unique", list(u)) for u in unique]
    for i, (kind, cols) in enumerate(keys):
        aggs.append(distinct_keys(cols).alias(f"_k{i}"))
        rows.append((kind, ",".join(cols), F.col("_rows") - F.col(f"_k{i}")))
    agg = df.agg(*aggs)
    report = agg.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("constraint_name"), F.lit(col).alias("column_name"),
                 expr.cast("bigint").alias("violations"))
        for kind, col, expr in rows])).alias("r"))
    return (report.select(F.lit(table_name).alias("table_name"), "r.constraint_name", "r.column_name",
                          "r.violations")
            .withColumn("passed", F.col("violations") == 0))


def table_checks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-empty, unique and not-null checks of one star table, in one scan.

    Rows: ``(table_name, check_name, column_name, observed, expected, passed)``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    rows = [("non_empty", None, F.col("_rows"), F.lit(1))]
    for i, key in enumerate(spec.unique):
        aggs.append(distinct_keys(key).alias(f"_k{i}"))
        rows.append(("unique", ",".join(key), F.col(f"_k{i}"), F.col("_rows")))
    not_null = []
    for key in spec.unique:
        not_null += [c for c in key if c not in not_null]
    for i, c in enumerate(not_null):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        rows.append(("not_null", c, F.col(f"_n{i}"), F.lit(0)))
    agg = df.agg(*aggs)
    report = agg.select(F.explode(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(col).cast("string").alias("column_name"),
                 observed.cast("bigint").alias("observed"), expected.cast("bigint").alias("expected"))
        for check, col, observed, expected in rows])).alias("r"))
    passed = (F.when(F.col("check_name") == "non_empty", F.col("observed") >= F.col("expected"))
              .otherwise(F.col("observed") == F.col("expected")))
    return (report.select(F.lit(spec.name).alias("table_name"), "r.*")
            .withColumn("passed", passed))


def union_reports(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack report frames with the same columns."""
    return _union(frames)


def raise_on_failure(report: DataFrame, what: str = "quality check") -> None:
    """Raise ``QualityCheckError`` listing the failed rows of ``report``.

    Only failed rows reach the driver, and a report has one row per check.
    """
    failed = report.where(~F.col("passed")).collect()
    if failed:
        lines = "; ".join(", ".join(f"{k}={v}" for k, v in row.asDict().items()) for row in failed)
        raise QualityCheckError(f"{len(failed)} {what}(s) failed: {lines}")
