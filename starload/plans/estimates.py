"""Approximate dashboard figures and the monthly forecast.

Sketches (DataSketches HLL for distinct counts, Greenwald-Khanna for
quantiles) are Spark's own aggregates: each task keeps a bounded summary per
group, so cost does not grow with the number of rows in a group. The HLL
sketch keeps an exact list of hashed values while a group is small, so small
groups are counted exactly; its sketches also merge, so per-day sketches can
be stored and combined for any period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.plans.inputs import fact, raw_arrivals

# log2 of the HLL sketch's register count: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Accuracy of the quantile sketch: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct admission numbers per port and month."""
    rows = raw_arrivals(spark, data_dir).where(F.col("admnum").isNotNull())
    return (rows.groupBy(F.col("i94port").alias("port"), F.col("i94mon").try_cast("int").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("admnum").try_cast("bigint"), HLL_LG_K))
                 .cast("double").alias("approx_admissions")))


def approx_age_quartiles_of(facts: DataFrame) -> DataFrame:
    """Estimated age quartiles of admitted travellers per visa category; n is exact."""
    ages = facts.where(F.col("age").isNotNull() & (F.col("age") >= 0))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (ages.groupBy("visa").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("visa", "n", F.col("_q")[0].cast("int").alias("q1"),
                    F.col("_q")[1].cast("int").alias("median"), F.col("_q")[2].cast("int").alias("q3")))


def approx_age_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated age quartiles of admitted travellers per visa category; n is exact."""
    return approx_age_quartiles_of(fact(spark, data_dir))


def approx_top_ports_of(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Ports holding at least ``share`` of all admissions, with their counts.

    Per-port totals are one hash aggregate with map-side combining, which is
    as cheap as a frequency sketch here because the grouped result (one row
    per port) is small; the counts it reports are exact.
    """
    per_port = (facts.where(F.col("port").isNotNull())
                .groupBy("port").agg(F.count(F.lit(1)).alias("_n")))
    # One row per port reaches this window, so the single partition stays small.
    total = F.sum("_n").over(Window.partitionBy())
    return (per_port.withColumn("_total", total)
            .where(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select("port", F.col("_n").cast("double").alias("approx_arrivals")))


def approx_top_ports(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Ports holding at least ``share`` of all admissions, with their counts."""
    return approx_top_ports_of(fact(spark, data_dir), share=share)


def forecast_port_arrivals_of(facts: DataFrame) -> DataFrame:
    """Next month's admissions per port from a least-squares trend over all months.

    The trend runs from the first to the latest month of any port; months without
    arrivals count as zero. The sums the fit needs come from one aggregate per port,
    so no port-by-month grid is built. Every port gets a row, also one that has been
    idle for long. Forecasts below zero are clipped to zero.

    Columns: port, year, month (the month forecast), forecast_arrivals,
    last_month_arrivals, months_with_arrivals.
    """
    monthly = (facts.where(F.col("port").isNotNull())
               .groupBy("port", (F.col("year") * 12 + F.col("month") - 1).alias("_idx"))
               .agg(F.sum("count").alias("_y")))
    # One row per (port, month) reaches this window, so the single partition stays small.
    everywhere = Window.partitionBy()
    framed = (monthly.withColumn("_first", F.min("_idx").over(everywhere))
              .withColumn("_latest", F.max("_idx").over(everywhere)))
    dated = F.col("_idx").isNotNull()
    sums = framed.groupBy("port", "_first", "_latest").agg(
        F.coalesce(F.sum(F.when(dated, F.col("_y"))), F.lit(0)).alias("sy"),
        F.coalesce(F.sum((F.col("_idx") - F.col("_first")) * F.col("_y")), F.lit(0)).alias("sxy"),
        F.coalesce(F.sum(F.when(F.col("_idx") == F.col("_latest"), F.col("_y"))), F.lit(0)).alias("last"),
        F.count_if(dated).alias("months")).withColumn("k", (F.col("_latest") - F.col("_first") + 1).cast("double"))
    # Months are numbered 0..k-1: their sum is k(k-1)/2, and k times their squared deviations k^2(k^2-1)/12.
    slope = F.expr("coalesce(try_divide(k * sxy - k * (k - 1) / 2 * sy, k * k * (k * k - 1) / 12), 0D)")
    forecast = F.greatest(F.col("sy") / F.col("k") + slope * (F.col("k") + 1) / 2, F.lit(0.0))
    target = F.col("_latest") + 1
    return sums.select(
        "port", F.floor(target / 12).cast("int").alias("year"), (target % 12 + 1).cast("int").alias("month"),
        forecast.cast("double").alias("forecast_arrivals"), F.col("last").cast("bigint").alias("last_month_arrivals"),
        F.col("months").cast("int").alias("months_with_arrivals"))


def forecast_port_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's admissions per port from a least-squares trend over all months."""
    return forecast_port_arrivals_of(fact(spark, data_dir))
