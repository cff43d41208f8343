"""Admissions over time for the daily dashboard: recent months once late records are in,
and days on which a port stands out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import columns as C
from starload.operators.transforms import admitted_records
from starload.plans.inputs import fact, raw_arrivals
from starload.session import stored

AS_OF = dt.date(2016, 12, 31)
WEEKS = 28  # days that a port's day is compared with


def expected_arrivals(raw: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """``(port, year, month, filed, expected)``: admissions on file by ``as_of``, and how many there will be.

    How late records are filed is learned from all ports together, one day of delay after the other,
    so that recent arrivals tell about short delays and only older ones about long delays. An admission
    then stands for itself and for those of its age that are still to come. ``expected`` is null where
    nothing of that age was ever complete. Rows without an arrival or filing day don't count.
    """
    arrived, filed = C.date_since_1960("arrdate"), C.parse_yyyymmdd("dtadfile")
    rows = (admitted_records(raw).select(
        F.col("i94port").alias("port"), C.truncate_to("i94yr").alias("year"), C.truncate_to("i94mon").alias("month"),
        C.truncate_to("count").alias("count"), arrived.alias("arrived"), filed.alias("filed"))
        .where((F.col("arrived") <= F.lit(as_of)) & (F.col("filed") <= F.lit(as_of))))
    counts = stored(rows.groupBy(
        "port", "year", "month", F.date_diff(F.lit(as_of), "arrived").alias("age"),
        F.greatest(F.date_diff("filed", "arrived"), F.lit(0)).alias("delay")).agg(F.sum("count").alias("n")), "filing_delays")

    # One row per number of days, so the windows over all rows stay as short as the calendar. No delay exceeds
    # its age: rows of age j or more with a delay up to j are those with such a delay less the younger ones.
    days = (counts.select(F.inline(F.array(F.struct(F.col("delay").alias("days"), F.col("n").alias("late"), F.lit(0).alias("young")),
                                           F.struct(F.col("age").alias("days"), F.lit(0).alias("late"), F.col("n").alias("young")))))
            .groupBy("days").agg(F.sum("late").alias("late"), F.sum("young").alias("young")))
    upwards = Window.orderBy("days")
    by_then = F.sum("late").over(upwards) - (F.sum("young").over(upwards) - F.col("young"))
    share = F.when((F.col("days") >= 1) & (by_then > 0), F.col("late") / by_then).otherwise(0.0)
    complete = (days.withColumn("share", share).select(
        F.col("days").alias("age"), F.coalesce(F.product(1 - F.col("share")).over(
            upwards.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0)).alias("complete")))
    return (counts.join(complete, "age").groupBy("port", "year", "month").agg(
        F.sum("n").cast("bigint").alias("filed"),
        F.when(F.min("complete") > 0, F.sum(F.try_divide("n", "complete"))).alias("expected")))


def nowcast_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per port and month, with those that late records will still add."""
    return expected_arrivals(raw_arrivals(spark, data_dir))


def unusual_days(facts: DataFrame, min_score: float = 4.0) -> DataFrame:
    """``(port, day, arrivals, expected, score)``: days with far more or fewer arrivals at a port than
    its daily mean over the 28 days before.

    ``score`` is the difference in square roots of the expected number (at least 1). Days without
    arrivals count as 0, also for ports that fall silent. The first 28 days of all are not judged.
    """
    daily = stored(facts.select("port", F.to_date("arrival_date").alias("day"), "count").where("port is not null and day is not null")
                   .groupBy("port", "day").agg(F.sum("count").alias("n")), "port_days")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    # Each day's arrivals also go to the 28 days after it; a day that gets none has no arrivals before or on it.
    reached = daily.select("port", "n", F.posexplode(F.sequence("day", F.date_add("day", WEEKS))).alias("ahead", "day"))
    judged = (reached.groupBy("port", "day").agg(
        F.sum(F.when(F.col("ahead") == 0, F.col("n")).otherwise(0)).cast("bigint").alias("arrivals"),
        (F.sum(F.when(F.col("ahead") > 0, F.col("n")).otherwise(0)) / WEEKS).alias("expected"))
        .where(F.col("day").between(F.date_add(F.lit(first), WEEKS), F.lit(last))))
    score = (F.col("arrivals") - F.col("expected")) / F.sqrt(F.greatest("expected", F.lit(1.0)))
    return judged.withColumn("score", score).where(F.abs("score") >= min_score)


def unusual_port_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a port had far more or fewer admissions than in the four weeks before."""
    return unusual_days(fact(spark, data_dir))
