"""How many travellers are in the country, by state and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.plans.analytics import CodeLists, with_state_fallback
from starload.plans.inputs import fact, pairs

AS_OF = dt.date(2017, 3, 1)


def visitors_present_by_day_of(facts: DataFrame, lists: CodeLists, as_of: dt.date = AS_OF) -> DataFrame:
    """``(day, state_code, present, no_departure)`` for each day and state with anyone present.

    An admission is present from its arrival day to its departure day, or through ``as_of``
    without one. It counts as one arrival and one leaving, summed by state and day; running sums
    over these give the days between, so no admission is spread over its days.
    """
    stays = (with_state_fallback(facts.select("address", "count", "arrival_date", "departure_date"), lists)
             .select("state_code", "count", F.to_date("arrival_date").alias("first"), F.to_date("departure_date").alias("left"))
             .where(F.col("first").isNotNull() & (F.col("first") <= F.lit(as_of)))
             .where("left is null or left >= first"))
    open_count = F.when(F.col("left").isNull(), F.col("count")).otherwise(0)
    end = F.date_add(F.least(F.coalesce("left", F.lit(as_of)), F.lit(as_of)), 1)
    changes = (stays.select("state_code", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("n"), F.col("count").alias("all"), open_count.alias("open")),
        F.struct(end.alias("day"), F.lit(-1).alias("n"), (-F.col("count")).alias("all"), (-open_count).alias("open")))))
        .groupBy("state_code", "day").agg(*(F.sum(c).alias(c) for c in ("n", "all", "open"))))
    by_day = Window.partitionBy("state_code").orderBy("day")
    spans = changes.select("state_code", "day", F.lead("day").over(by_day).alias("next"),
                           *(F.sum(c).over(by_day).alias(c) for c in ("n", "all", "open"))).where("n > 0")
    return spans.select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "state_code",
                        F.col("all").alias("present"), F.col("open").alias("no_departure"))


def visitors_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted travellers present in each state on each day."""
    return visitors_present_by_day_of(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))
