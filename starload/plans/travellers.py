"""Linking arrival records of one traveller, and the time between visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import columns as C
from starload.operators.linking import connected_components
from starload.plans.analytics import CodeLists, with_nationality
from starload.plans.inputs import pairs, raw_arrivals
from starload.session import stored


def traveller_edges(raw: DataFrame) -> DataFrame:
    """``(node, key)``: each distinct record with its service number and its
    admission number, tagged so the two kinds of key never collide."""
    records = raw.select(F.col("cicid").try_cast("bigint").alias("node"), "insnum",
                         F.col("admnum").try_cast("bigint").alias("admnum"))
    by_ins = records.select("node", F.when(F.col("insnum").isNotNull(),
                                           F.concat(F.lit("i:"), F.col("insnum"))).alias("key"))
    by_adm = records.select("node", F.when(F.col("admnum").isNotNull(),
                                           F.concat(F.lit("a:"), F.col("admnum").cast("string"))).alias("key"))
    return by_ins.unionByName(by_adm)


def link_repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record with its traveller (the smallest record id of its
    group) and the group's size; records sharing a service number or an
    admission number are linked, transitively."""
    components = connected_components(traveller_edges(raw_arrivals(spark, data_dir)), sizes=True)
    return components.select(
        F.col("node").alias("cicid"), F.col("component").alias("traveller_id"),
        F.col("size").alias("records"))


def visit_intervals(raw: DataFrame, travellers: DataFrame) -> DataFrame:
    """``(traveller_id, citizenship, days)``: the days from each arrival day of a traveller to the next.

    ``travellers`` gives each ``cicid`` its ``traveller_id``. Several records of one day are one
    visit; records without an arrival day count as none. The citizenship is that of the record
    that names the traveller.
    """
    records = raw.select(F.col("cicid").try_cast("bigint").alias("cicid"), C.truncate_to("i94cit").alias("citizenship"),
                         C.truncate_to("arrdate").alias("day"))
    # A traveller has at most one row per day here, so a window holds no more than the days of the calendar.
    visits = stored(records.join(travellers.select("cicid", "traveller_id"), "cicid").groupBy("traveller_id", "day")
                    .agg(F.max(F.when(F.col("cicid") == F.col("traveller_id"), F.col("citizenship"))).alias("own")),
                    "traveller_visits")
    owners = visits.groupBy("traveller_id").agg(F.max("own").alias("citizenship"), F.count("day").alias("n_days"))
    before = F.lag("day").over(Window.partitionBy("traveller_id").orderBy("day"))
    return (visits.where("day is not null").withColumn("days", F.col("day") - before).where("days is not null")
            .join(owners.where("n_days > 1"), "traveller_id").select("traveller_id", "citizenship", "days"))


def repeat_visit_intervals_of(intervals: DataFrame, lists: CodeLists) -> DataFrame:
    """Travellers, intervals, and their mean and exact median length per nationality.

    The median counts how often each length occurs, so its memory follows the number of lengths.
    """
    return (with_nationality(intervals, lists).groupBy("nationality")
            .agg(F.count_distinct("traveller_id").alias("travellers"), F.count("days").alias("intervals"),
                 F.avg("days").alias("mean_days"), F.median("days").alias("median_days")))


def repeat_visit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between successive arrivals of one traveller, summarised per nationality."""
    intervals = visit_intervals(raw_arrivals(spark, data_dir), link_repeat_visitors(spark, data_dir))
    return repeat_visit_intervals_of(intervals, CodeLists(pairs(spark, data_dir)))
