"""Daily refresh of the arrivals fact by merging one filing day at a time.

``run_daily`` merges a new day. ``backfill`` does the same for all days of a
history at once: the result and the counts of each day's run follow from each
admission number's smallest record id per filing day, so the raw records are
merged once instead of once per day.

The table can also keep the dashboard's visa profile: each merge adds the rows it
inserts to their combinations and takes those it replaces out of theirs. Rows and
profile are published together, so a run that fails leaves both as they were.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload import schemas
from starload.functions import columns as C
from starload.operators.merge import KeyedTable, MergeResult, Totals
from starload.operators.transforms import filter_length, to_fact
from starload.plans.analytics import PROFILE_ATTRIBUTES, CodeLists, with_nationality
from starload.plans.inputs import pairs, raw_arrivals
from starload.session import run_dir

log = logging.getLogger(__name__)

# Counted by citizenship code, so that a renamed country needs no recount.
VISA_PROFILE = Totals("visa_profile", ("visa_type", "gender", "port", "citizenship", "month"), "count")


def filing_days(raw: DataFrame, last: int = 1000) -> list[str]:
    """The ``last`` distinct filing days in ascending order."""
    days = raw.where(F.col("dtadfile").isNotNull()).select("dtadfile").distinct()
    return [r[0] for r in days.orderBy(F.desc("dtadfile")).limit(last).collect()][::-1]


def run_daily(table: KeyedTable, raw: DataFrame, day: str, first_day: bool = False) -> MergeResult:
    """The daily run for filing day ``day`` (``yyyyMMdd`` text); the run for the
    earliest day also takes rows with no filing day.

    A row passes when its admitted-until text has exactly eight characters; it
    is inserted for a new admission number and replaces the stored row when
    its record id is smaller. Rerunning a day changes nothing.
    """
    filed = F.col("dtadfile") == day
    if first_day:
        filed = filed | F.col("dtadfile").isNull()
    result = table.merge(to_fact(filter_length(raw.where(filed), "dtaddto", 8)))
    log.info("merged filing day %s: %d inserted, %d replaced", day, result.inserted, result.replaced)
    return result


def daily_counts(raw: DataFrame) -> DataFrame:
    """``(day, inserted, replaced)``: what daily runs in ascending order do to an empty table.

    Rows without a filing day belong to the earliest day; ``day`` is null only when no row has one.
    """
    earliest = raw.agg(F.min("dtadfile")).first()[0]
    number = F.when(F.length("dtaddto") == 8, C.truncate_to("cicid", "bigint"))
    per_day = (raw.groupBy(F.coalesce("dtadfile", F.lit(earliest)).alias("day"),
                           C.truncate_to("admnum", "bigint").alias("admission"))
               .agg(F.min(number).alias("own")))
    earlier = Window.partitionBy("admission").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (per_day.withColumn("held", F.min("own").over(earlier)).groupBy("day")
            .agg(F.count_if(F.col("own").isNotNull() & F.col("held").isNull()).alias("inserted"),
                 F.count_if(F.col("own") < F.col("held")).alias("replaced")))


def backfill(table: KeyedTable, raw: DataFrame, log_path: str) -> MergeResult:
    """Merge all filing days into a table that has none of them yet, and write each
    day's ``daily_counts`` to ``log_path``."""
    result = table.merge(to_fact(filter_length(raw, "dtaddto", 8)))
    daily_counts(raw).write.mode("overwrite").parquet(log_path)
    return result


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after the runs of every filing day.

    The rows inserted and replaced by each day's run are written to ``merge_log``
    beside the table.
    """
    root = run_dir(spark, "incremental_daily_load")
    table = KeyedTable(spark, os.path.join(root, "immigrations"), schemas.IMMIGRATIONS)
    backfill(table, raw_arrivals(spark, data_dir), os.path.join(root, "merge_log"))
    return table.read()


def stored_visa_profile(table: KeyedTable, lists: CodeLists) -> DataFrame:
    """The visa profile that ``table`` keeps: admissions by class of admission, gender, port,
    nationality and month."""
    return (with_nationality(table.read_totals(VISA_PROFILE.name), lists).groupBy(*PROFILE_ATTRIBUTES)
            .agg(F.sum("total").alias("arrivals")))


def refresh_visa_profile(spark: SparkSession, data_dir: str, daily: int = 5) -> DataFrame:
    """The stored visa profile after the runs of every filing day.

    One merge catches up with the history; the last ``daily`` filing days then have runs of their own.
    """
    raw = raw_arrivals(spark, data_dir)
    table = KeyedTable(spark, os.path.join(run_dir(spark, "refresh_visa_profile"), "immigrations"),
                       schemas.IMMIGRATIONS, totals=[VISA_PROFILE])
    days = filing_days(raw, daily)
    history = raw.where(F.col("dtadfile").isNull() | (F.col("dtadfile") < days[0])) if days else raw
    table.merge(to_fact(filter_length(history, "dtaddto", 8)))
    for day in days:
        run_daily(table, raw, day)
    return stored_visa_profile(table, CodeLists(pairs(spark, data_dir)))
