"""Profiles of admitted travellers: what may be shown of them, and which are typical.

A profile is a combination of class of admission, gender, port, nationality and month.
Admissions are counted by profile first, so that all further steps work on counts.
"""

from __future__ import annotations

import itertools
import logging
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.analytics import PROFILE_ATTRIBUTES, UNKNOWN, CodeLists, with_nationality
from starload.plans.inputs import fact, pairs
from starload.session import run_dir, stored

log = logging.getLogger(__name__)

# Attributes shown at each level of detail, from the most to the least.
RELEASE_LEVELS = (
    ("visa_type", "gender", "port", "nationality", "month"),
    ("visa_type", "gender", "nationality", "month"),
    ("visa_type", "gender", "nationality"),
    ("visa_type", "gender"),
    ("visa_type",),
)


def _join(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``columns``, null being equal to null; those of ``right`` are dropped."""
    keys = {c: f"_right_{c}" for c in columns}
    right = right.withColumnsRenamed(keys)
    return left.join(right, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]),
                     how).drop(*keys.values())


def release_levels(counts: DataFrame, k: int) -> DataFrame:
    """The level at which each profile of ``counts`` (the five attributes and ``n``) can be shown.

    At each level, profiles not yet released are added up by the attributes that it shows,
    and groups of ``k`` or more are released. ``level`` is null where even the last is too small.
    """
    left, released = counts, []
    for level, shown in enumerate(RELEASE_LEVELS, 1):
        groups = left.groupBy(*shown).agg(F.sum("n").alias("_n")).withColumn("_large", F.col("_n") >= k)
        judged = stored(_join(left, groups.drop("_n"), shown), "release_level")
        released.append(judged.where("_large").drop("_large").withColumn("level", F.lit(level)))
        left = judged.where("not _large").drop("_large")
    return reduce(DataFrame.unionByName, released).unionByName(left.withColumn("level", F.lit(None).cast("int")))


def anonymous_release(facts: DataFrame, lists: CodeLists, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Admissions with as much of their profile as ``k`` or more of them share, and a report.

    Each released row has the attributes of its level and null in the others, the travel mode and
    the days of stay. Admissions that fewer than ``k`` share at every level are withheld. The report
    is ``(level, admissions)``, with null for the level of those withheld.
    """
    stay = F.date_diff(F.to_date("departure_date"), F.to_date("arrival_date"))
    rows = stored(with_nationality(facts, lists).select(*PROFILE_ATTRIBUTES, "mode", stay.alias("stay_days")), "release_rows")
    levels = stored(release_levels(rows.groupBy(*PROFILE_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n")), k), "release_levels")
    shown = {a: [i for i, kept in enumerate(RELEASE_LEVELS, 1) if a in kept] for a in PROFILE_ATTRIBUTES}
    known = levels.where("level is not null").drop("n")
    released = _join(rows, known, PROFILE_ATTRIBUTES).select(
        "level", *(F.when(F.col("level").isin(shown[a]), F.col(a)).alias(a) for a in PROFILE_ATTRIBUTES), "mode", "stay_days")
    return released, levels.groupBy("level").agg(F.sum("n").alias("admissions"))


def release_anonymous_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions for many analysts, each shown with a profile that at least ten share.

    How many admissions each level released, and how many were withheld, is logged and
    written to ``report`` in the job's folder.
    """
    released, report = anonymous_release(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))
    path = os.path.join(run_dir(spark, "release_anonymous_arrivals"), "report")
    report.write.parquet(path)
    for row in spark.read.parquet(path).orderBy(F.col("level").asc_nulls_last()).collect():
        log.info("%s: %d admissions", f"released at level {row.level}" if row.level else "withheld", row.admissions)
    return released


def typical_profiles(facts: DataFrame, lists: CodeLists, min_percent: int = 1) -> DataFrame:
    """``(visa_type, gender, port, nationality, month, arrivals, share, lift)``: the most detailed
    profiles that ``min_percent`` percent of a class of admission share.

    A profile fixes one to four attributes and leaves the others null; missing values and unknown
    nationalities fix nothing. A profile is left out when one more value still leaves it frequent.
    ``lift`` compares its share of the class with its share of all admissions that have a class.
    """
    free = PROFILE_ATTRIBUTES[1:]
    counts = (with_nationality(facts.where("visa_type is not null"), lists)
              .withColumn("nationality", F.expr(f"nullif(nationality, '{UNKNOWN}')"))
              .groupBy(*PROFILE_ATTRIBUTES).agg(F.sum("count").alias("n")))
    sets = [[F.col(c) for c in ("visa_type", *fixed)]
            for size in range(len(free) + 1) for fixed in itertools.combinations(free, size)]
    grouped = counts.groupingSets(sets, *PROFILE_ATTRIBUTES).agg(
        F.sum("n").cast("bigint").alias("arrivals"), *(F.grouping(a).alias(f"_open_{a}") for a in free))
    # An attribute that a set fixes to null makes no profile.
    sums = stored(grouped.where(" and ".join(f"(_open_{a} = 1 or {a} is not null)" for a in free))
                  .select(*PROFILE_ATTRIBUTES, "arrivals"), "profile_sums")

    fixes_some = F.coalesce(*(F.col(a).cast("string") for a in free)).isNotNull()
    totals = sums.where(~fixes_some).select("visa_type", F.col("arrivals").alias("_total"))
    frequent = stored(sums.where(fixes_some).join(totals, "visa_type")
                      .where(100 * F.col("arrivals") >= min_percent * F.col("_total")), "frequent_profiles")
    # Each frequent profile rules out those that lack just one of its values.
    shorter = reduce(DataFrame.unionByName, [
        frequent.where(F.col(a).isNotNull()).select(*(F.lit(None).cast(frequent.schema[c].dataType).alias(c) if c == a
                                                      else F.col(c) for c in PROFILE_ATTRIBUTES))
        for a in free]).distinct()
    longest = _join(frequent, shorter, PROFILE_ATTRIBUTES, "left_anti")
    overall = sums.groupBy(*free).agg(F.sum("arrivals").alias("_overall"))
    everything = totals.agg(F.sum("_total")).first()[0]
    share = F.try_divide(F.col("arrivals"), F.col("_total"))
    return (_join(longest, overall, free)
            .select(*PROFILE_ATTRIBUTES, "arrivals", share.alias("share"),
                    F.try_divide(share, F.try_divide(F.col("_overall"), F.lit(everything))).alias("lift")))


def typical_visa_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most detailed traveller profiles that many admissions of each class share."""
    return typical_profiles(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))
