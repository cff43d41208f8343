"""Reports on the arrivals fact: the visa profile and its companions.

Lookups from the label files are small code lists; they join the fact as
broadcasts after their row count is checked, so the fact is never shuffled
to meet them. Every aggregate is a hash aggregate with map-side partial
aggregation, so a code holding a large share of the rows is combined in each
task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import columns as C
from starload.operators import codelists
from starload.plans.inputs import demographics, fact, pairs
from starload.session import shared_dir

UNKNOWN = "Unknown"
OTHER_STATE = "99"

# Largest code-list table (all fields together) joined as a broadcast; a larger one takes
# a shuffled join. At a few dozen bytes a row this keeps each broadcast under about 10 MB.
LOOKUP_BROADCAST_ROWS = 250_000

# Fields whose codes are whole numbers; the others are text codes.
NUMERIC_FIELDS = (codelists.COUNTRY_FIELD, codelists.MODE_FIELD, codelists.VISA_FIELD)


class CodeLists:
    """The label files' code lists as one small table, built once per job.

    One row per (field, code): the label of the code's last listing (greatest
    file name, then line number). Numeric codes are keyed by their integer
    value, text codes by their upper-cased text. The table is checkpointed, so
    the label text is parsed once however many joins use it, and its row count
    is checked once before any broadcast.
    """

    def __init__(self, code_pairs: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS):
        shared_dir(code_pairs.sparkSession)
        numeric = F.col("field").isin(*NUMERIC_FIELDS)
        key = F.when(numeric, C.int_code("code").cast("string")).otherwise(F.upper("code"))
        self.table = (code_pairs.select("field", "file_name", "line_no", "label", key.alias("key"))
                      .where(F.col("key").isNotNull())
                      .groupBy("field", "key")
                      .agg(F.max_by("label", F.struct("file_name", "line_no")).alias("name"))
                      .checkpoint(eager=True))
        self.small = self.table.count() <= max_rows

    def listed_codes(self) -> DataFrame:
        """``(field, code, _listed)`` for every listed code, codes as text."""
        rows = self.table.select("field", F.col("key").alias("code"), F.lit(True).alias("_listed"))
        return F.broadcast(rows) if self.small else rows

    def of(self, field: str) -> DataFrame:
        """``(code, name)`` of one field; integer codes for numeric fields."""
        code = F.col("key").cast("int") if field in NUMERIC_FIELDS else F.col("key")
        rows = self.table.where(F.col("field") == field).select(code.alias("code"), "name")
        return F.broadcast(rows) if self.small else rows


def with_nationality(rows: DataFrame, lists: CodeLists) -> DataFrame:
    """Add ``nationality``: the country name of ``citizenship``, or Unknown."""
    names = lists.of(codelists.COUNTRY_FIELD)
    return (rows.join(names.withColumnRenamed("code", "citizenship"), "citizenship", "left")
            .withColumn("nationality", F.coalesce(F.col("name"), F.lit(UNKNOWN))).drop("name"))


def visa_profile_of(facts: DataFrame, lists: CodeLists) -> DataFrame:
    """Admissions by class of admission, gender, port, nationality and month.

    Nulls group as their own value; arrivals add up to the fact's total count.
    """
    labelled = with_nationality(
        facts.select("visa_type", "gender", "port", "citizenship", "month", "count"), lists)
    return (labelled.groupBy("visa_type", "gender", "port", "nationality", "month")
            .agg(F.sum("count").cast("bigint").alias("arrivals")))


def visa_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions by class of admission, gender, port, nationality and month."""
    return visa_profile_of(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))


# Grouping levels of the subtotal report, named by the attributes grouped on.
PROFILE_LEVELS = (
    ("total", ()),
    ("visa_type", ("visa_type",)),
    ("visa_type,gender", ("visa_type", "gender")),
    ("visa_type,port", ("visa_type", "port")),
    ("visa_type,nationality", ("visa_type", "nationality")),
    ("visa_type,month", ("visa_type", "month")),
)
PROFILE_ATTRIBUTES = ("visa_type", "gender", "port", "nationality", "month")


def profile_subtotals_of(facts: DataFrame, lists: CodeLists) -> DataFrame:
    """Admissions by class of admission alone, with each other attribute, and in total.

    One grouping-sets aggregate; ``grouping_id`` tells a null value apart from
    an attribute that was not grouped on.
    """
    labelled = with_nationality(
        facts.select("visa_type", "gender", "port", "citizenship", "month", "count"),
        lists)
    sets = [[F.col(c) for c in cols] for _, cols in PROFILE_LEVELS]
    grouped = labelled.groupingSets(sets, *PROFILE_ATTRIBUTES).agg(
        F.sum("count").cast("bigint").alias("arrivals"), F.grouping_id().alias("_gid"))
    level = None
    for name, cols in PROFILE_LEVELS:
        gid = sum(1 << (len(PROFILE_ATTRIBUTES) - 1 - i)
                  for i, c in enumerate(PROFILE_ATTRIBUTES) if c not in cols)
        level = (F.when(F.col("_gid") == gid, name) if level is None
                 else level.when(F.col("_gid") == gid, name))
    return grouped.select(level.alias("level"), *PROFILE_ATTRIBUTES, "arrivals")


def profile_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions by class of admission alone, with each other attribute, and in total."""
    return profile_subtotals_of(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))


def age_band(age):
    """Age band: 0-17, 18-34, 35-54, 55+, or unknown for a null or negative age."""
    return (F.when(age.isNull() | (age < 0), "unknown")
            .when(age <= 17, "0-17").when(age <= 34, "18-34").when(age <= 54, "35-54")
            .otherwise("55+"))


def arrivals_by_age_group_of(facts: DataFrame) -> DataFrame:
    """Admissions by visa category, travel mode and age band."""
    return (facts
            .groupBy("visa", "mode", age_band(F.col("age")).alias("age_group"))
            .agg(F.sum("count").cast("bigint").alias("arrivals")))


def arrivals_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by age group."""
    return arrivals_by_age_group_of(fact(spark, data_dir))


def top_countries_of(facts: DataFrame, lists: CodeLists, n: int = 20) -> DataFrame:
    """The ``n`` residence countries with the most admissions, ties to the lower code."""
    totals = (facts.where(F.col("country").isNotNull())
              .groupBy("country").agg(F.sum("count").cast("bigint").alias("arrivals")))
    top = totals.orderBy(F.desc("arrivals"), F.asc("country")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("arrivals"), F.asc("country"))).cast("int"))
    names = lists.of(codelists.COUNTRY_FIELD)
    return (ranked.join(names.withColumnRenamed("code", "country"), "country", "left")
            .select("rank", F.col("country").alias("country_code"),
                    F.col("name").alias("country_name"), "arrivals"))


def top_countries(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` residence countries with the most admissions, ties to the lower code."""
    return top_countries_of(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)), n=n)


def top_ports_per_country_of(facts: DataFrame, k: int = 3) -> DataFrame:
    """For each residence country, its ``k`` busiest ports, ties to the lower port code.

    The ranking runs on (country, port) totals, so a window partition holds a
    country's ports, never its raw rows.
    """
    totals = (facts.where(F.col("country").isNotNull() & F.col("port").isNotNull())
              .groupBy("country", "port").agg(F.sum("count").cast("bigint").alias("arrivals")))
    w = Window.partitionBy("country").orderBy(F.desc("arrivals"), F.asc("port"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("country", "rank", "port", "arrivals"))


def top_ports_per_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each residence country, its ``k`` busiest ports, ties to the lower port code."""
    return top_ports_per_country_of(fact(spark, data_dir), k=k)


def with_state_fallback(fact_rows: DataFrame, lists: CodeLists) -> DataFrame:
    """Add ``state_code``: the address when it is a listed code exactly, else 99."""
    listed = lists.of(codelists.STATE_FIELD).select(F.col("code").alias("address"),
                                                   F.lit(True).alias("_listed"))
    return (fact_rows.join(listed, "address", "left")
            .withColumn("state_code", F.when(F.col("_listed"), F.col("address")).otherwise(F.lit(OTHER_STATE)))
            .drop("_listed"))


def state_fallback_of(facts: DataFrame, lists: CodeLists) -> DataFrame:
    """Each fact row's address with its listed state code, or 99."""
    rows = facts.select("admission_number", "address")
    return with_state_fallback(rows, lists).select(
        "admission_number", "address", "state_code")


def state_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """State fallback."""
    return state_fallback_of(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))


def city_figures(demo: DataFrame) -> DataFrame:
    """One row per (city, state_code): its largest total population and foreign-born count.

    A city's figures repeat on each race row; taking the largest of the rows
    counts each city once even where repeated rows disagree.
    """
    return (demo.groupBy("city", "state_code")
            .agg(F.max("total_population").alias("total_population"),
                 F.max("foreign_born").alias("foreign_born")))


def arrivals_by_state_of(facts: DataFrame, lists: CodeLists, demo: DataFrame) -> DataFrame:
    """Admissions per state of address beside the population of its listed cities."""
    states = lists.of(codelists.STATE_FIELD).select(F.col("code").alias("state_code"),
                                                   F.col("name").alias("state_name"))
    per_state = (with_state_fallback(facts.select("address", "count"), lists)
                 .groupBy("state_code").agg(F.sum("count").cast("bigint").alias("arrivals")))
    cities = (city_figures(demo).groupBy("state_code")
              .agg(F.count(F.lit(1)).alias("cities"),
                   F.sum("total_population").cast("bigint").alias("city_population")))
    return (states.join(per_state, "state_code", "left").join(cities, "state_code", "left")
            .select("state_code", "state_name",
                    F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
                    F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
                    "city_population"))


def arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per state of address beside the population of its listed cities."""
    return arrivals_by_state_of(
        fact(spark, data_dir),
        CodeLists(pairs(spark, data_dir)),
        demographics(spark, data_dir))


def monthly_arrivals_trend_of(facts: DataFrame) -> DataFrame:
    """Admissions per month and visa with the change from the calendar month before.

    The fact is reduced once to (year, month, visa) totals; a window over each
    visa's months (a few dozen rows per visa) takes the previous row, which
    counts only when it is the calendar month just before.
    """
    monthly = (facts.groupBy("year", "month", "visa")
               .agg(F.sum("count").cast("bigint").alias("arrivals"))
               .withColumn("_idx", F.col("year") * 12 + F.col("month") - 1))
    w = Window.partitionBy("visa").orderBy("_idx")
    prev = F.when(F.lag("_idx").over(w) == F.col("_idx") - 1, F.lag("arrivals").over(w))
    with_prev = monthly.withColumn("previous_arrivals", prev)
    change = F.when(F.col("previous_arrivals").isNotNull(),
                    F.try_divide(100.0 * (F.col("arrivals") - F.col("previous_arrivals")), F.col("previous_arrivals")))
    return with_prev.select("year", "month", "visa", "arrivals", "previous_arrivals",
                            change.cast("double").alias("change_pct"))


def monthly_arrivals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per month and visa with the change from the calendar month before."""
    return monthly_arrivals_trend_of(fact(spark, data_dir))


def stay_length_by_visa_of(facts: DataFrame) -> DataFrame:
    """Length-of-stay figures per visa; negative stays are counted apart."""
    stays = (facts
             .where(F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull())
             .select("visa", F.date_diff(F.to_date("departure_date"), F.to_date("arrival_date")).alias("stay")))
    ok = F.col("stay") >= 0
    return stays.groupBy("visa").agg(
        F.count_if(ok).alias("stays"),
        F.avg(F.when(ok, F.col("stay"))).cast("double").alias("mean_days"),
        F.max(F.when(ok, F.col("stay"))).cast("int").alias("max_days"),
        F.count_if(~ok).alias("negative_stays"))


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-of-stay figures per visa; negative stays are counted apart."""
    return stay_length_by_visa_of(fact(spark, data_dir))


def overstay_candidates_of(facts: DataFrame, as_of: dt.date = dt.date(2017, 3, 1)) -> DataFrame:
    """Admissions that stayed, or are still present, past their admitted-until date."""
    as_of_col = F.lit(as_of)
    dep_day = F.to_date("departure_date")
    rows = facts.where(
        F.col("date_allowed_to").isNotNull() & (F.col("date_allowed_to") < as_of_col)
        & (F.col("departure_date").isNull() | (dep_day > F.col("date_allowed_to"))))
    end = F.coalesce(dep_day, as_of_col)
    return rows.select("admission_number", "date_allowed_to", "departure_date",
                       F.date_diff(end, F.col("date_allowed_to")).cast("int").alias("days_over"))


def overstay_candidates(spark: SparkSession, data_dir: str,
                        as_of: dt.date = dt.date(2017, 3, 1)) -> DataFrame:
    """Admissions that stayed, or are still present, past their admitted-until date."""
    return overstay_candidates_of(fact(spark, data_dir), as_of=as_of)


def star_join_of(facts: DataFrame, lists: CodeLists) -> DataFrame:
    """Each fact row with its country, mode, visa and port names; unmatched codes keep the row."""
    countries = lists.of(codelists.COUNTRY_FIELD)
    modes = lists.of(codelists.MODE_FIELD)
    visas = lists.of(codelists.VISA_FIELD)
    ports = lists.of(codelists.PORT_FIELD)
    out = facts.select("admission_number", "citizenship", "country", "mode", "visa", "port")
    out = out.join(countries.select(F.col("code").alias("citizenship"), F.col("name").alias("citizenship_name")),
                   "citizenship", "left")
    out = out.join(countries.select(F.col("code").alias("country"), F.col("name").alias("residence_name")),
                   "country", "left")
    out = out.join(modes.select(F.col("code").alias("mode"), F.col("name").alias("mode_name")), "mode", "left")
    out = out.join(visas.select(F.col("code").alias("visa"), F.col("name").alias("visa_name")), "visa", "left")
    out = out.join(ports.select(F.col("code").alias("port"), F.col("name").alias("port_name")), "port", "left")
    return out.select("admission_number", "citizenship_name", "residence_name", "mode_name",
                      "visa_name", "port_name")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival with its country, mode, visa and port names."""
    return star_join_of(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))


# Coded fact columns and the lookup each is checked against.
CODED_COLUMNS = (
    ("citizenship", "countries", codelists.COUNTRY_FIELD),
    ("country", "countries", codelists.COUNTRY_FIELD),
    ("port", "ports", codelists.PORT_FIELD),
    ("address", "states", codelists.STATE_FIELD),
    ("mode", "modes", codelists.MODE_FIELD),
    ("visa", "visas", codelists.VISA_FIELD),
)


def code_coverage_report_of(facts: DataFrame, lists: CodeLists) -> DataFrame:
    """Per coded fact column: null rows, rows with codes the lookup lacks, and those codes.

    One pass over the fact counts the rows of each combination of codes. Only
    these counts are unpivoted into (column, code) pairs, summed per code and
    joined with the code lists on (field, code).
    """
    combinations = (facts.groupBy(*[column for column, _, _ in CODED_COLUMNS])
                    .agg(F.count(F.lit(1)).alias("_rows")))
    unpivot = F.explode(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(field).alias("field"),
                 F.col(column).cast("string").alias("code"))
        for column, _, field in CODED_COLUMNS])).alias("c")
    totals = (combinations.select("_rows", unpivot).select("_rows", "c.*")
              .groupBy("column_name", "field", "code").agg(F.sum("_rows").alias("_rows")))
    listed = lists.listed_codes()
    matched = totals.join(listed, ["field", "code"], "left")
    unmatched = F.col("code").isNotNull() & F.col("_listed").isNull()
    per_column = matched.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("code").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("_rows"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count_if(unmatched).cast("bigint").alias("unmatched_codes"))
    names = facts.sparkSession.createDataFrame(
        [(column, lookup) for column, lookup, _ in CODED_COLUMNS], "column_name string, lookup string")
    return (F.broadcast(names).join(per_column, "column_name", "left")
            .select("column_name", "lookup",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("null_rows", "unmatched_rows", "unmatched_codes")]))


def code_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coded fact column: null rows, rows with codes the lookup lacks, and those codes."""
    return code_coverage_report_of(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))


def departure_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct records matched to a departure, per port and month."""
    from starload.plans.inputs import raw_arrivals
    records = (raw_arrivals(spark, data_dir)
               .select(F.col("cicid").try_cast("bigint").alias("cicid"), F.col("i94port").alias("port"),
                       F.col("i94mon").try_cast("int").alias("month"), "matflag")
               .distinct())
    return (records.groupBy("port", "month")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("matflag") == "M").alias("matched"))
            .withColumn("match_rate", (F.col("matched") / F.col("records")).cast("double")))


def fill_visa_category_of(facts: DataFrame) -> DataFrame:
    """Missing visa categories filled with the category their class of admission most often carries."""
    usual = (facts.where(F.col("visa").isNotNull() & F.col("visa_type").isNotNull())
             .groupBy("visa_type", "visa").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("visa_type")
             .agg(F.max_by("visa", F.struct(F.col("n"), -F.col("visa"))).alias("usual_visa")))
    missing = facts.where(F.col("visa").isNull()).select("admission_number", "visa_type")
    return (missing.join(usual, "visa_type", "left")
            .select("admission_number", "visa_type", F.col("usual_visa").cast("int").alias("visa")))


def fill_visa_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing visa categories filled with the category their class of admission most often carries."""
    return fill_visa_category_of(fact(spark, data_dir))


def arrivals_by_port_state_of(facts: DataFrame, lists: CodeLists) -> DataFrame:
    """Admissions per state of the port of entry, and how many of them give an
    address in that same state.

    The port's state is the state part of its listed label; ports without a
    listing or without a state part form the null group. ``same_state_share`` is
    ``same_state_arrivals / arrivals``.
    """
    ports = lists.of(codelists.PORT_FIELD).select(
        F.col("code").alias("port"),
        F.when(F.col("name").contains(","),
               F.btrim(F.upper(F.substring_index("name", ",", -1)), F.lit(" "))).alias("port_state"))
    rows = facts.select("port", "address", "count").join(ports, "port", "left")
    same = F.col("address").isNotNull() & (F.col("address") == F.col("port_state"))
    return (rows.groupBy("port_state")
            .agg(F.sum("count").cast("bigint").alias("arrivals"),
                 F.coalesce(F.sum(F.when(same, F.col("count"))), F.lit(0)).cast("bigint")
                 .alias("same_state_arrivals"))
            .withColumn("same_state_share", F.try_divide("same_state_arrivals", "arrivals").cast("double")))


def arrivals_by_port_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per state of the port of entry, and how many of them give an address there."""
    return arrivals_by_port_state_of(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))


def visa_type_mix_of(facts: DataFrame, lists: CodeLists) -> DataFrame:
    """For each nationality, admissions per class of admission and that class's
    share of the nationality's admissions.

    The fact is reduced once to (nationality, class) totals; each
    nationality's total is a window sum over those few rows.
    """
    labelled = with_nationality(facts.select("citizenship", "visa_type", "count"),
                                lists)
    by_type = (labelled.groupBy("nationality", "visa_type")
               .agg(F.sum("count").cast("bigint").alias("arrivals")))
    total = F.sum("arrivals").over(Window.partitionBy("nationality"))
    return by_type.select("nationality", "visa_type", "arrivals",
                          F.try_divide(F.col("arrivals"), total).cast("double").alias("share"))


def visa_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each nationality, admissions per class of admission and that class's share."""
    return visa_type_mix_of(fact(spark, data_dir), CodeLists(pairs(spark, data_dir)))


def overstay_rate_by_visa_type_of(facts: DataFrame, as_of: dt.date = dt.date(2017, 3, 1)) -> DataFrame:
    """Per class of admission: admissions whose admitted-until date passed before
    ``as_of``, how many of them overstayed (departed after that date, or have
    not departed), and the share. A null class forms its own group."""
    due = facts.where(F.col("date_allowed_to").isNotNull() & (F.col("date_allowed_to") < F.lit(as_of)))
    over = F.col("departure_date").isNull() | (F.to_date("departure_date") > F.col("date_allowed_to"))
    return (due.groupBy("visa_type")
            .agg(F.count(F.lit(1)).alias("due"), F.count_if(over).alias("overstayed"))
            .withColumn("overstay_share", (F.col("overstayed") / F.col("due")).cast("double")))


def overstay_rate_by_visa_type(spark: SparkSession, data_dir: str,
                               as_of: dt.date = dt.date(2017, 3, 1)) -> DataFrame:
    """Share of admissions per class of admission that stayed past their admitted-until date."""
    return overstay_rate_by_visa_type_of(fact(spark, data_dir), as_of=as_of)
