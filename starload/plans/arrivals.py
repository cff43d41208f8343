"""Jobs on raw arrival records: decoding, the fact load and its audit."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.functions import columns as C
from starload.operators import quality, transforms
from starload.plans.inputs import fact, raw_arrivals
from starload.session import run_dir
from starload.sources.sinks import PathTables, conform, write_clustered

# Status of a raw record in the fact load.
IN_FACT = "fact"
BAD_STAY_DATE = "bad_stay_date"
DUPLICATE_ADMISSION = "duplicate_admission"


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten numeric raw fields as whole numbers, one row per raw row."""
    return transforms.cast_integers(raw_arrivals(spark, data_dir))


def epoch_days_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and departure day counts as timestamps."""
    return raw_arrivals(spark, data_dir).select(
        C.truncate_to("cicid", "bigint").alias("cicid"),
        C.days_since_1960("arrdate").alias("arrival_date"),
        C.days_since_1960("depdate").alias("departure_date"))


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admitted-until text parsed as month, day, year; unreadable values give null."""
    return raw_arrivals(spark, data_dir).select(
        C.truncate_to("cicid", "bigint").alias("cicid"), "dtaddto",
        C.parse_mmddyyyy("dtaddto").alias("allowed_to"))


def filter_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose admitted-until text has exactly eight characters."""
    return transforms.filter_length(raw_arrivals(spark, data_dir), "dtaddto", 8).select(
        C.truncate_to("cicid", "bigint").alias("cicid"),
        C.truncate_to("admnum", "bigint").alias("admnum"), "dtaddto")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per admission number with its smallest record id.

    A plain grouped minimum: map-side partial aggregation collapses repeats
    and hot keys before the shuffle.
    """
    typed = raw_arrivals(spark, data_dir).select(
        C.truncate_to("cicid", "bigint").alias("cicid"),
        C.truncate_to("admnum", "bigint").alias("admnum"))
    return typed.groupBy("admnum").agg(F.min("cicid").alias("cicid")).select("cicid", "admnum")


def decode_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record's travel mode with its label."""
    return raw_arrivals(spark, data_dir).select(
        C.truncate_to("cicid", "bigint").alias("cicid"), "i94mode",
        C.decode_mode("i94mode").alias("mode_text"))


def decode_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record's visa category with its label."""
    return raw_arrivals(spark, data_dir).select(
        C.truncate_to("cicid", "bigint").alias("cicid"), "i94visa",
        C.decode_visa("i94visa").alias("visa_text"))


def decoded_arrivals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records decoded into the 21-column view."""
    return transforms.decoded_view(raw_arrivals(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` fact rows with the smallest record ids, for a quick trial load."""
    return transforms.first_rows(fact(spark, data_dir), ["cicid"], n).select("cicid", "admission_number")


def sample_exact(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` fact rows drawn without replacement for ``seed``."""
    return transforms.sample_exact(fact(spark, data_dir), n, seed, "cicid").select("cicid", "admission_number")


def load_fact(spark: SparkSession, raw: DataFrame, tables: PathTables, check: bool = True) -> DataFrame:
    """Replace table ``immigrations`` with the fact, laid out by country and
    arrival date, check its keys (unless the caller does) and return it read back.

    Rerunning after a failed run rewrites the same table.
    """
    tables.overwrite("immigrations", transforms.build_fact(raw, whole_rows=True))
    written = tables.read("immigrations")
    if check:
        spec = schemas.spec("immigrations")
        report = quality.check_constraints(written, spec.name, spec.not_null, ("cicid",), (("admission_number",),))
        quality.raise_on_failure(report, "fact constraint")
    return written


def load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrivals fact table from raw records and return it as written."""
    tables = PathTables(spark, run_dir(spark, "load_arrivals"))
    return load_fact(spark, raw_arrivals(spark, data_dir), tables)


def sink_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact grouped by residence country and ordered by arrival date, read back."""
    path = os.path.join(run_dir(spark, "sink_clustered"), "immigrations")
    write_clustered(conform(fact(spark, data_dir, whole_rows=True), schemas.IMMIGRATIONS), path)
    return spark.read.schema(schemas.IMMIGRATIONS).parquet(path).select(*schemas.IMMIGRATIONS.fieldNames())


def classify_records(raw: DataFrame) -> DataFrame:
    """Each distinct raw record with its fate in the fact load.

    ``(cicid, admnum, dtaddto, copies, status)``, status being ``fact``,
    ``bad_stay_date`` or ``duplicate_admission``, and copies the number of raw
    rows of the record. Exact repeats are collapsed first by a grouped
    aggregate; the smallest passing record id per admission number comes from
    a grouped minimum joined back on the admission number.
    """
    records = (raw.select(C.truncate_to("cicid", "bigint").alias("cicid"),
                          C.truncate_to("admnum", "bigint").alias("admnum"), "dtaddto")
               .groupBy("cicid", "admnum", "dtaddto").agg(F.count(F.lit(1)).alias("copies")))
    passing = F.length("dtaddto") == 8
    winners = (records.where(passing).groupBy("admnum")
               .agg(F.min("cicid").alias("_first")))
    joined = records.join(winners, "admnum", "left")
    status = (F.when(~passing | F.col("dtaddto").isNull(), F.lit(BAD_STAY_DATE))
              .when(F.col("cicid") == F.col("_first"), F.lit(IN_FACT))
              .otherwise(F.lit(DUPLICATE_ADMISSION)))
    return joined.select("cicid", "admnum", "dtaddto", "copies", status.alias("status"))


def rejected_records(raw: DataFrame) -> DataFrame:
    """Distinct raw records left out of the fact, with the reason."""
    return (classify_records(raw).where(F.col("status") != IN_FACT)
            .select("cicid", "admnum", "dtaddto", F.col("status").alias("reason")))


def quarantine_rejected_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw record that the fact load leaves out, with the reason.

    The rows are written to a quarantine table beside the fact and returned
    read back.
    """
    path = os.path.join(run_dir(spark, "quarantine"), "immigrations_quarantine")
    rejected_records(raw_arrivals(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row audit of the fact load.

    distinct_records = bad_stay_date + duplicate_admission + fact_rows holds by
    construction, since every distinct record gets exactly one status.
    """
    status = classify_records(raw_arrivals(spark, data_dir))
    counts = status.agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("status") == BAD_STAY_DATE).alias("bad_stay_date"),
        F.count_if(F.col("status") == DUPLICATE_ADMISSION).alias("duplicate_admission"),
        F.count_if(F.col("status") == IN_FACT).alias("fact_rows"),
        F.count_if((F.col("status") == IN_FACT) & C.parse_mmddyyyy("dtaddto").isNull())
        .alias("unparsed_stay_dates"))
    return counts.select(
        "raw_rows", "distinct_records", (F.col("raw_rows") - F.col("distinct_records")).alias("repeated_rows"),
        "bad_stay_date", "duplicate_admission", "fact_rows", "unparsed_stay_dates")


def duplicate_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission numbers held by two or more distinct records, for review of re-issues."""
    records = raw_arrivals(spark, data_dir).select(
        C.truncate_to("cicid", "bigint").alias("cicid"),
        C.truncate_to("admnum", "bigint").alias("admission_number"),
        C.parse_yyyymmdd("dtadfile").alias("filed"))
    return (records.groupBy("admission_number")
            .agg(F.count_distinct("cicid").alias("records"),
                 F.min("cicid").alias("first_cicid"),
                 F.max("cicid").alias("last_cicid"),
                 F.max("filed").alias("last_filed"))
            .where(F.col("records") >= 2))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records folder read with its 28 declared columns."""
    return raw_arrivals(spark, data_dir)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records without the three columns the fact leaves out."""
    return transforms.drop_columns(raw_arrivals(spark, data_dir), list(schemas.RAW_DROPPED))


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 kept raw columns under the fact's names, by position, types unchanged."""
    kept = transforms.drop_columns(raw_arrivals(spark, data_dir), list(schemas.RAW_DROPPED))
    return transforms.rename_positional(kept, list(schemas.FACT_NAMES))
