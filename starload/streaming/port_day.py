"""Streaming count of distinct arrival records per port of entry and arrival day.

Each micro-batch stores its distinct (port, arrival day, record id) rows in a
folder of its own, and the counts are summed from all folders when they are read.
No record is ever too late, as nothing is closed or forgotten. A batch that is
replayed after a restart replaces its own folder and touches no other, so records
are neither lost nor counted twice, wherever the job was stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.functions import columns as C
from starload.schemas import struct_of
from starload.streaming.upsert import raw_stream

# Unix day number (days since 1970-01-01) of 1960-01-01, where day counts start.
EPOCH_UNIX_DAY = -3653

RECORDS = struct_of("port string, arrival_day date, cicid bigint")


def port_day_records(raw: DataFrame) -> DataFrame:
    """The distinct (port, arrival_day, cicid) rows of raw records that have an arrival day."""
    day = F.date_from_unix_date(F.floor("arrdate").cast("int") + F.lit(EPOCH_UNIX_DAY))
    return (raw.where(F.col("arrdate").isNotNull() & ~F.isnan("arrdate")
                      & (F.abs("arrdate") < C.MAX_ABS_DAYS))
            .select(F.col("i94port").alias("port"), day.alias("arrival_day"),
                    F.col("cicid").try_cast("bigint").alias("cicid"))
            .distinct())


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current counts: ``port, arrival_day, records``."""
    stored = spark.read.schema(RECORDS).option("recursiveFileLookup", True).parquet(table_path)
    return (stored.distinct().groupBy("port", "arrival_day")
            .agg(F.count(F.lit(1)).alias("records")))


def start_port_day_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the port/day count stream; progress is saved under ``checkpoint``."""
    spark.createDataFrame([], RECORDS).write.mode("overwrite").parquet(os.path.join(table_path, "none"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        port_day_records(batch).write.mode("overwrite").parquet(os.path.join(table_path, f"batch-{batch_id}"))

    writer = (raw_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_port_day_counts(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available under ``source`` and return the counts."""
    table_path = os.path.join(root, "port_day_records")
    query = start_port_day_counts(spark, source, table_path, os.path.join(root, "_checkpoint"),
                                  available_now=True, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_counts(spark, table_path)
