"""The streaming jobs run to completion over the raw records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.session import run_dir, table_path
from starload.streaming.port_day import run_port_day_counts
from starload.streaming.upsert import run_upsert


def _source(data_dir: str) -> str:
    # A pattern, so that the file source lists the table's file itself; it fits that name only.
    return table_path(data_dir, "arrivals_raw").removesuffix("t") + "[t]"


def stream_arrivals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table kept by the upsert stream after all raw records are processed."""
    return run_upsert(spark, _source(data_dir), run_dir(spark, "stream_upsert"))


def stream_arrivals_by_port_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per port and arrival day, as the streaming count leaves them."""
    return run_port_day_counts(spark, _source(data_dir), run_dir(spark, "stream_port_day"))
