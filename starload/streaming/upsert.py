"""Keep the arrivals fact current from a stream of raw record files.

Each micro-batch is filtered by the stay-date rule, typed as fact rows and
merged into the fact table with ``KeyedTable.merge`` (smallest record id per
admission number). The merge is idempotent and order-independent, so a batch
replayed after a restart from the checkpoint changes nothing, and the final
table equals the batch fact load whatever the batch sizes or file order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starload import schemas
from starload.operators.merge import KeyedTable
from starload.operators.transforms import filter_length, to_fact


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw record files under ``path`` (a folder or glob) as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.RAW_ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_upsert(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the upsert stream; progress is saved under ``checkpoint`` and each
    batch's inserted and replaced counts under ``merge_log`` beside the table."""
    table = KeyedTable(spark, table_path, schemas.IMMIGRATIONS)
    rows = to_fact(filter_length(raw_stream(spark, source, max_files_per_trigger), "dtaddto", 8))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        result = table.merge(batch)
        # One folder per batch id, replaced on a replay, so the log never double counts.
        (spark.createDataFrame([(batch_id, result.inserted, result.replaced)],
                               "batch_id bigint, inserted bigint, replaced bigint")
         .coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(os.path.dirname(table_path.rstrip("/")), "merge_log", f"batch_id={batch_id}")))

    writer = rows.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_upsert(spark: SparkSession, source: str, root: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available under ``source`` and return the fact table."""
    table_path = os.path.join(root, "immigrations")
    query = start_upsert(spark, source, table_path, os.path.join(root, "_checkpoint"),
                         available_now=True, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return KeyedTable(spark, table_path, schemas.IMMIGRATIONS).read()
