"""Keyed merge of fact rows into a Parquet table: keep the smallest record id
per admission number.

The table is stored in folders by ``bucket``. A key's bucket is set when the key
is first stored (by default, the month of its arrival date) and never changes
afterwards, so a key lives in exactly one folder. A merge

1. keeps the first incoming row per key,
2. cuts a narrow index of the table (key, order column and bucket only) to the
   incoming keys, which are broadcast when they are few,
3. keeps just the rows that insert a new key or replace a stored row with a
   smaller record id,
4. writes the buckets those rows fall into to a new version folder, and
5. publishes the version: a small list of the current folder of each bucket is
   written under a temporary name and renamed.

Readers follow the newest list. A merge that stops before the rename leaves the
table as it was, and repeating it then gives the full result; nothing that a list
names is ever changed. Folders that no list needs any more stay until the owner of
the storage removes them. One merge may run at a time.

A table can keep ``Totals``: sums of a column by group, such as a dashboard's
counts. A merge updates them from the rows it inserts and replaces, without
reading the rest of the table, and publishes them in the same list as the rows,
so that a reader never finds the two out of step.

Daily arrivals fall into a few recent months, so a daily merge rewrites a few
buckets instead of the whole history. Keeping the smallest record id is
commutative and idempotent: merges may arrive in any order, and repeating
one changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.blocks import repartition_sorted
from starload.operators.transforms import keep_first_of_wide_rows
from starload.session import stored
from starload.sources.versions import VersionLists

BUCKET = "bucket"


def arrival_month() -> Column:
    """Default bucket: the arrival month as ``yyyy-MM``, ``none`` without an arrival date."""
    return F.coalesce(F.date_format("arrival_date", "yyyy-MM"), F.lit("none"))


@dataclass(frozen=True)
class MergeResult:
    """Keys inserted and stored rows replaced by one merge."""
    inserted: int
    replaced: int


@dataclass(frozen=True)
class Totals:
    """Sums of ``measure`` by ``groups`` that a table keeps current; null is a group of its own.

    Each group also counts its table rows, so that one without rows can be dropped.
    """
    name: str
    groups: tuple[str, ...]
    measure: str

    def of(self, rows: DataFrame, sign: int = 1) -> DataFrame:
        """The groups of ``rows`` with ``total`` and ``n_rows``, negative for rows that leave the table."""
        return rows.groupBy(*self.groups).agg((F.sum(self.measure) * sign).cast("bigint").alias("total"),
                                              (F.count(F.lit(1)) * sign).alias("n_rows"))

    def add(self, parts: DataFrame) -> DataFrame:
        """Totals of the same groups added up, without groups that have no row left."""
        return (parts.groupBy(*self.groups).agg(F.sum("total").alias("total"), F.sum("n_rows").alias("n_rows"))
                .where("n_rows > 0"))


class KeyedTable:
    """A Parquet table of rows unique on ``key``, stored in stable buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 key: str = "admission_number", order: str = "cicid",
                 bucket_of: Callable[[], Column] = arrival_month, totals: Sequence[Totals] = ()):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.order = order
        self.bucket_of = bucket_of
        self.totals = {t.name: t for t in totals}
        self.lists = VersionLists(spark, os.path.join(path, "_versions"))

    def _newest(self) -> tuple[int, dict[str, str], dict[str, str]]:
        """Number and content of the newest list: the version folders of buckets and of totals."""
        number, content = self.lists.newest()
        return number, content.get("buckets", {}), content.get("totals", {})

    def _stored(self, folders: dict[str, str]) -> DataFrame:
        """The rows of the given buckets with their bucket."""
        schema = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.StringType())])
        if not folders:
            # The filter tells Spark that nothing will come, so joins with it move no rows.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        paths = [os.path.join(self.path, version, f"{BUCKET}={bucket}") for bucket, version in folders.items()]
        return (self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
                .select(*schema.fieldNames()))

    def read(self) -> DataFrame:
        """The table's rows without the bucket column; a table without merges is empty."""
        return self._stored(self._newest()[1]).select(*self.schema.fieldNames())

    def read_totals(self, name: str) -> DataFrame:
        """The groups of totals ``name`` with ``total`` and ``n_rows``, as of the newest merge."""
        _, folders, totals = self._newest()
        return self._stored_totals(self.totals[name], folders, totals)

    def _stored_totals(self, kept: Totals, folders: dict[str, str], totals: dict[str, str]) -> DataFrame:
        if kept.name not in totals:  # kept from now on: add up what the table holds
            return kept.of(self._stored(folders))
        fields = [self.schema[c] for c in kept.groups]
        schema = T.StructType([*fields, T.StructField("total", T.LongType()), T.StructField("n_rows", T.LongType())])
        return self.spark.read.schema(schema).parquet(os.path.join(self.path, totals[kept.name]))

    def merge(self, rows: DataFrame) -> MergeResult:
        """Merge ``rows`` (table columns) and return how many keys were inserted
        and how many stored rows were replaced by a smaller record id."""
        number, folders, totals = self._newest()
        first = keep_first_of_wide_rows(rows.select(*self.schema.fieldNames()), self.key, [F.col(self.order).asc()])
        if folders:
            first = stored(first, "merge_rows")
        looked_up = self.look_up(first, self._stored(folders))
        if folders:  # a first merge has nothing to look up, and goes without copies of its rows
            looked_up = stored(looked_up, "merge_lookup")
        inserted = F.col("_old_bucket").isNull()
        replaced = F.col(self.order) < F.col("_old")
        # One small aggregate gives both the counts and the buckets to rewrite.
        per_bucket = (looked_up.where(inserted | replaced).groupBy(BUCKET)
                      .agg(F.count_if(inserted).alias("inserted"), F.count_if(replaced).alias("replaced"))
                      .collect())
        if per_bucket:
            changes = looked_up.where(inserted | replaced)
            touched = {r[BUCKET]: folders[r[BUCKET]] for r in per_bucket if r[BUCKET] in folders}
            before, new = self._stored(touched), changes.select(F.col(self.key).alias("_key"))
            kept = before.join(new, before[self.key].eqNullSafe(new["_key"]), "left_anti")
            version = f"version={uuid.uuid4().hex}"
            # Ranges of bucket and record id give each bucket few files and split a large one.
            (repartition_sorted(kept.unionByName(changes.drop("_old", "_old_bucket")), (BUCKET, self.order))
             .write.option("compression", "zstd").partitionBy(BUCKET).parquet(os.path.join(self.path, version)))
            left = before.join(changes.where("_old is not null").select(F.col(self.key).alias("_key")),
                               F.col(self.key) == F.col("_key"), "left_semi")
            updated = {}
            for kept_totals in self.totals.values():
                parts = (self._stored_totals(kept_totals, folders, totals)
                         .unionByName(kept_totals.of(changes)).unionByName(kept_totals.of(left, -1)))
                updated[kept_totals.name] = f"totals={kept_totals.name}-{uuid.uuid4().hex}"
                kept_totals.add(parts).write.parquet(os.path.join(self.path, updated[kept_totals.name]))
            self.lists.publish(number + 1, {"buckets": folders | {r[BUCKET]: version for r in per_bucket},
                                            "totals": totals | updated})
        return MergeResult(sum(r["inserted"] for r in per_bucket), sum(r["replaced"] for r in per_bucket))

    def look_up(self, first: DataFrame, before: DataFrame) -> DataFrame:
        """Incoming rows with the record id and bucket that their key has in the table."""
        index = before.select(F.col(self.key).alias("_key"), F.col(self.order).alias("_old"),
                              F.col(BUCKET).alias("_old_bucket"))
        keys = first.select(F.col(self.key).alias("_new_key"))
        known = index.join(keys, index["_key"].eqNullSafe(keys["_new_key"]), "left_semi")
        return (first.join(known, first[self.key].eqNullSafe(known["_key"]), "left").drop("_key")
                .withColumn(BUCKET, F.coalesce("_old_bucket", self.bucket_of())))
