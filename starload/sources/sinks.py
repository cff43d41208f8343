"""Writers: lookup CSV files, path tables matched by name, clustered fact files,
partitioned Parquet conversion and JDBC export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas
from starload.operators.blocks import repartition_sorted

CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Replace ``path`` with ``df`` as delimited text with a header.

    Leading and trailing spaces are kept, nulls are empty fields and quotes
    inside values are doubled. ``single_file`` is for small, bounded tables
    such as code lists. Other files hold at most ``CSV_FILE_ROWS`` rows, since one
    task must read a whole file when its values hold line breaks.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", True)
     .option("maxRecordsPerFile", 0 if single_file else CSV_FILE_ROWS)
     .option("sep", sep)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types.

    A missing column fails here rather than shifting values into the wrong
    column, as a positional insert would.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the target table: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class PathTables:
    """Star tables stored as Parquet folders under one root, one folder per table.

    Tables are looked up in the registry before anything is touched, so an
    unknown name fails without dropping data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        """Folder of table ``name``; unknown names fail."""
        schemas.spec(name)
        return os.path.join(self.root, name)

    def reset(self, name: str) -> None:
        """Drop the table's rows and leave it empty with its registered schema."""
        spec = schemas.spec(name)
        (self.spark.createDataFrame([], spec.schema)
         .write.mode("overwrite").parquet(self.path(name)))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name and casting to the table's types."""
        self._write(name, df, "append")

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the table's rows, matching columns by name."""
        self._write(name, df, "overwrite")

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        spec = schemas.spec(name)
        rows = conform(df, spec.schema)
        if spec.cluster_by:
            write_clustered(rows, self.path(name), spec.cluster_by[0], spec.cluster_by[1:], mode)
        else:
            rows.write.mode(mode).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """The table with its registered schema."""
        spec = schemas.spec(name)
        return self.spark.read.schema(spec.schema).parquet(self.path(name)).select(*spec.columns)


def write_clustered(df: DataFrame, path: str, group_by: str = "country",
                    order_by: tuple[str, ...] = ("arrival_date", "cicid"), mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` laid out for skipping.

    Each group has files of its own, in a folder named by a copy of its value
    (``<group_by>_folder``), which readers leave out. Rows are range-partitioned
    on the group and the order columns first, so a group has few files and a very
    large one is split, even within one date. Within each file rows ascend by the
    order columns (nulls first), so Parquet statistics let date filters skip data.
    """
    folder = f"{group_by}_folder"
    (repartition_sorted(df, (group_by, *order_by))
     .withColumn(folder, F.col(group_by))
     .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in (folder, *order_by)])
     .write.mode(mode).option("partitionOverwriteMode", "static").option("compression", "zstd")
     .partitionBy(folder).parquet(path))


def convert_csv_to_parquet(spark: SparkSession, csv_path: str, out_path: str,
                           schema: T.StructType = schemas.RAW_ARRIVALS,
                           year_col: str = "i94yr", month_col: str = "i94mon", id_col: str = "cicid") -> DataFrame:
    """Read delimited raw records with a declared schema and write them as Parquet
    partitioned by whole-number year and month; returns the written data read back.

    The partition folders are ``year=YYYY/month=M`` so readers filtering on a
    month prune every other folder. Ranges of month and record id give each folder
    few files and split a large month. A large file is read by many tasks, unless
    quoted values hold line breaks; then each file is read by one task.
    """
    from starload.sources.readers import has_quoted_line_breaks, read_delimited

    raw = read_delimited(spark, csv_path, schema, multi_line=has_quoted_line_breaks(spark, csv_path))
    (raw.withColumn("year", F.col(year_col).try_cast("int"))
     .withColumn("month", F.col(month_col).try_cast("int"))
     .repartitionByRange("year", "month", id_col)
     .write.mode("overwrite").partitionBy("year", "month").parquet(out_path))
    return spark.read.parquet(out_path).select(*schema.fieldNames())


def export_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                num_partitions: int | None = None, batch_size: int = 10000) -> None:
    """Replace the rows of ``table`` in an outside database with ``df``.

    The target table is truncated, not dropped, so its definition and grants
    stay. Connection options are passed straight to the writer and never logged.
    """
    out = df if num_partitions is None else df.repartition(num_partitions)
    writer = (out.write.format("jdbc").mode("overwrite")
              .option("url", url).option("dbtable", table)
              .option("truncate", "true").option("batchsize", str(batch_size)))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc_count(spark: SparkSession, url: str, table: str,
                    options: dict[str, str] | None = None) -> int:
    """Row count of an outside table, computed by the database."""
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT COUNT(*) AS n FROM {table}")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return int(reader.load().first()[0])
