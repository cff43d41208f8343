"""Session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "starload", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with adaptive execution on.

    On a cluster, leave ``master`` unset and let ``spark-submit`` decide; set
    ``spark.sql.shuffle.partitions`` high there (about input bytes / 256 MB)
    and adaptive execution merges the partitions that turn out small.
    Streaming state lives in RocksDB, off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.sql.files.maxPartitionBytes", "256m")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming progress there, and
    ``DataFrame.checkpoint`` uses it. When the setting is missing, a folder is
    made only for a local session; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            folder = tempfile.mkdtemp(prefix="starload-")
        sc.setCheckpointDir(folder)
    return folder or sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "starload", name, uuid.uuid4().hex)


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` in a folder of one Parquet file per table."""
    return os.path.join(data_dir, f"{name}.parquet")


_stored_here: dict[str, str] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the step at hand.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    _stored_here[os.path.basename(path)] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned in this process, when nothing reads it any more."""
    for folder in {os.path.basename(os.path.dirname(f)) for f in table.inputFiles()}:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_stored_here.pop(folder))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
