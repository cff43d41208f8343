"""Row-level and keyed transforms of arrival records and dimensions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import schemas
from starload.functions import columns as C
from starload.session import shared_dir, stored

# Raw numeric columns that become whole numbers, with their target types.
INTEGER_COLUMNS = {
    "cicid": "bigint", "i94yr": "int", "i94mon": "int", "i94cit": "int", "i94res": "int",
    "i94mode": "int", "i94bir": "int", "i94visa": "int", "biryear": "int", "admnum": "bigint",
}


def cast_integers(raw: DataFrame) -> DataFrame:
    """The ten numeric raw fields as whole numbers, truncated toward zero."""
    return raw.select(*[C.truncate_to(name, t).alias(name) for name, t in INTEGER_COLUMNS.items()])


def filter_length(df: DataFrame, column: str = "dtaddto", length: int = 8) -> DataFrame:
    """Rows whose ``column`` has exactly ``length`` characters; null fails, nothing is trimmed."""
    return df.where(F.length(column) == length)


def keep_first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the first by ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a group limit on
    both sides of the shuffle: each map task keeps one row per key before
    sending, so a key holding a large share of rows costs no more to move than
    any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


# Bits of one stored piece of a key filter, bits per key, and the most bits of a filter (64 MB).
FILTER_PIECE = 32768
FILTER_BITS_PER_KEY = 16
MAX_FILTER_BITS = 1 << 29


def may_be_among(keys: DataFrame, column: str) -> Column:
    """Whether ``column`` may hold a value of the one-column table ``keys``.

    True for each of its values and, by chance, for a few others. The answer comes from a
    filter of bounded size, so ``keys`` may be long.
    """
    spark = keys.sparkSession
    wanted = max(FILTER_PIECE, keys.count() * FILTER_BITS_PER_KEY)
    size = min(MAX_FILTER_BITS, 1 << (wanted - 1).bit_length())
    slot = F.pmod(F.xxhash64(keys.columns[0]), F.lit(size))
    pieces = (keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("piece"))
              .agg(F.bitmap_construct_agg(F.col("slot") % FILTER_PIECE).alias("bits")))
    bits = np.zeros((size // FILTER_PIECE, FILTER_PIECE // 8), np.uint8)
    for row in pieces.toLocalIterator():
        bits[row.piece] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(bits.reshape(-1))

    @F.pandas_udf("boolean")
    def is_set(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return is_set(F.pmod(F.xxhash64(column), F.lit(size)))


def keep_first_of_wide_rows(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """The rows of ``keep_first_per_key``, for wide rows that mostly have a key of their own.

    The keys are counted first, alone. Only rows whose key may be held more than once are
    then moved and sorted, and those kept are stored, so that the result can be read again
    cheaply and with the same rows. All others stay where they are. ``df`` is read several times.
    """
    repeated = stored(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key), "repeated_keys")
    shared = may_be_among(repeated, key)
    marked = df.withColumn("_shared", shared)
    firsts = stored(keep_first_per_key(marked.where("_shared").drop("_shared"), key, order), "first_rows")
    return marked.where(~F.col("_shared")).drop("_shared").unionByName(firsts)


def to_fact(raw: DataFrame) -> DataFrame:
    """Raw records renamed and typed as the 25 fact columns."""
    kept = [f.name for f in schemas.RAW_ARRIVALS.fields if f.name not in schemas.RAW_DROPPED]
    exprs = {
        "cicid": C.truncate_to("cicid", "bigint"),
        "year": C.truncate_to("i94yr"),
        "month": C.truncate_to("i94mon"),
        "citizenship": C.truncate_to("i94cit"),
        "country": C.truncate_to("i94res"),
        "arrival_date": C.days_since_1960("arrdate"),
        "mode": C.truncate_to("i94mode"),
        "departure_date": C.days_since_1960("depdate"),
        "age": C.truncate_to("i94bir"),
        "visa": C.truncate_to("i94visa"),
        "count": C.truncate_to("count"),
        "birth_year": C.truncate_to("biryear"),
        "date_allowed_to": C.parse_mmddyyyy("dtaddto"),
        "admission_number": C.truncate_to("admnum", "bigint"),
    }
    out = []
    for raw_name, fact_name in zip(kept, schemas.FACT_NAMES):
        expr = exprs.get(fact_name, F.col(raw_name))
        out.append(expr.alias(fact_name))
    return raw.select(*out)


def admitted_records(raw: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The raw records that the fact is made of: eight-character stay dates only, then the
    smallest record id per admission number.

    The length rule runs first, so a record that fails it never displaces another.
    ``whole_rows`` is for callers that need most columns; see ``keep_first_of_wide_rows``.
    """
    keyed = (filter_length(raw, "dtaddto", 8).withColumn("_key", C.truncate_to("admnum", "bigint"))
             .withColumn("_order", C.truncate_to("cicid", "bigint")))
    keep_first = keep_first_of_wide_rows if whole_rows else keep_first_per_key
    return keep_first(keyed, "_key", [F.col("_order").asc()]).drop("_key", "_order")


def build_fact(raw: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The arrivals fact: ``admitted_records`` with decoded types and names.

    A record whose stay date is missing or oddly written is dropped
    entirely, which lowers every count built on the fact. Dates and other
    decoded columns are computed after the dedup, on the surviving rows and
    spread over the shuffle's reduce tasks.
    """
    return to_fact(admitted_records(raw, whole_rows))


def decoded_view(raw: DataFrame) -> DataFrame:
    """The 21-column decoded view of raw records: integer codes, timestamps, mode and visa texts."""
    return raw.select(
        C.truncate_to("cicid", "bigint").alias("cicid"),
        C.truncate_to("i94yr").alias("i94yr"),
        C.truncate_to("i94mon").alias("i94mon"),
        C.truncate_to("i94cit").alias("i94cit"),
        C.truncate_to("i94res").alias("i94res"),
        "i94port",
        C.days_since_1960("arrdate").alias("arrival_date"),
        C.truncate_to("i94mode").alias("mode"),
        C.decode_mode("i94mode").alias("mode_text"),
        "i94addr",
        C.days_since_1960("depdate").alias("departure_date"),
        C.truncate_to("i94bir").alias("i94bir"),
        C.truncate_to("i94visa").alias("visa"),
        C.decode_visa("i94visa").alias("visa_text"),
        "matflag",
        C.truncate_to("biryear").alias("biryear"),
        "gender", "airline",
        C.truncate_to("admnum", "bigint").alias("admnum"),
        "fltno", "visatype")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name that is not there (Spark would ignore it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}")
    return df.drop(*names)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position; the count must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def first_rows(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` first rows by ``order`` (a top-k, so no full sort is needed)."""
    return df.orderBy(*order).limit(n)


def sample_exact(df: DataFrame, n: int, seed: int, key: str | Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, without replacement, repeatable for ``seed``.

    Each row gets a hash of the seed and its key; the ``n`` smallest hashes win.
    The choice depends only on the rows and the seed, never on partitioning,
    and each row is equally likely. ``n = 0`` turns sampling off.
    """
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"sample size must be a whole number, got {n!r}")
    if n < 0:
        raise ValueError(f"sample size must not be negative, got {n}")
    if n == 0:
        return df
    keys = [key] if isinstance(key, str) else list(key)
    draw = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])
    return df.orderBy(draw, *keys).limit(n)


def surrogate_key(df: DataFrame, order: Sequence[str], id_col: str) -> DataFrame:
    """Add ``id_col``: the number of rows whose ``order`` key sorts before this row's.

    Strings compare by code point and nulls sort first, so ids run 0, 1, 2, ...
    without gaps when keys are distinct, and equal keys share an id.

    The rows are first reduced to one count per distinct key (a grouped count,
    combined in each task before the shuffle, so a key repeated on a large share
    of the rows costs no more than any other). The distinct keys are then
    range-partitioned and pinned with a checkpoint; each partition's running
    count plus the rows of the partitions before it gives each key's id, and
    only one total per partition is broadcast. The ids join back to the rows on
    the key, null-safely.
    """
    shared_dir(df.sparkSession)
    keys = list(order)
    sort = [F.col(k).asc_nulls_first() for k in keys]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    parted = (counts.repartitionByRange(*sort)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = parted.groupBy("_part").agg(F.sum("_n").alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    before = F.sum("_n").over(Window.partitionBy("_part").orderBy(*sort)
                              .rowsBetween(Window.unboundedPreceding, -1))
    ids = (parted.join(F.broadcast(offsets), "_part")
           .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                   (F.col("_offset") + F.coalesce(before, F.lit(0))).cast("bigint").alias(id_col)))
    match = None
    for i, k in enumerate(keys):
        cond = F.col(k).eqNullSafe(F.col(f"_key{i}"))
        match = cond if match is None else match & cond
    return df.join(ids, match, "inner").drop(*[f"_key{i}" for i in range(len(keys))])
