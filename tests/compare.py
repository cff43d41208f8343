"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

INPUTS = ("arrivals_raw", "city_demographics", "airport_list", "label_texts")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in duck(data_dir).sql(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; unexpected {list(extra.items())[:5]}")
