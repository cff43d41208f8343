"""Keyed transforms: the fact's dedup rule, sampling, top rows and dense ids."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from starload import schemas
from starload.operators import transforms as T


def _raw(spark, rows):
    """Raw records from partial dicts; unspecified fields are null."""
    names = schemas.RAW_ARRIVALS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_ARRIVALS)


def _rec(cicid, admnum, dtaddto="10292016", **more):
    return dict(cicid=float(cicid), admnum=float(admnum), dtaddto=dtaddto, i94yr=2016.0, i94mon=1.0,
                count=1.0, **more)


def test_fact_keeps_smallest_passing_record(spark):
    raw = _raw(spark, [
        _rec(5, 55_000_000_001), _rec(3, 55_000_000_001),          # both pass: 3 stays
        _rec(1, 55_000_000_002, "OPEN"), _rec(9, 55_000_000_002),  # 1 fails the length rule: 9 stays
        _rec(7, 55_000_000_003, "02302016"), _rec(7, 55_000_000_003, "02302016"),  # exact repeats
        _rec(8, 55_000_000_004, None),
    ])
    fact = T.build_fact(raw)
    got = sorted((r.admission_number, r.cicid, r.date_allowed_to) for r in fact.collect())
    assert got == [(55_000_000_001, 3, dt.date(2016, 10, 29)),
                   (55_000_000_002, 9, dt.date(2016, 10, 29)),
                   (55_000_000_003, 7, None)]
    assert fact.columns == schemas.IMMIGRATIONS.fieldNames()
    assert [f.dataType for f in fact.schema.fields] == [f.dataType for f in schemas.IMMIGRATIONS.fields]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 8)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_keep_first_is_idempotent_and_partition_free(spark, pairs, parts):
    df = spark.createDataFrame([(c, k, f"v{c}") for c, k in pairs], "cicid long, k long, v string")
    once = T.keep_first_per_key(df.repartition(parts), "k", ["cicid"])
    twice = T.keep_first_per_key(once.repartition(3), "k", ["cicid"])
    expected = {}
    for c, k in pairs:
        expected[k] = min(expected.get(k, c), c)
    assert sorted((r.k, r.cicid) for r in once.collect()) == sorted(expected.items())
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_sample_exact(spark):
    df = spark.range(10).withColumnRenamed("id", "cicid")
    assert T.sample_exact(df, 3, 1, "cicid").count() == 3
    assert T.sample_exact(df, 20, 1, "cicid").count() == 10
    assert T.sample_exact(df, 0, 1, "cicid").count() == 10
    with pytest.raises(TypeError):
        T.sample_exact(df, True, 1, "cicid")
    with pytest.raises(ValueError):
        T.sample_exact(df, -1, 1, "cicid")


def test_sample_exact_repeatable_across_partitionings(spark):
    df = spark.range(500).withColumnRenamed("id", "cicid")
    a = {r.cicid for r in T.sample_exact(df.repartition(7), 50, 42, "cicid").collect()}
    b = {r.cicid for r in T.sample_exact(df.repartition(2), 50, 42, "cicid").collect()}
    c = {r.cicid for r in T.sample_exact(df, 50, 43, "cicid").collect()}
    assert a == b and len(a) == 50 and a != c


def test_first_rows(spark):
    df = spark.createDataFrame([(i,) for i in (5, 3, 9, 1)], "cicid long")
    assert [r.cicid for r in T.first_rows(df, ["cicid"], 2).collect()] == [1, 3]
    assert T.first_rows(df, ["cicid"], 10).count() == 4


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abcAB é", max_size=3)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_surrogate_key_is_rank_from_zero(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = sorted(((r.k is not None, r.k or ""), r.id) for r in T.surrogate_key(df, ["k"], "id").collect())
    ordered = sorted(keys, key=lambda k: (k is not None, (k or "").encode("utf-8")))
    expected = sorted(((k is not None, k or ""), ordered.index(k)) for k in keys)
    assert got == expected


def test_drop_and_rename_check_names(spark):
    df = spark.createDataFrame([Row(a=1, b=2)])
    with pytest.raises(ValueError):
        T.drop_columns(df, ["c"])
    with pytest.raises(ValueError):
        T.rename_positional(df, ["x"])
    assert T.rename_positional(df, ["x", "y"]).columns == ["x", "y"]


def test_fact_plan_limits_groups_before_the_shuffle(spark):
    raw = _raw(spark, [_rec(1, 55_000_000_001)])
    plan = T.build_fact(raw)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_first_of_wide_rows_moves_only_rows_with_shared_keys(spark):
    rows = [(k, i, f"text {i}") for i, k in enumerate([None, None, *range(2000), 5, 5, 1999])]
    df = spark.createDataFrame(rows + rows[:10], "key bigint, n int, text string").repartition(4)
    got = T.keep_first_of_wide_rows(df, "key", ["n"])
    want = T.keep_first_per_key(df, "key", ["n"])
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert got.count() == 2001
    shared = T.may_be_among(spark.createDataFrame([(5,), (None,)], "key bigint"), "key")
    assert {5, None} <= {r.key for r in df.where(shared).collect()}
    assert df.where(shared).count() < 100
