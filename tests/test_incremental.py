"""The keyed merge behind the daily load and the upsert stream."""

from __future__ import annotations

import os
import random

import pytest

from starload import schemas
from starload.operators.merge import KeyedTable
from starload.operators.transforms import build_fact
from starload.plans import incremental
from starload.session import stored
from starload.sources.versions import VersionLists
from tests.compare import rows_of_spark
from tests.test_transforms import _raw, _rec


def _rows(spark):
    rng = random.Random(3)
    recs = []
    for i in range(1, 120):
        day = f"201601{1 + i % 9:02d}"
        stay = rng.choice(["10292016", "10292016", "OPEN", None, "02302016"])
        recs.append(_rec(i, 55_000_000_000 + rng.randint(1, 60), stay, dtadfile=day if i % 13 else None))
    recs += recs[:5]
    return recs


def test_daily_runs_in_any_order_equal_the_fact_load(spark, scratch):
    raw = _raw(spark, _rows(spark))
    expected = sorted(rows_of_spark(build_fact(raw)))
    days = incremental.filing_days(raw)
    table = KeyedTable(spark, os.path.join(scratch, "a"), schemas.IMMIGRATIONS)
    results = [incremental.run_daily(table, raw, d, first_day=(i == 0)) for i, d in enumerate(days)]
    assert sorted(rows_of_spark(table.read())) == expected
    assert sum(r.inserted for r in results) == len(expected)
    again = incremental.run_daily(table, raw, days[3])
    assert (again.inserted, again.replaced) == (0, 0)
    assert sorted(rows_of_spark(table.read())) == expected

    shuffled = days[:]
    random.Random(1).shuffle(shuffled)
    other = KeyedTable(spark, os.path.join(scratch, "b"), schemas.IMMIGRATIONS)
    for d in shuffled:
        incremental.run_daily(other, raw, d, first_day=(d == days[0]))
    assert sorted(rows_of_spark(other.read())) == expected


def test_backfill_equals_the_daily_runs(spark, scratch):
    raw = _raw(spark, _rows(spark))
    daily = KeyedTable(spark, os.path.join(scratch, "daily"), schemas.IMMIGRATIONS)
    runs = {}
    for i, day in enumerate(incremental.filing_days(raw)):
        result = incremental.run_daily(daily, raw, day, first_day=i == 0)
        runs[day] = (result.inserted, result.replaced)
    table = KeyedTable(spark, os.path.join(scratch, "all"), schemas.IMMIGRATIONS)
    incremental.backfill(table, raw, os.path.join(scratch, "log"))
    assert {r.day: (r.inserted, r.replaced) for r in spark.read.parquet(os.path.join(scratch, "log")).collect()} == runs
    assert sum(replaced for _, replaced in runs.values()) > 0
    assert sorted(rows_of_spark(table.read())) == sorted(rows_of_spark(daily.read()))


def test_backfill_without_any_filing_day(spark, scratch):
    raw = _raw(spark, [_rec(i, 55_000_000_000 + i % 3, dtadfile=None) for i in range(1, 7)])
    table = KeyedTable(spark, os.path.join(scratch, "t"), schemas.IMMIGRATIONS)
    assert incremental.backfill(table, raw, os.path.join(scratch, "log")).inserted == 3
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "log")).collect()] == [(None, 3, 0)]


def test_merge_stopped_before_publishing_changes_nothing(spark, scratch, monkeypatch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), schemas.IMMIGRATIONS)
    table.merge(build_fact(_raw(spark, [_rec(10, 55_000_000_001), _rec(20, 55_000_000_002)])))
    second = build_fact(_raw(spark, [_rec(5, 55_000_000_001), _rec(30, 55_000_000_003)]))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(VersionLists, "publish", stop)
        with pytest.raises(InterruptedError):
            table.merge(second)
    assert sorted(r.cicid for r in table.read().collect()) == [10, 20]
    result = table.merge(second)
    assert (result.inserted, result.replaced) == (1, 1)
    assert sorted(r.cicid for r in table.read().collect()) == [5, 20, 30]


def test_small_merge_does_not_shuffle_the_stored_keys(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), schemas.IMMIGRATIONS)
    table.merge(build_fact(_raw(spark, [_rec(i, 55_000_000_000 + i) for i in range(50)])))
    new = stored(build_fact(_raw(spark, [_rec(5, 55_000_000_001)])), "new_rows")
    plan = table.look_up(new, table._stored(table._newest()[1]))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_replacement_counts(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), schemas.IMMIGRATIONS)
    first = build_fact(_raw(spark, [_rec(10, 55_000_000_001), _rec(20, 55_000_000_002)]))
    assert table.merge(first).inserted == 2
    second = build_fact(_raw(spark, [_rec(5, 55_000_000_001), _rec(30, 55_000_000_002), _rec(1, 55_000_000_003)]))
    result = table.merge(second)
    assert (result.inserted, result.replaced) == (1, 1)
    assert sorted(r.cicid for r in table.read().collect()) == [1, 5, 20]


def test_stored_profile_follows_every_run(spark, small_dir, scratch, monkeypatch):
    from starload.plans.analytics import CodeLists, visa_profile_of
    from starload.plans.inputs import pairs

    lists = CodeLists(pairs(spark, small_dir))
    rng = random.Random(8)
    # Made-up records: later filings often replace an admission's row by one of another class or port.
    recs = [_rec(rng.randint(1, 500), 55_000_000_000 + rng.randint(1, 25), dtadfile=f"2016010{1 + i % 4}",
                 visatype=rng.choice(["B1", "B2", None]), i94port=rng.choice(["NYC", "MIA"])) for i in range(90)]
    raw = _raw(spark, list({r["cicid"]: r for r in recs}.values()))

    def agree(table):
        kept = sorted(rows_of_spark(incremental.stored_visa_profile(table, lists)), key=str)
        assert kept == sorted(rows_of_spark(visa_profile_of(table.read(), lists)), key=str)
        return kept

    def new_table(name):
        return KeyedTable(spark, os.path.join(scratch, name), schemas.IMMIGRATIONS, totals=[incremental.VISA_PROFILE])

    table, replaced = new_table("a"), 0
    assert agree(table) == []
    for day in ("20160101", "20160102"):
        replaced += incremental.run_daily(table, raw, day).replaced
        agree(table)
    before = agree(table)
    with monkeypatch.context() as broken:  # a run that stops when all is written but the list
        broken.setattr(VersionLists, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.run_daily(table, raw, "20160103")
    assert agree(table) == before
    for day in ("20160103", "20160103", "20160104", "20160101"):
        replaced += incremental.run_daily(table, raw, day).replaced
        agree(table)
    assert replaced > 0
    other = new_table("b")
    for day in ("20160104", "20160102", "20160101", "20160103"):
        incremental.run_daily(other, raw, day)
    assert agree(other) == agree(table)

    plain = KeyedTable(spark, os.path.join(scratch, "c"), schemas.IMMIGRATIONS)  # a table that begins to keep totals later
    incremental.run_daily(plain, raw, "20160101")
    later = new_table("c")
    agree(later)
    incremental.run_daily(later, raw, "20160102")
    agree(later)


def test_the_first_merge_joins_nothing(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), schemas.IMMIGRATIONS)
    found = table.look_up(build_fact(_raw(spark, _rows(spark))), table._stored({}))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.where("_old is null and _old_bucket is null and bucket = '2016-01' or bucket = 'none'").count() == found.count()
