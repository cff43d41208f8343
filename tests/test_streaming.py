"""Streaming jobs over several files, stopped part-way and restarted."""

from __future__ import annotations

import os
import random

from starload.operators.transforms import build_fact
from starload.streaming.port_day import run_port_day_counts
from starload.streaming.upsert import run_upsert
from tests.compare import rows_of_spark
from tests.test_transforms import _raw, _rec


def _records():
    rng = random.Random(5)
    recs = []
    for i in range(1, 200):
        stay = rng.choice(["10292016", "10292016", "OPEN", None])
        recs.append(_rec(i, 55_000_000_000 + rng.randint(1, 80), stay,
                         arrdate=float(20454 + rng.randint(0, 400)), i94port=rng.choice(["AAA", "BBB", None])))
    recs += recs[:7]
    rng.shuffle(recs)
    return recs


def _write_files(spark, recs, folder, start, parts):
    size = len(recs) // parts + 1
    for n in range(parts):
        chunk = recs[n * size:(n + 1) * size]
        if chunk:
            _raw(spark, chunk).coalesce(1).write.parquet(os.path.join(folder, f"part{start + n:03d}"))


def test_upsert_stream_survives_restart(spark, scratch):
    recs = _records()
    source = os.path.join(scratch, "in")
    root = os.path.join(scratch, "out")
    half = len(recs) // 2
    _write_files(spark, recs[:half], source, 0, 3)
    run_upsert(spark, os.path.join(source, "*"), root, max_files_per_trigger=1)
    _write_files(spark, recs[half:], source, 10, 4)
    table = run_upsert(spark, os.path.join(source, "*"), root, max_files_per_trigger=1)
    expected = sorted(rows_of_spark(build_fact(_raw(spark, recs))))
    assert sorted(rows_of_spark(table)) == expected


def _filed_in_order():
    """Records arriving in filing order, each filed up to 240 days after arrival."""
    rng = random.Random(9)
    recs = []
    for i in range(1, 200):
        filed = 20454 + i * 2
        recs.append(_rec(i, 55_000_000_000 + i, "10292016", arrdate=float(filed - rng.randint(0, 240)),
                         i94port=rng.choice(["AAA", "BBB", None])))
    recs += [dict(r) for r in recs[50:55]]
    recs.sort(key=lambda r: r["cicid"])
    return recs


def test_port_day_counts_survive_restart(spark, scratch):
    recs = _filed_in_order()
    source = os.path.join(scratch, "in")
    root = os.path.join(scratch, "out")
    _write_files(spark, recs[:100], source, 0, 2)
    run_port_day_counts(spark, os.path.join(source, "*"), root, max_files_per_trigger=1)
    _write_files(spark, recs[100:], source, 10, 3)
    counts = run_port_day_counts(spark, os.path.join(source, "*"), root, max_files_per_trigger=1)
    expected = {}
    seen = set()
    import datetime as dt
    for r in recs:
        day = dt.date(1960, 1, 1) + dt.timedelta(days=int(r["arrdate"]))
        if (r["cicid"], day) in seen:
            continue
        seen.add((r["cicid"], day))
        expected[(r.get("i94port"), day)] = expected.get((r.get("i94port"), day), 0) + 1
    got = {(r.port, r.arrival_day): r.records for r in counts.collect()}
    assert got == expected


def test_records_years_behind_the_newest_arrival_count(spark, scratch):
    # Invented records: one mistyped future day, then days long before it, one file per batch.
    days = [20454.0, 25454.0, 20455.0, 20456.0, 20455.0]
    recs = [{**_filed_in_order()[0], "cicid": float(i), "arrdate": day, "i94port": "AAA"} for i, day in enumerate(days)]
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for i, rec in enumerate(recs[:3]):
        _write_files(spark, [rec], source, i, 1)
    run_port_day_counts(spark, os.path.join(source, "*"), root, max_files_per_trigger=1)
    for i, rec in enumerate(recs[3:], 3):
        _write_files(spark, [rec], source, i, 1)
    counts = run_port_day_counts(spark, os.path.join(source, "*"), root, max_files_per_trigger=1)
    assert sorted(r.records for r in counts.collect()) == [1, 1, 1, 2]


def test_port_day_counts_ignore_the_session_time_zone(spark, scratch):
    recs = _filed_in_order()[:60]
    source = os.path.join(scratch, "in")
    _write_files(spark, recs, source, 0, 2)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        far = {tuple(r) for r in run_port_day_counts(spark, os.path.join(source, "*"),
                                                     os.path.join(scratch, "a")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = {tuple(r) for r in run_port_day_counts(spark, os.path.join(source, "*"),
                                                 os.path.join(scratch, "b")).collect()}
    assert far == utc and len(utc) > 0


def test_upsert_stream_logs_each_batch_once(spark, scratch):
    recs = _records()
    source = os.path.join(scratch, "in")
    root = os.path.join(scratch, "out")
    _write_files(spark, recs, source, 0, 3)
    table = run_upsert(spark, os.path.join(source, "*"), root, max_files_per_trigger=1)
    log = spark.read.parquet(os.path.join(root, "merge_log"))
    assert log.count() == 3
    assert log.agg({"inserted": "sum"}).first()[0] == table.count()
