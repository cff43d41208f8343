"""Late records and unusual days against results worked out by hand. All records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload import schemas
from starload.plans import profiles, trends

EPOCH = dt.date(1960, 1, 1)


def _raw(spark, rows):
    """Raw records from (port, arrival day, filing day)."""
    blank = {f.name: None for f in schemas.RAW_ARRIVALS.fields}
    return spark.createDataFrame([blank | {
        "cicid": float(i), "admnum": float(i), "count": 1.0, "i94yr": 2016.0, "i94mon": float(day.month if day else 1), "i94port": port,
        "arrdate": float((day - EPOCH).days) if day else None, "dtadfile": filed and filed.strftime("%Y%m%d"), "dtaddto": "01012017"}
        for i, (port, day, filed) in enumerate(rows)], schemas.RAW_ARRIVALS)


def test_late_records_are_expected_for_recent_days_only(spark):
    as_of = dt.date(2016, 3, 10)
    old, new = dt.date(2016, 2, 1), as_of
    rows = [("NYC", old, old)] * 3 + [("NYC", old, old + dt.timedelta(2))]  # a quarter comes two days late
    rows += [("NYC", new, new)] * 6 + [("NYC", new, new - dt.timedelta(5)), ("NYC", new, as_of + dt.timedelta(1)),
                                       ("NYC", None, new), ("NYC", new, None)]
    got = {r.month: (r.filed, r.expected) for r in trends.expected_arrivals(_raw(spark, rows), as_of).collect()}
    assert got == {2: (4, 4.0), 3: (7, pytest.approx(7 / 0.75))}


def test_busy_and_silent_days_stand_out(spark):
    first = dt.date(2016, 1, 1)
    days = [first + dt.timedelta(i) for i in range(31)]
    rows = [("NYC", day, None) for day in days[:29] for _ in range(25)]  # silent from the 30th day on
    rows += [("BOS", days[30], None)] * 5 + [("LAX", days[27], None)] * 50 + [("LAX", days[30], None)] * 5
    facts = trends.admitted_records(_raw(spark, rows)).select(
        F.col("i94port").alias("port"), F.expr("date_add(date'1960-01-01', int(arrdate))").alias("arrival_date"), "count")
    got = {(r.port, r.day): (r.arrivals, r.expected, r.score) for r in trends.unusual_days(facts).collect()}
    mean = 27 * 25 / 28
    assert got == {("NYC", days[29]): (0, 25.0, -5.0), ("BOS", days[30]): (5, 0.0, 5.0),
                   ("NYC", days[30]): (0, pytest.approx(mean), pytest.approx(-mean ** 0.5))}


def test_profiles_lose_detail_until_enough_share_them(spark):
    rows = ([("B2", "F", "NYC", "Peru", 1, 3)] + [("B2", "F", "BOS", "Peru", 1, 1)] + [("B2", "F", "BOS", "Chile", 2, 1)]
            + [("B2", None, None, "Chile", 2, 2)] + [("F1", "M", "NYC", "Peru", 3, 2)])
    counts = spark.createDataFrame(rows, "visa_type string, gender string, port string, nationality string, month int, n long")
    got = {(r.visa_type, r.gender, r.port, r.nationality): r.level for r in profiles.release_levels(counts, 3).collect()}
    # One from Peru and one from Chile are two women; with the two of unknown gender they are four of their class.
    assert got == {("B2", "F", "NYC", "Peru"): 1, ("B2", "F", "BOS", "Peru"): 5, ("B2", "F", "BOS", "Chile"): 5,
                   ("B2", None, None, "Chile"): 5, ("F1", "M", "NYC", "Peru"): None}
