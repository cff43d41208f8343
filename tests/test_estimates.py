"""Approximate figures within their stated error of the exact ones."""

from __future__ import annotations

import math

from starload.plans import duckdb_sql as Q
from starload.plans import estimates, model
from starload.plans.inputs import fact
from tests.compare import duck


def test_distinct_admissions_within_five_percent(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        exact = {(r[0], r[1]): r[2] for r in duck(folder).sql(Q.EXACT_DISTINCT_ADMISSIONS_SQL).fetchall()}
        got = {(r.port, r.month): r.approx_admissions
               for r in estimates.approx_distinct_admissions(spark, folder).collect()}
        assert got.keys() == exact.keys()
        for k, v in exact.items():
            assert abs(got[k] - v) <= 0.05 * v


def test_age_quartiles_within_rank_error(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        ages = {}
        for visa, age in duck(folder).sql(Q.EXACT_AGES_SQL).fetchall():
            ages.setdefault(visa, []).append(age)
        rows = {r.visa: r for r in estimates.approx_age_quartiles(spark, folder).collect()}
        assert rows.keys() == ages.keys()
        for visa, values in ages.items():
            values.sort()
            n = len(values)
            assert rows[visa].n == n
            for f, got in ((0.25, rows[visa].q1), (0.5, rows[visa].median), (0.75, rows[visa].q3)):
                target = math.ceil(f * n)
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_forecast_has_one_row_per_port(spark, small_dir):
    out = estimates.forecast_port_arrivals(spark, small_dir)
    rows = out.collect()
    ports = {r.port for r in fact(spark, small_dir).where("port is not null").select("port").collect()}
    assert sorted(r.port for r in rows) == sorted(ports)
    assert all(r.forecast_arrivals >= 0 for r in rows)
    assert len({(r.year, r.month) for r in rows}) == 1


def test_forecast_follows_the_trend_and_keeps_idle_ports(spark):
    # Invented counts: a port that gains two arrivals a month, and one last seen two years earlier.
    rows = [("UP", 2016 + m // 12, m % 12 + 1, 2 * m + 1) for m in range(25)] + [("OLD", 2016, 1, 50), ("NEW", None, None, 3)]
    facts = spark.createDataFrame(rows, "port string, year int, month int, count int")
    got = {r.port: r for r in estimates.forecast_port_arrivals_of(facts).collect()}
    assert got.keys() == {"UP", "OLD", "NEW"}
    assert {(r.year, r.month) for r in got.values()} == {(2018, 2)}
    assert math.isclose(got["UP"].forecast_arrivals, 51) and got["UP"].last_month_arrivals == 49
    assert (got["OLD"].forecast_arrivals, got["OLD"].last_month_arrivals, got["OLD"].months_with_arrivals) == (0, 0, 1)
    assert (got["NEW"].forecast_arrivals, got["NEW"].months_with_arrivals) == (0, 0)


def test_visa_model_accuracy_and_predictions(spark, small_dir, scratch):
    facts = fact(spark, small_dir)
    trained = model.train_visa_model(facts, save_to=scratch + "/model")
    assert trained.accuracy >= 0.95
    assert spark.read.parquet(scratch + "/model_metrics").first().held_out_accuracy == trained.accuracy
    preds = model.predict_missing_visa(trained, facts).collect()
    missing = facts.where("visa is null").count()
    assert len(preds) == missing
    assert {p.predicted_visa for p in preds} <= {1, 2, 3}


def test_visa_model_takes_any_number_of_classes(spark):
    # Invented admissions: 400 classes, each of one category, and some without a category.
    rows = [(i, None if i % 11 == 0 else i % 400 % 3 + 1, f"C{i % 400}", None, 1, 30, 1) for i in range(8000)]
    facts = spark.createDataFrame(rows, "admission_number bigint, visa int, visa_type string, gender string, "
                                        "mode int, age int, month int")
    trained = model.train_visa_model(facts)
    assert trained.accuracy >= 0.95
    got = model.predict_missing_visa(trained, facts).collect()
    assert len(got) == 728
    assert sum(r.predicted_visa == r.admission_number % 400 % 3 + 1 for r in got) >= 0.95 * len(got)
