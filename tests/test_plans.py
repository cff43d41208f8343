"""Physical plans of the main jobs: no Python evaluation, pruned scans,
broadcast lookups, partial aggregation."""

from __future__ import annotations

import pytest

from starload.plans import analytics, arrivals, checks, labels, places


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    analytics.visa_profile, analytics.profile_subtotals, analytics.star_join, analytics.top_ports_per_country,
    analytics.arrivals_by_state, arrivals.dedup_by_key, arrivals.load_reconciliation, labels.label_pairs,
    places.match_airports_to_cities, checks.check_unique,
])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_star_join_broadcasts_lookups_and_prunes_the_scan(spark, small_dir):
    df = analytics.star_join(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "visapost" not in scan and "occup" not in scan


def test_profile_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(analytics.visa_profile(spark, small_dir))
    assert "partial_sum" in plan
    assert "WindowGroupLimit" in plan
