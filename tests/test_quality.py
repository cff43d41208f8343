"""Check verdicts on inputs made to pass and to fail."""

from __future__ import annotations

import pytest

from starload import schemas
from starload.operators import quality


def _col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c long")


@pytest.mark.parametrize("values,passed", [
    ([1, 2], True), ([1, 1], False), ([1, 2, None], False), ([], True)])
def test_check_unique(spark, values, passed):
    report = quality.check_unique({"t": _col(spark, values)}, {"t": ("c",)}).first()
    assert report.passed is passed
    assert report.expected == len(values)


@pytest.mark.parametrize("values,passed", [([1], True), ([], False)])
def test_check_non_empty(spark, values, passed):
    assert quality.check_non_empty({"t": _col(spark, values)}).first().passed is passed


def test_raise_on_failure_reports_every_failed_check(spark):
    tables = {"a": _col(spark, []), "b": _col(spark, [1]), "c": _col(spark, [])}
    report = quality.check_non_empty(tables)
    assert report.count() == 3
    with pytest.raises(quality.QualityCheckError, match="2 quality check"):
        quality.raise_on_failure(report)
    quality.raise_on_failure(quality.check_non_empty({"b": _col(spark, [1])}))


def test_check_constraints(spark):
    df = spark.createDataFrame([(1, 10), (1, 11), (None, 12), (3, None)], "cicid long, admission_number long")
    rows = {(r.constraint_name, r.column_name): r.violations
            for r in quality.check_constraints(df, "t", ("cicid", "admission_number"), ("cicid",),
                                               (("admission_number",),)).collect()}
    assert rows == {("not_null", "cicid"): 1, ("not_null", "admission_number"): 1,
                    ("primary_key", "cicid"): 2, ("unique", "admission_number"): 1}


def test_table_checks_on_a_composite_key(spark):
    spec = schemas.spec("demographics")
    rows = [("A", 1.0, 1, 1, 2, 0, 0, 1.0, "r1", 5, "S", "SA"),
            ("A", 1.0, 1, 1, 2, 0, 0, 1.0, "r1", 5, "S", "SA"),
            ("B", 1.0, 1, 1, 2, 0, 0, 1.0, None, 5, "S", "SA")]
    report = {(r.check_name, r.column_name): (r.observed, r.expected, r.passed)
              for r in quality.table_checks(spark.createDataFrame(rows, spec.schema), spec).collect()}
    assert report[("non_empty", None)] == (3, 1, True)
    assert report[("unique", "city,state_code,race")] == (1, 3, False)
    assert report[("not_null", "race")] == (1, 0, False)
    assert report[("not_null", "city")] == (0, 0, True)


def test_unknown_table_name_fails(spark):
    with pytest.raises(KeyError):
        schemas.spec("nope")
