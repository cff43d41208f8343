"""Column helpers on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions import columns as C


def _one_col(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def test_days_since_1960(spark):
    df = _one_col(spark, [0.0, -1.0, 20545.0, 20545.5, 30000.0, None, float("nan"), 1e300], "double")
    got = [r[0] for r in df.select(C.days_since_1960("x")).collect()]
    assert got == [dt.datetime(1960, 1, 1), dt.datetime(1959, 12, 31), dt.datetime(2016, 4, 1),
                   dt.datetime(2016, 4, 1, 12), dt.datetime(2042, 2, 19), None, None, None]
    assert df.select(C.days_since_1960("x")).schema[0].dataType.typeName() == "timestamp_ntz"


def test_parse_mmddyyyy(spark):
    values = ["10292016", "02292016", "12319999", "02302016", "00000000", "10 02003", "1012016",
              "D/S", "OPEN", None, " 1292016"]
    got = [r[0] for r in _one_col(spark, values, "string").select(C.parse_mmddyyyy("x")).collect()]
    assert got[:3] == [dt.date(2016, 10, 29), dt.date(2016, 2, 29), dt.date(9999, 12, 31)]
    assert got[3:] == [None] * 8


def test_truncate_to(spark):
    df = _one_col(spark, [33.8, -1.5, 5.5e10, float("nan"), float("inf"), None], "double")
    rows = df.select(C.truncate_to("x", "int"), C.truncate_to("x", "bigint")).collect()
    assert [r[0] for r in rows] == [33, -1, None, None, None, None]
    assert [r[1] for r in rows] == [33, -1, 55_000_000_000, None, None, None]


def test_decode_mode_and_visa(spark):
    df = _one_col(spark, [1.0, 2.0, 3.0, 9.0, 1.5, None], "double")
    modes = [r[0] for r in df.select(C.decode_mode("x")).collect()]
    visas = [r[0] for r in df.select(C.decode_visa("x")).collect()]
    assert modes == ["Air", "Sea", "Land", "Not Reported", "Not Reported", "Not Reported"]
    assert visas == ["Business", "Pleasure", "Student", "Not Reported", "Not Reported", "Not Reported"]


def test_collapse_whitespace(spark):
    df = _one_col(spark, ["\t 7 =\t'A  B'\r", "", "x", None], "string")
    got = [r[0] for r in df.select(C.collapse_whitespace("x")).collect()]
    assert got == [" 7 = 'A B' ", "", "x", None]


def test_clean_token(spark):
    df = _one_col(spark, [" 'PORT O''HARA, ZZ     ' ;", ";;'x';", "  ", "'Not reported' ;"], "string")
    got = [r[0] for r in df.select(C.clean_token("x")).collect()]
    assert got == ["PORT OHARA, ZZ", "x", "", "Not reported"]


def test_title_case_examples(spark):
    values = ["o'hara 2nd north-east", "NORTH-EAST ISLES/U.K. SIDE", "RÉGIONAL ÉCOLE", "", None, "mill,old",
              "ßtraße"]
    got = [r[0] for r in _one_col(spark, values, "string").select(C.title_case("x")).collect()]
    assert got == ["O'Hara 2Nd North-East", "North-East Isles/U.K. Side", "Régional École", "", None, "Mill,Old",
                   "ßtraße"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + string.digits + " '-/.,()&", max_size=30),
                min_size=1, max_size=20))
def test_title_case_matches_python_on_ascii(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    rows = df.select("x", C.title_case("x").alias("t"), C.title_case(C.title_case("x")).alias("tt")).collect()
    for r in rows:
        assert r["t"] == r["x"].title()
        assert r["tt"] == r["t"]
        assert len(r["t"]) == len(r["x"])


def test_split_city_state(spark):
    df = _one_col(spark, ["Port Ohara, Zz", "Mill, Old Town, Yy", "No Code (X9X)", "Ferry,Xx (Sub)", None],
                  "string")
    rows = df.select(C.split_city("x"), C.split_state("x")).collect()
    assert [tuple(r) for r in rows] == [("Port Ohara", " Zz"), ("Mill, Old Town", " Yy"),
                                        ("No Code (X9X)", None), ("Ferry", "Xx (Sub)"), (None, None)]


def test_int_code(spark):
    df = _one_col(spark, ["100", "007", "-3", " 12", "1.5", "Aaa", None], "string")
    assert [r[0] for r in df.select(C.int_code("x")).collect()] == [100, 7, -3, None, None, None, None]


def test_no_python_in_column_plans(spark):
    df = _one_col(spark, ["a"], "string").select(C.title_case("x"), C.parse_mmddyyyy("x"),
                                                 C.collapse_whitespace("x"), F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
