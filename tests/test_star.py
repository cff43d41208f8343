"""Full refresh: every check is reported, and a failed check raises afterwards."""

from __future__ import annotations

import os

import pytest

from starload import schemas
from starload.operators.quality import QualityCheckError
from starload.plans import star
from starload.plans.inputs import label_files


def test_failed_check_raises_after_the_report_is_written(spark, small_dir, scratch):
    demo = os.path.join(scratch, "demo.csv")
    with open(demo, "w") as fh:
        fh.write(";".join(schemas.DEMOGRAPHICS_FILE.fieldNames()) + "\n")
    airports = os.path.join(scratch, "airports.csv")
    with open(airports, "w") as fh:
        fh.write(",".join(schemas.AIRPORTS_FILE.fieldNames()) + "\n")
        # Invented airport rows; the second repeats the first id.
        fh.write('A001,small_airport,"Field, North",10,NA,US,US-XX,Town,,,,"1.0, 2.0"\n')
        fh.write('A001,heliport,Pad,,NA,US,US-XX,Town,,,,"1.0, 2.0"\n')
    root = os.path.join(scratch, "star")
    with pytest.raises(QualityCheckError):
        star.build_star(spark, os.path.join(small_dir, "arrivals_raw.parquet"), demo, airports,
                        label_files(spark, small_dir), root)
    report = {(r.table_name, r.check_name): r.passed
              for r in spark.read.parquet(os.path.join(root, "_checks_report")).collect()}
    assert len(report) == 15
    assert report[("demographics", "check_non_empty")] is False
    assert report[("cities", "check_non_empty")] is False
    assert report[("airport_codes", "check_unique")] is False
    assert report[("immigrations", "check_unique")] is True
    assert report[("countries", "check_non_empty")] is True


def test_reports_over_the_stored_fact_equal_the_rebuilt_ones(spark, small_dir, scratch):
    from starload.plans import analytics, arrivals
    from starload.plans.inputs import pairs, raw_arrivals
    from starload.sources.sinks import PathTables
    from tests.compare import assert_same_rows, rows_of_spark

    tables = PathTables(spark, scratch)
    stored = arrivals.load_fact(spark, raw_arrivals(spark, small_dir), tables)
    lists = analytics.CodeLists(pairs(spark, small_dir))
    assert_same_rows(rows_of_spark(analytics.visa_profile_of(stored, lists)),
                     rows_of_spark(analytics.visa_profile(spark, small_dir)))
    assert_same_rows(rows_of_spark(analytics.top_ports_per_country_of(stored)),
                     rows_of_spark(analytics.top_ports_per_country(spark, small_dir)))


def test_command_line_runner(spark, small_dir, scratch, capsys):
    from starload.__main__ import jobs, main

    assert "visa_profile" in jobs() and "load_arrivals" in jobs()
    main(["--list"])
    assert "visa_profile" in capsys.readouterr().out
    out = os.path.join(scratch, "out")
    main(["arrivals_by_age_group", small_dir, out])
    assert spark.read.parquet(out).count() > 0


def test_clustered_fact_layout_on_the_tables(spark, small_dir):
    import pyarrow.parquet as pq

    from starload.plans import arrivals

    written = arrivals.sink_clustered(spark, small_dir)
    files = sorted(written.inputFiles())
    assert files
    for path in files:
        table = pq.ParquetFile(path.removeprefix("file:").replace("file://", "")).read().to_pandas()
        dates = table["arrival_date"].astype("int64").where(table["arrival_date"].notna(), -(2 ** 62)).tolist()
        assert dates == sorted(dates)
        assert len(set(table["country"].fillna(-1))) == 1


def test_every_lookup_verdict_is_kept(spark, small_dir, scratch):
    from starload.sources.sinks import PathTables

    tables = PathTables(spark, scratch)
    lookups = star.label_lookups(spark, label_files(spark, small_dir), os.path.join(scratch, "lists"))
    star.load_lookup_tables(spark, lookups, tables)
    star.lookup_key_checks(tables)
    report = {r.table_name: r.passed for r in spark.read.parquet(os.path.join(scratch, "_lookup_report")).collect()}
    assert report == {"countries": True, "visa_codes": True, "travel_mode": True, "ports": False, "states": True}


def test_city_ids_are_checked(spark, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from starload.sources.sinks import PathTables

    demo = spark.createDataFrame([("A", "X", "XX"), ("B", "X", "XX")], "city string, state string, state_code string")
    assert star.load_cities(spark, demo, PathTables(spark, scratch)).count() == 2
    monkeypatch.setattr(star, "surrogate_key", lambda df, order, name: df.withColumn(name, F.lit(0)))
    with pytest.raises(QualityCheckError):
        star.load_cities(spark, demo, PathTables(spark, scratch))


def test_data_dictionary_explains_every_column(spark, scratch):
    from starload.sources.sinks import PathTables

    assert {t: set(c) for t, c in schemas.ORIGINS.items()} == {t: set(schemas.spec(t).columns) for t in schemas.STAR_TABLES}
    tables = PathTables(spark, scratch)
    for name in schemas.STAR_TABLES:
        tables.reset(name)
    tables.append("countries", spark.createDataFrame([(1, None), (2, "Beta")], schemas.COUNTRIES))
    # Made-up label files that describe two fields, one of them twice.
    files = spark.createDataFrame([("b", "/* I94BIR - later text */\n"), ("a", "x\n/* I94BIR - age of the person */\n"
                                   "/* I94CIT & I94RES - countries */\n/* I94VISA - */\n")], schemas.LABEL_TEXTS)
    rows = {(r.table_name, r.column_name): r for r in star.data_dictionary(tables, files).collect()}
    assert len(rows) == sum(len(schemas.spec(t).columns) for t in schemas.STAR_TABLES)
    assert all(r.description for r in rows.values())
    assert rows["immigrations", "age"].description == "age of the person"
    assert rows["immigrations", "citizenship"].description == rows["immigrations", "country"].description == "countries"
    assert tuple(rows["countries", "country"]) == ("countries", "country", "string", "label_texts", "i94cit&i94res",
                                                   "Country name", 1)
    assert tuple(rows["cities", "city_id"])[2:5] == ("int", "city_demographics", None)
    assert rows["immigrations", "arrival_date"].data_type == "timestamp_ntz"
