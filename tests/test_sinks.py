"""Writers and readers: path tables, CSV round trips, clustered layout."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starload import schemas
from starload.operators.blocks import repartition_sorted
from starload.sources.readers import has_quoted_line_breaks, read_delimited
from starload.sources.sinks import PathTables, convert_csv_to_parquet, write_clustered, write_csv


def test_reset_unknown_table_touches_nothing(spark, scratch):
    tables = PathTables(spark, scratch)
    tables.overwrite("countries", spark.createDataFrame([(1, "A")], schemas.COUNTRIES))
    with pytest.raises(KeyError):
        tables.reset("no_such_table")
    assert tables.read("countries").count() == 1


def test_append_matches_columns_by_name(spark, scratch):
    tables = PathTables(spark, scratch)
    tables.reset("countries")
    rows = spark.createDataFrame([("Alpha", 100), ("Beta", 101)], "country string, country_id int")
    tables.append("countries", rows)
    tables.append("countries", rows)
    got = sorted(tuple(r) for r in tables.read("countries").collect())
    assert got == [(100, "Alpha"), (100, "Alpha"), (101, "Beta"), (101, "Beta")]
    with pytest.raises(ValueError):
        tables.append("countries", rows.drop("country"))


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, scratch):
    # Invented values with the characters that break naive CSV handling.
    rows = [("a, b", 'say "hi"', "  padded  ", None), ("NA", "", "x", 1.5)]
    schema = schemas.struct_of("p string, q string, r string, s double")
    path = os.path.join(scratch, "out")
    write_csv(spark.createDataFrame(rows, schema), path, single_file=True)
    back = sorted(tuple(r) for r in read_delimited(spark, path, schema).collect())
    assert back == sorted([("a, b", 'say "hi"', "  padded  ", None), ("NA", "", "x", 1.5)])
    assert len(glob.glob(os.path.join(path, "*.csv"))) == 1


def test_semicolon_file_with_other_header_order_fails(spark, scratch):
    path = os.path.join(scratch, "demo.csv")
    with open(path, "w") as fh:
        fh.write("state;city\nX;Y\n")
    with pytest.raises(Exception):
        read_delimited(spark, path, schemas.struct_of("city string, state string"), sep=";").collect()


def test_clustered_files_hold_few_countries_sorted_by_date(spark, scratch):
    rows = [(c % 5, None if i % 17 == 0 else f"2016-01-{1 + i % 28:02d} 00:00:00", i)
            for i, c in enumerate(range(400))]
    df = (spark.createDataFrame(rows, "country int, arrival_date string, n int")
          .withColumn("arrival_date", F.col("arrival_date").cast("timestamp_ntz")))
    path = os.path.join(scratch, "clustered")
    write_clustered(df.repartition(7), path, order_by=("arrival_date", "n"))
    files = glob.glob(os.path.join(path, "*", "*.parquet"))
    for f in files:
        t = pq.ParquetFile(f).read().to_pandas()
        dates = list(t["arrival_date"].fillna(pd_min()))
        assert dates == sorted(dates)
        assert len(set(t["country"])) == 1
    assert 5 <= len(files) <= 5 + 8
    assert spark.read.parquet(path).count() == 400


def test_rows_appended_to_a_clustered_table_join_those_it_has(spark, scratch):
    tables = PathTables(spark, scratch)
    row = {f.name: None for f in schemas.IMMIGRATIONS.fields}
    first, second = (spark.createDataFrame([row | {"cicid": i, "country": c} for i, c in ids], schemas.IMMIGRATIONS)
                     for ids in ([(1, 5), (2, None)], [(3, 5), (4, 7)]))
    tables.reset("immigrations")
    assert tables.read("immigrations").count() == 0
    tables.append("immigrations", first)
    tables.append("immigrations", second)
    got = tables.read("immigrations")
    assert got.columns == schemas.IMMIGRATIONS.fieldNames()
    assert sorted((r.cicid, r.country) for r in got.collect()) == [(1, 5), (2, None), (3, 5), (4, 7)]
    tables.overwrite("immigrations", second.where("false"))
    assert tables.read("immigrations").count() == 0


def test_line_breaks_inside_quoted_values(spark, scratch):
    path = os.path.join(scratch, "places.csv")
    with open(path, "w") as fh:
        fh.write('name,n\n"two\nlines",1\nplain,2\n')
    rows = read_delimited(spark, path, schemas.struct_of("name string, n int"), multi_line=True).collect()
    assert sorted(tuple(r) for r in rows) == [("plain", 2), ("two\nlines", 1)]


def pd_min():
    import pandas as pd
    return pd.Timestamp.min


def test_convert_csv_to_parquet(spark, scratch):
    names = schemas.RAW_ARRIVALS.fieldNames()
    csv_path = os.path.join(scratch, "raw.csv")
    # Invented records: one with a leading-zero service number and flight number.
    with open(csv_path, "w") as fh:
        fh.write(",".join(names) + "\n")
        for i, (yr, mon) in enumerate([(2016, 1), (2016, 2), (2016, 2)]):
            row = {n: "" for n in names}
            row.update(cicid=str(i + 1), i94yr=str(yr), i94mon=str(mon), admnum="55000000001",
                       insnum="0123", fltno="00123", count="1", occup='"two\nlines"')
            fh.write(",".join(row[n] for n in names) + "\n")
    out = os.path.join(scratch, "parquet")
    back = convert_csv_to_parquet(spark, csv_path, out)
    assert back.columns == names
    assert sorted(os.listdir(os.path.join(out, "year=2016"))) == ["month=1", "month=2"]
    rows = back.collect()
    assert {r.insnum for r in rows} == {"0123"} and {r.fltno for r in rows} == {"00123"}
    assert {r.admnum for r in rows} == {55000000001.0}
    assert len(rows) == 3 and {r.occup for r in rows} == {"two\nlines"}


def test_rows_dealt_in_blocks_stay_as_they_are(spark):
    row = {f.name: None for f in schemas.IMMIGRATIONS.fields}
    rows = spark.createDataFrame([row | {"cicid": i, "country": None if i % 7 == 0 else i % 3, "port": f"P{i}"}
                                  for i in range(300)], schemas.IMMIGRATIONS)
    rows = rows.withColumn("arrival_date", F.expr("timestamp_ntz '1960-01-01 00:00:01' + make_interval(0, 0, 0, cicid)"))
    dealt = repartition_sorted(rows.unionByName(rows).repartition(3), ("country", "arrival_date"))
    assert dealt.schema == rows.schema
    assert sorted(dealt.collect(), key=repr) == sorted(2 * rows.collect(), key=repr)
    assert repartition_sorted(rows.where("false"), ("country",)).count() == 0


def test_tasks_get_equal_shares_of_rows_when_one_group_is_large(spark):
    rows = spark.range(0, 200_000, 1, 4).select(
        F.when(F.col("id") % 20 > 0, 0).otherwise(F.col("id") % 7_000).cast("int").alias("country"), "id")
    dealt = repartition_sorted(rows, ("country", "id")).groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("n"), F.min("country").alias("low"), F.max("country").alias("high")).orderBy("low", "high").collect()
    assert sum(r.n for r in dealt) == 200_000
    assert max(r.n for r in dealt) < 2 * 200_000 / min(4, spark.sparkContext.defaultParallelism)
    assert all(a.high <= b.low for a, b in zip(dealt, dealt[1:]))


def test_a_large_csv_file_is_read_by_many_tasks(spark, scratch):
    names = schemas.RAW_ARRIVALS.fieldNames()
    plain, broken = os.path.join(scratch, "plain.csv"), os.path.join(scratch, "broken.csv")
    # Invented records; the second file has a line break in a quoted value.
    for path, occupation in ((plain, '"say ""hi"""'), (broken, '"two\nlines"')):
        with open(path, "w") as fh:
            fh.write(",".join(names) + "\n")
            for i in range(500):
                row = {n: "" for n in names} | {"cicid": str(i), "i94yr": "2016", "i94mon": "1", "occup": occupation}
                fh.write(",".join(row[n] for n in names) + "\n")
    assert not has_quoted_line_breaks(spark, plain) and has_quoted_line_breaks(spark, broken)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = read_delimited(spark, plain, schemas.RAW_ARRIVALS, multi_line=has_quoted_line_breaks(spark, plain))
        assert rows.rdd.getNumPartitions() > 1
        for path, occupation in ((plain, 'say "hi"'), (broken, "two\nlines")):
            back = convert_csv_to_parquet(spark, path, path + ".parquet").collect()
            assert sorted(r.cicid for r in back) == list(range(500)) and {r.occup for r in back} == {occupation}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_clustered_files_are_compressed_with_zstd(spark, scratch):
    rows = spark.range(9).selectExpr("cast(id % 2 as int) country", "timestamp_ntz'2016-04-01' arrival_date", "id cicid")
    write_clustered(rows, scratch)
    files = glob.glob(os.path.join(scratch, "*", "*.parquet"))
    assert files
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
