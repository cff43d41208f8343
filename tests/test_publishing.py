"""Publishing a star as a whole. The deliveries are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload import schemas
from starload.plans.publishing import PublishedStar, publish_deliveries
from starload.plans.star import star_report
from starload.sources.sinks import PathTables


def _delivery(spark, size, empty=None, stops=False):
    """A build whose tables all have ``size`` rows numbered from 0, but for one empty table."""
    def build(folder):
        tables = PathTables(spark, folder)
        for name in schemas.STAR_TABLES:
            if stops and name == schemas.STAR_TABLES[-1]:
                raise OSError("the load stops here")
            fields = schemas.spec(name).schema.fields
            rows = spark.range(0 if name == empty else size)
            tables.overwrite(name, rows.select(*(
                (F.col("id") if f.dataType.simpleString() in ("int", "bigint", "string") else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in fields)))
        return star_report(tables)
    return build


def test_only_whole_and_checked_deliveries_are_published(spark, scratch):
    star = PublishedStar(spark, scratch)
    assert star.tables() is None
    builds = [_delivery(spark, 2, empty="ports"), _delivery(spark, 3), _delivery(spark, 4, empty="cities"), _delivery(spark, 5)]
    got = publish_deliveries(star, builds[:3]).collect()
    seen = {(r.delivery, r.passed, r.published_delivery, r.published_rows) for r in got}
    assert len(got) == 27 and seen == {(1, False, None, None), (2, True, 2, 3), (3, False, 2, 3)}

    held = star.tables()
    with pytest.raises(OSError):
        star.deliver(4, _delivery(spark, 5, stops=True))
    assert star.state()[0] == 2
    assert star.deliver(4, builds[3]) and star.deliver(4, builds[3])
    assert star.state() == (4, dict.fromkeys(schemas.STAR_TABLES, 5))
    # A reader that began before keeps the tables of one delivery.
    assert {held.read(t).count() for t in ("cities", "ports")} == {3}
    assert {star.tables().read(t).count() for t in ("cities", "ports")} == {5}
    failed = star.reports().where("not passed").collect()
    assert [(r.delivery, r.table_name) for r in sorted(failed)] == [(3, "cities"), (1, "ports")]
    assert star.reports().select("run").distinct().count() == 5
