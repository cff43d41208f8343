"""Full refreshes of the star that reach their readers only as a whole, and only when every check passed.

Each delivery is loaded into a folder of its own. If its checks pass, one small list makes that
folder the published star, for all nine tables at once. A delivery that fails, or stops half-way,
leaves readers what they had.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starload import schemas
from starload.sources.sinks import PathTables
from starload.sources.versions import VersionLists

log = logging.getLogger(__name__)


class PublishedStar:
    """The published star tables under ``root``, with the deliveries they come from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.lists = VersionLists(spark, os.path.join(root, "_published"))

    def tables(self) -> PathTables | None:
        """All tables of the delivery that is published now, or None before the first.

        The list is read once, so the tables stay those of one delivery while a reader holds them.
        """
        _, published = self.lists.newest()
        return PathTables(self.spark, os.path.join(self.root, published["folder"])) if published else None

    def reports(self) -> DataFrame:
        """The checks of every delivery that was loaded, failed ones included, with ``delivery``
        and ``run``, the folder it was loaded into."""
        return self.spark.read.parquet(os.path.join(self.root, "_reports"))

    def deliver(self, delivery: int, build: Callable[[str], DataFrame]) -> bool:
        """Load a delivery, keep its report, publish it if all checks passed, and tell whether they did.

        ``build`` loads the star into the folder that it is given and returns its checks, as
        ``star.build_star`` does without raising.
        """
        folder = f"delivery-{delivery}-{uuid.uuid4().hex}"
        report = build(os.path.join(self.root, folder))
        report.write.parquet(os.path.join(self.root, "_reports", f"delivery={delivery}", f"run={folder}"))
        checks = report.collect()
        passed = all(row.passed for row in checks)
        if passed:
            rows = {row.table_name: row.observed for row in checks if row.check_name == "check_non_empty"}
            number, _ = self.lists.newest()
            self.lists.publish(number + 1, {"delivery": delivery, "folder": folder, "rows": rows})
        log.info("delivery %d %s", delivery, "published" if passed else "failed its checks and was not published")
        return passed

    def state(self) -> tuple[int | None, dict[str, int]]:
        """The published delivery and the number of rows of each of its tables."""
        _, published = self.lists.newest()
        return published.get("delivery"), published.get("rows", {})


def publish_deliveries(star: PublishedStar, builds: Sequence[Callable[[str], DataFrame]]) -> DataFrame:
    """Run deliveries 1, 2, ... in order; one row per delivery and table, as things stood after its run:
    whether its checks passed, which delivery readers saw, and how many rows the table had for them."""
    rows = []
    for delivery, build in enumerate(builds, 1):
        passed = star.deliver(delivery, build)
        published, counts = star.state()
        rows += [(delivery, table, passed, published, counts.get(table)) for table in schemas.STAR_TABLES]
    return star.spark.createDataFrame(
        rows, "delivery int, table_name string, passed boolean, published_delivery int, published_rows bigint")
