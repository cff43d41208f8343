"""Numbered lists that say which folders make up a table or a set of tables.

A list is written under a temporary name and renamed when it is complete. Readers follow the
newest one, so they see either all folders of a version or none, and a writer that stops before
the rename changes nothing for them.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession


class VersionLists:
    """The lists in one folder; each is a small JSON object. One writer may publish at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _files(self, path: str):
        """Hadoop's file system for ``path``, and the path in its terms."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def newest(self) -> tuple[int, dict[str, Any]]:
        """Number and content of the newest list; 0 and nothing when there is none."""
        fs, lists = self._files(self.path)
        names = [f.getPath().getName() for f in fs.listStatus(lists)] if fs.exists(lists) else []
        number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
        if not number:
            return 0, {}
        stream = fs.open(self._files(os.path.join(self.path, f"{number}.json"))[1])
        try:
            return number, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, number: int, content: dict[str, Any]) -> None:
        """Make ``content`` the newest list by renaming one finished file."""
        fs, draft = self._files(os.path.join(self.path, f"{uuid.uuid4().hex}.tmp"))
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(content, sort_keys=True).encode()))
        stream.close()
        target = self._files(os.path.join(self.path, f"{number}.json"))[1]
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another version was published meanwhile in {self.path}")
