"""A table in date partitions, several of which are replaced in one step.

Layout under the table's folder::

    data/<version>/<date column>=<date>/    the rows that one write brought
    versions/<number>                       which folder holds each date, as JSON

A write adds folders for the dates it replaces, then one new version file, which
switches readers to all of them at once.  Other dates keep their files.  A version
can also note which deliveries it holds, so that a repeated one is known.
One process writes a table at a time; its threads take turns by ``lock``.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ipwarden.sources.tables import hadoop_fs, read_first_line, write_text_atomically

#: One lock for each table folder that this process writes.
_LOCKS: dict[str, threading.RLock] = defaultdict(threading.RLock)
#: Readers may go on with a version until this many newer ones were written.
KEPT_VERSIONS = 4


class PartitionedTable:
    """Rows of ``schema`` under ``root``, one partition for each value of ``date_column``."""

    def __init__(self, spark: SparkSession, root: str, schema, date_column: str):
        self.spark, self.root, self.schema, self.date_column = spark, root.rstrip("/"), schema, date_column
        self.lock = _LOCKS[self.root]
        # partitions that this object wrote, and those of them that a later version replaced
        self._made: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def _names(self, folder: str) -> list[str]:
        _, fs, path = hadoop_fs(self.spark, folder)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def version(self) -> dict:
        """The newest version: its number, the folder of each date, and noted deliveries."""
        numbers = [n for n in self._names(f"{self.root}/versions") if n.isdigit()]
        if not numbers:
            return {"number": 0, "folders": {}, "deliveries": {}}
        return json.loads(read_first_line(self.spark, f"{self.root}/versions/{max(numbers)}"))

    def exists(self) -> bool:
        return self.version()["number"] > 0

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """The rows of some dates (ISO text), or of all."""
        folders = self.version()["folders"]
        wanted = folders if dates is None else folders.keys() & set(dates)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[folders[d] for d in sorted(wanted)])

    def replace(self, rows: DataFrame, dates: Iterable[str], delivery: tuple[str, int] | None = None) -> None:
        """Make ``rows`` (with the date column) the only rows of ``dates``; all switch together."""
        with self.lock:
            version, dates = self.version(), set(dates)
            version["number"] += 1
            if dates:
                folder = f"{self.root}/data/{version['number']:08d}-{uuid.uuid4().hex[:8]}"
                rows.write.partitionBy(self.date_column).parquet(folder)
                prefix = f"{self.date_column}="
                written = {n.removeprefix(prefix): f"{folder}/{n}" for n in self._names(folder) if n.startswith(prefix)}
                old = {d: version["folders"].pop(d) for d in dates if d in version["folders"]}
                version["folders"].update(written)
                self._replaced += [(version["number"], path) for path in old.values() if path in self._made]
                self._made.update(written.values())
            if delivery is not None:
                version["deliveries"][delivery[0]] = delivery[1]
            write_text_atomically(self.spark, f"{self.root}/versions/{version['number']:08d}", json.dumps(version) + "\n")
            self._tidy(version["number"])

    def _tidy(self, number: int) -> None:
        """Remove partitions that this object wrote and that no kept version needs."""
        for replaced, path in [r for r in self._replaced if r[0] + KEPT_VERSIONS - 1 <= number]:
            _, fs, folder = hadoop_fs(self.spark, path)
            fs.delete(folder, True)
            self._replaced.remove((replaced, path))
            self._made.discard(path)
