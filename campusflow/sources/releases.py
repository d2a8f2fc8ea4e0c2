"""Versions of a set of tables that change together.

A job writes new tables beside the old ones and then publishes them with one
small manifest that names the folder of every table. Readers follow the latest
manifest, so they see all new tables or none. A job that fails before it
publishes leaves the version before it as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from campusflow.sources.store import write_and_reload


class Releases:
    """The published versions under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = lambda name: jvm.org.apache.hadoop.fs.Path(f"{self.folder}/manifests/{name}")
        self._files = self._path("x").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def latest(self) -> int:
        """Number of the latest version; 0 before the first."""
        folder = self._path("x").getParent()
        if not self._files.exists(folder):
            return 0
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return max((int(name[:-5]) for name in names if name.endswith(".json")), default=0)

    def tables(self, version: int | None = None) -> dict[str, str]:
        """Folder of each table in a version, by default the latest one."""
        number = version or self.latest()
        if not number:
            return {}
        return json.loads(self.spark.read.text(self._path(_name(number)).toString(), wholetext=True).first().value)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.tables(version)[table])

    def draft(self) -> Draft:
        return Draft(self)

    def _publish(self, tables: dict[str, str]) -> int:
        """Write the next manifest under a name of its own, then give it its number in one step.

        If another job has published in the meantime, this fails and changes nothing.
        """
        number = self.latest() + 1
        waiting, final = self._path(f"{uuid.uuid4().hex}.waiting"), self._path(_name(number))
        stream = self._files.create(waiting, False)
        stream.write(json.dumps(tables, indent=1, sort_keys=True).encode())
        stream.close()
        if self._files.exists(final) or not self._files.rename(waiting, final):
            raise RuntimeError(f"version {number} was published by another job")
        return number


class Draft:
    """New tables that nobody reads before they are published."""

    def __init__(self, releases: Releases):
        self.releases = releases
        self.folder = f"{releases.folder}/tables/{uuid.uuid4().hex[:12]}"
        self.paths: dict[str, str] = {}

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table and return a scan of it."""
        written = write_and_reload(table, f"{self.folder}/{name}")
        self.paths[name] = f"{self.folder}/{name}"
        return written

    def publish(self) -> int:
        """Make all tables of this draft the latest version; tables it did not write stay as they were."""
        return self.releases._publish(self.releases.tables() | self.paths)


def _name(number: int) -> str:
    return f"{number:08}.json"
