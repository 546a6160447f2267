"""Tables replaced as a whole: each write is a new version, committed by a marker.

A version is a folder ``v=N`` under the table root.  It becomes visible only
when its ``_COMMITTED`` marker is written, after Spark has committed the
folder's files; readers take the highest committed version.  Readers therefore
see either the previous complete version or the new complete version, never a
half-written one, and a job may rewrite the very table it reads (compaction)
without losing it.  A job that dies before the marker leaves an uncommitted
folder that readers ignore.  Nothing is overwritten in place, so there is no
moment without a current version.  Upsert streams remove their own older
versions and keep the last few (``sluice.streaming.common.VERSIONS_KEPT``); a reader
has to finish with a version before that many newer ones are committed.  One
writer per table is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sluice.sinks import fs

MARKER = "_COMMITTED"


def _version_number(name: str) -> int | None:
    return int(name[2:]) if name.startswith("v=") and name[2:].isdigit() else None


@dataclass(frozen=True)
class VersionedTable:
    root: str
    schema: str

    def current_version(self, spark: SparkSession) -> str | None:
        names = [n for n in fs.list_names(spark, self.root) if _version_number(n) is not None]
        for name in sorted(names, key=_version_number, reverse=True):
            if fs.exists(spark, f"{self.root}/{name}/{MARKER}"):
                return name
        return None

    def holds(self, spark: SparkSession, source: str) -> bool:
        """Whether a committed version was written by ``source`` (see :meth:`replace`)."""
        return any(fs.read_text(spark, f"{self.root}/{name}/{MARKER}") == source
                   for name in fs.list_names(spark, self.root) if _version_number(name) is not None)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current version; an empty table with the schema when none exists."""
        version = self.current_version(spark)
        if version is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/{version}")

    def _next_version(self, spark: SparkSession) -> str:
        numbers = [_version_number(n) for n in fs.list_names(spark, self.root)]
        return f"v={max([n for n in numbers if n is not None], default=0) + 1:012d}"

    def replace(self, df: DataFrame, source: str = "") -> str:
        """Write ``df`` as a new version, then commit it; returns the version.

        The plan of ``df`` may read the current version: the new files go to a
        new folder, so the input stays intact until the commit.  ``source``
        names what the version was made from and is kept in its marker, so that
        a caller that may run twice can ask whether it is done.
        """
        spark = df.sparkSession
        version = self._next_version(spark)
        df.write.parquet(f"{self.root}/{version}")
        fs.write_text(spark, f"{self.root}/{version}/{MARKER}", source)
        return version
