"""Copy a query result into a target table, emptying it first if asked.

Targets are either a file-based :class:`VersionedTable` or a JDBC table.  The
rows stay typed all the way; there is no CSV export and bulk load in between,
so quotes, tabs and NULLs cannot change on the way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sluice.sinks.versioned import VersionedTable


@dataclass(frozen=True)
class JdbcTable:
    url: str
    table: str
    properties: dict[str, str] | None = None
    column_types: str | None = None  # e.g. "imdbId VARCHAR(9), title VARCHAR(200)"


def table_transfer(df: DataFrame, target: VersionedTable | JdbcTable, truncate: bool = True) -> None:
    """Load ``df`` into ``target``; with ``truncate`` the target ends up holding exactly ``df``.

    For a versioned table the new content is one new version: the source rows,
    or the old rows plus the source rows.  For JDBC, ``truncate`` keeps the
    table definition and empties it before the insert (``TRUNCATE`` then
    ``INSERT``); neither step is atomic, so one writer per table is assumed.
    """
    if isinstance(target, VersionedTable):
        spark = df.sparkSession
        new = df if truncate else target.read(spark).unionByName(df)
        target.replace(new)
        return
    writer = df.write.format("jdbc").option("url", target.url).option("dbtable", target.table)
    for key, value in (target.properties or {}).items():
        writer = writer.option(key, value)
    if target.column_types:
        writer = writer.option("createTableColumnTypes", target.column_types)
    if truncate:
        writer.option("truncate", "true").mode("overwrite").save()
    else:
        writer.mode("append").save()
