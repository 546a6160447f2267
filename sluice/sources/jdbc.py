"""JDBC reads: a query in the source database, or a table in parallel key ranges.

Page-by-offset reads of an unordered table can overlap or miss rows, so the
parallel read cuts the table by ranges of a unique key instead: the key's
bounds and the row count are fetched first, and Spark issues one range query
per partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``sql`` run in the source database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def jdbc_paged_scan(spark: SparkSession, url: str, table: str, key: str, page_size: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The whole table read in parallel key ranges of about ``page_size`` rows.

    The bounds query returns one row; its count sets the number of ranges.
    Rows whose key is NULL are read by the first range, as Spark's JDBC reader
    adds ``OR key IS NULL`` to it.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    bounds = jdbc_query_scan(
        spark, url, f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {table}", properties).first()
    n = int(bounds["n"] or 0)
    if n == 0:
        return jdbc_query_scan(spark, url, f"SELECT * FROM {table} WHERE 1 = 0", properties)
    props = dict(properties or {})
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=max(1, math.ceil(n / page_size)), properties=props)
