"""Edge cases: partition counts, interrupted writes, zips of unequal length, midnight."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from sluice.operators import intervals as iv
from sluice.operators import relational as rel
from sluice.sinks.versioned import VersionedTable
from sluice.sources.tables import read_table
from tests.oracle import spark_rows


def test_snapshot_does_not_depend_on_partition_count(spark, tables):
    films, ratings = read_table(spark, tables, "films"), read_table(spark, tables, "ratings")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(rel.rating_snapshot(films.repartition(5), ratings.repartition(7), None))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = spark_rows(rel.rating_snapshot(films, ratings, None))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_interrupted_version_stays_invisible(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"), "k BIGINT")
    table.replace(spark.createDataFrame([(1,), (2,)], "k BIGINT"))
    # A later version whose job died before its commit marker.
    spark.createDataFrame([(9,)], "k BIGINT").write.parquet(str(tmp_path / "t" / "v=000000000002"))
    assert sorted(r["k"] for r in table.read(spark).collect()) == [1, 2]
    table.replace(spark.createDataFrame([(3,)], "k BIGINT"))
    assert [r["k"] for r in table.read(spark).collect()] == [3]
    assert sorted(os.listdir(tmp_path / "t")) == ["v=000000000001", "v=000000000002", "v=000000000003"]


def test_zip_stops_at_the_shorter_side(spark):
    # Made-up batches: in the first the third city has no answer, the second has no city.
    cities = spark.createDataFrame([(0, 10, "A"), (0, 20, "B"), (0, 30, "C")], "batch BIGINT, id BIGINT, city STRING")
    answers = spark.createDataFrame([(0, 7, "sun"), (0, 5, "rain"), (1, 1, "fog")], "batch BIGINT, response_id BIGINT, sky STRING")
    paired = rel.zip_join(cities, answers, "batch", "id", "response_id").orderBy("pos").collect()
    assert [(r["pos"], r["city"], r["sky"]) for r in paired] == [(0, "A", "rain"), (1, "B", "sun")]


def test_midnight_and_boundaries(spark):
    ts = [datetime(2024, 1, 1, 23, 59, 59, tzinfo=timezone.utc), datetime(2024, 1, 2, 0, 0, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "ts TIMESTAMP")
    rows = iv.blackout_intervals(df, "ts", [F.count(F.lit(1)).alias("n")]).orderBy("logical_date").collect()
    assert [(r["logical_date"].hour, r["interval_end"].day, r["n"]) for r in rows] == [(23, 2, 1), (0, 2, 1)]
    manual = df.select(iv.adhoc_interval_start(F.col("ts")).alias("s")).orderBy("s").collect()
    assert [r["s"].day for r in manual] == [1, 1]


def _hot_table(spark):
    # One key holds 40% of the rows and NULL another 30%: both must be dealt
    # over several parts, and positions must still follow key order.
    rows = [(7, i) for i in range(800)] + [(None, i) for i in range(600)] + [(1000 + i, i) for i in range(600)]
    return spark.createDataFrame(rows, "k BIGINT, v BIGINT")


def test_hot_keys_are_split_and_positions_stay_in_order(spark):
    from sluice.operators import paging

    numbered = paging.assign_positions(_hot_table(spark), "k", rows_per_part=200)
    # No task numbers all rows of the most frequent key.
    assert max(spark.read.parquet(f).where("k = 7").count() for f in numbered.inputFiles()) < 500
    pos = numbered.collect()
    assert sorted(r["position"] for r in pos) == list(range(2000))
    keys = [r["k"] for r in sorted(pos, key=lambda r: r["position"])]
    assert keys == [None] * 600 + [7] * 800 + [1000 + i for i in range(600)]
    assert sorted(r["v"] for r in pos if r["k"] == 7) == list(range(800))


def test_pages_over_hot_keys_hold_the_right_keys(spark):
    from sluice.operators import paging

    ordered = [None] * 600 + [7] * 800 + [1000 + i for i in range(600)]
    for start in (0, 550, 1390, 1990):
        page = paging.page_slice(_hot_table(spark), "k", start, 300, position="p", rows_per_part=150).collect()
        got = sorted(page, key=lambda r: r["p"])
        assert [(r["p"], r["k"]) for r in got] == list(enumerate(ordered))[start:start + 300]
