"""The shared operators on small rows worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators import relational as rel
from sluice.plans import wildfires as W


def test_pick_positions(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([17, 2, 3, 4, 5])], "i INT, v INT").withColumn("g", F.lit(1))
    pick = lambda ps: [r["v"] for r in rel.pick_positions(df, ["g"], [F.col("i")], ps).orderBy("position").collect()]
    assert pick([1, 4]) == [2, 5]
    assert pick([2, 3, 3]) == [3, 4]
    assert pick([9]) == [] and pick([]) == []


def test_merge_count_maps_by_hand(spark):
    maps = spark.createDataFrame([('{"2001":2,"2002":1}',), ('{"2001":3}',), ("{}",)], "counts_json STRING")
    got = {(r["FIRE_YEAR"], r["is_total"]): r["fires"] for r in W.merge_count_maps(maps).collect()}
    assert got == {(2001, False): 5, (2002, False): 1, (None, True): 6}


def test_classify_status_bounds(spark):
    df = spark.createDataFrame([(199,), (200,), (208,), (209,), (None,)], "code INT")
    assert [r[0] for r in df.select(rel.classify_status("code")).collect()] == [False, True, True, False, None]


def test_union_parts_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k INT, v STRING")
    b = spark.createDataFrame([("y", 2)], "v STRING, k INT")
    c = spark.createDataFrame([(3,)], "k INT")
    rows = sorted(tuple(r) for r in rel.union_parts(a, b, c, a).collect())
    assert rows == [(1, "x"), (1, "x"), (2, "y"), (3, None)]
