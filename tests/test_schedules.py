"""Interval jobs against expected-result SQL and recorded schedules."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sluice.operators import intervals as iv
from sluice.plans import schedules
from tests.oracle import assert_same, duck


def test_interval_jobs_match_sql(spark, tables):
    con = duck(tables)
    assert_same(schedules.ratings_per_interval(spark, tables), con, schedules.RATINGS_HOURLY_SQL)
    assert_same(schedules.ratings_trailing_window(spark, tables), con, schedules.RATINGS_TRAILING_SQL)
    assert_same(schedules.ratings_blackout_hours(spark, tables), con, schedules.RATINGS_BLACKOUT_SQL)
    assert_same(schedules.manual_run_intervals(spark, tables), con, schedules.MANUAL_INTERVALS_SQL)
    assert_same(schedules.missed_intervals(spark, tables), con, schedules.MISSED_INTERVALS_SQL)
    assert_same(schedules.run_time_labels(spark, tables), con, schedules.RUN_LABELS_SQL)
    assert_same(schedules.dag_run_summary(spark, tables), con, schedules.DAG_SUMMARY_SQL)


def _at(h, m=0, s=0):
    return datetime(2024, 1, 1, h, m, s, tzinfo=timezone.utc)


def test_five_minute_and_trailing_intervals(spark):
    df = spark.createDataFrame([(_at(21, 5),), (_at(21, 9, 59),), (_at(21, 10),), (_at(21, 7),), (_at(21, 6, 59),)],
                               "ts TIMESTAMP").withColumn("rating", F.lit(1.0))
    aggs = [F.count(F.lit(1)).alias("n")]
    tumbling = {r["logical_date"].strftime("%H:%M"): r["n"]
                for r in iv.interval_aggregate(df, "ts", timedelta(minutes=5), aggs).collect()}
    assert tumbling == {"21:05": 4, "21:10": 1}
    trailing = {r["logical_date"].strftime("%H:%M"): (r["interval_end"].strftime("%H:%M"), r["n"])
                for r in iv.trailing_interval(df, "ts", timedelta(minutes=5), timedelta(minutes=3), aggs).collect()}
    assert trailing == {"21:07": ("21:10", 2)}
    assert iv.trailing_interval(df, "ts", timedelta(minutes=5), timedelta(0), aggs).count() == 0


def test_adhoc_and_blackout_hours(spark):
    triggers = spark.createDataFrame([(_at(15, 20),), (_at(9, 20),), (_at(18, 5),), (_at(12, 40),)], "t TIMESTAMP")
    got = [r[0].strftime("%H:%M") for r in triggers.select(iv.adhoc_interval_start(F.col("t"))).collect()]
    assert got == ["12:20", "08:20", "17:05", "12:40"]
    hours = spark.range(24).select(F.make_timestamp(F.lit(2024), F.lit(1), F.lit(1), F.col("id").cast("int"),
                                                     F.lit(0), F.lit(0)).alias("ts"))
    kept = sorted(r[0] for r in hours.where(~iv.in_blackout(F.col("ts"))).select(F.hour("ts")).collect())
    assert kept == list(range(0, 13)) + list(range(17, 24))
