"""Physical plan checks: JVM-only expressions, parallel numbering, pruning and pushdown."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators import paging
from sluice.operators import relational as rel
from sluice.plans import schedules as S
from sluice.plans import weather as WE
from sluice.plans import wildfires as W
from sluice.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_functions_stay_in_the_jvm(spark, tables):
    for df in (S.run_time_labels(spark, tables), S.ratings_trailing_window(spark, tables),
               W.page_request_urls(spark, tables), W.landing_object_keys(spark, tables),
               WE.weather_batch_zip(spark, tables), W.fire_pages_encode(spark, tables)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_positions_are_numbered_in_parallel(spark):
    df = spark.range(0, 20_000).withColumnRenamed("id", "k").withColumn("k", F.col("k") * 7 % 20_011)
    numbered = paging.assign_positions(df, "k", rows_per_part=3_000)
    assert len(numbered.inputFiles()) == 7
    assert [r["position"] for r in numbered.orderBy("k").collect()] == list(range(20_000))


def test_page_reads_only_the_rows_between_its_keys(spark, tables):
    fires = read_table(spark, tables, "wildfires")
    page = paging.page_slice(fires, "FOD_ID", 4_000, 100, position="p", rows_per_part=1_000)
    ids = sorted(r["FOD_ID"] for r in fires.select("FOD_ID").collect())
    assert [(r["p"], r["FOD_ID"]) for r in page.orderBy("p").collect()] == list(enumerate(ids))[4_000:4_100]


def test_snapshot_aggregates_ratings_before_the_join(spark, tables):
    films, ratings = read_table(spark, tables, "films"), read_table(spark, tables, "ratings")
    plan = _plan(rel.rating_snapshot(films, ratings, None))
    join_at = plan.find("Join")
    assert "partial_sum" in plan[join_at:] and "partial_count" in plan[join_at:]


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(W.register_row_count(spark, tables))
    assert "ReadSchema: struct<>" in plan
    plan = _plan(W.fire_batch_assign(spark, tables))
    assert "ReadSchema: struct<FOD_ID:bigint,_row:bigint>" in plan


def test_filters_reach_the_scan(spark, tables):
    plan = _plan(WE.weather_rows(spark, tables))
    pushed = plan.split("weather_responses.parquet")[1].split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(run_ts" in pushed and "EqualTo(status,200)" in pushed
