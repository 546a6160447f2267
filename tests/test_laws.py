"""Laws the jobs promise beyond their rows: reruns, appends, catch-up, size independence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import datasets as D
from sluice.plans import movies as M
from sluice.plans import schedules as S
from sluice.plans import weather as WE
from sluice.plans import wildfires as W
from tests.oracle import spark_rows


def test_latest_only_leaves_movies_for_an_older_run(spark, tables, tmp_path):
    root = str(tmp_path / "films")
    before = spark_rows(M.movie_table(spark, tables, root).read(spark))
    M.movie_rating_snapshot_latest_only(spark, tables, run="2024-02-01T00:00:00Z", films_root=root)
    assert spark_rows(M.movie_table(spark, tables, root).read(spark)) == before
    M.movie_rating_snapshot_latest_only(spark, tables, films_root=root)
    after = M.movie_table(spark, tables, root).read(spark)
    assert after.count() == after.distinct().count() < len(before)


def test_copy_truncates_or_appends(spark, tables, tmp_path):
    sink = str(tmp_path / "sink")
    n = M.movies_for_sink(M.read_table(spark, tables, "films")).count()
    assert M.movie_copy_to_sink(spark, tables, sink_root=sink).count() == n
    assert M.movie_copy_to_sink(spark, tables, sink_root=sink).count() == n
    counts = M.copy_reconcile_counts(spark, tables, truncate=False, sink_root=sink).collect()[0]
    assert (counts["source_rows"], counts["sink_rows"], counts["difference"]) == (n, 2 * n, -n)


def test_backfill_without_catchup_and_rerun(spark, tables, tmp_path):
    target = str(tmp_path / "snap")
    latest = M.movie_snapshot_backfill(spark, tables, catchup=False, target=target)
    dates = {r[0] for r in latest.select("logical_date").distinct().collect()}
    assert len(dates) <= 1
    first = spark_rows(M.movie_snapshot_backfill(spark, tables, target=target))
    again = spark_rows(M.movie_snapshot_backfill(spark, tables, target=target))
    assert first == again and len(first) > 0


def test_missed_intervals_without_catchup(spark, tables):
    latest = S.missed_intervals(spark, tables, catchup=False).collect()
    assert len({r["dag_id"] for r in latest}) == len(latest)


def test_counts_per_year_do_not_depend_on_size(spark, tables):
    a = spark_rows(W.wildfire_counts_per_year(spark, tables, size=5_000))
    b = spark_rows(W.wildfire_counts_per_year(spark, tables, size=777))
    assert a == b


def test_dataset_producer_replaces_objects(spark, tables, tmp_path):
    bucket = str(tmp_path / "datasets")
    W.dataset_file_producer(spark, tables, bucket=bucket)
    second = W.dataset_file_producer(spark, tables, bucket=bucket)
    assert second.count() == 5_000
    assert second.groupBy("object_key").count().where("count <> 1000").count() == 0
    assert spark.read.parquet(f"{bucket}/_updates").count() == 2
    # Objects that a shorter run does not write are gone.
    assert W.dataset_file_producer(spark, tables, pages=3, bucket=bucket).count() == 3_000


def test_empty_register_gives_only_the_total(spark, tables):
    empty = W.fires(spark, tables).where(F.lit(False))
    merged = W.merge_count_maps(W.with_counts_json(W.partial_year_counts(W.paged(empty, 10))).select("counts_json"))
    assert [tuple(r) for r in merged.collect()] == [(None, True, 0)]
    assert W.page_plan(empty, 10).count() == 0


def test_column_lists_are_checked(spark, tables):
    assert len(W.fire_columns_select(spark, tables, None).columns) == 12
    assert W.fire_columns_select(spark, tables, ["STATE", "FOD_ID"]).columns == ["STATE", "FOD_ID"]
    with pytest.raises(ValueError):
        W.fire_columns_select(spark, tables, ["FOD_ID", "NOPE"])
    with pytest.raises(ValueError):
        WE.city_columns_read(spark, tables, ["city", "population_2"])


def test_fire_page_past_the_end(spark, tables):
    n = W.fires(spark, tables).count()
    assert W.fire_page(spark, tables, start=n, limit=10).count() == 0
    assert W.fire_page(spark, tables, start=n - 3, limit=10).count() == 3


def test_weather_collection_rerun_and_cleanup(spark, tables, tmp_path):
    bucket = str(tmp_path / "weather")
    first = spark_rows(WE.weather_collection(spark, tables, bucket=bucket))
    second = spark_rows(WE.weather_collection(spark, tables, bucket=bucket))
    assert first == second
    assert os.listdir(os.path.join(bucket, WE.JOB)) == ["2024-01-01T01%3A00%3A00+00%3A00.csv"]


def test_city_csv_rerun_replaces(spark, tables, tmp_path):
    target = str(tmp_path / "cities.csv")
    WE.cities_csv_replace(spark, tables, target)
    assert WE.cities_csv_replace(spark, tables, target).count() == WE.cities(spark, tables).count()


def test_listing_prefix_and_depth(spark, tables):
    everything = D.bucket_listing(spark, tables).count()
    shallow = D.bucket_listing(spark, tables, recursive=False).collect()
    assert all("/" not in r["path"].split("/", 1)[1] for r in shallow)
    assert D.bucket_listing(spark, tables, prefix="counts_per_year_1/").count() <= everything
