"""Streams fed in several micro-batches: state, watermarks and upserts across batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import schedules, sensors
from sluice.streaming import datasets as SD
from sluice.streaming import ratings as SR
from sluice.streaming import sensors as SS
from sluice.streaming import weather as SW
from sluice.streaming.common import VERSIONS_KEPT
from tests.oracle import assert_same, duck, spark_rows

PARTS = 4


@pytest.fixture(scope="module")
def split_tables(spark, tables, tmp_path_factory):
    """The tables, with the streamed ones stored as folders of files in row order.

    Each part is written by its own job, so the parts' modification times keep
    the row order and the stream reads them oldest first.
    """
    root = str(tmp_path_factory.mktemp("split"))
    for name in ("films", "world_cities"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    for name in ("ratings", "status_polls", "weather_responses", "landed_objects"):
        df = spark.read.parquet(f"{tables}/{name}.parquet").coalesce(1).withColumn("_k", F.monotonically_increasing_id())
        n = df.count()
        for i in range(PARTS):
            lo, hi = i * n // PARTS, (i + 1) * n // PARTS
            (df.where((F.col("_k") >= lo) & (F.col("_k") < hi)).drop("_k").coalesce(1)
             .write.mode("append").parquet(f"{root}/{name}.parquet"))
    return root


def test_interval_stream_over_batches(spark, tables, split_tables, tmp_path):
    streamed = SR.ratings_interval_stream(spark, split_tables, output=str(tmp_path / "o"),
                                          checkpoint=str(tmp_path / "c"), max_files_per_trigger=1)
    want = set(spark_rows(schedules.ratings_per_interval(spark, tables)))
    got = spark_rows(streamed)
    assert got and all(r in want for r in got)
    assert len({r[0] for r in got}) == len(got)


def test_upserts_over_batches(spark, tables, split_tables, tmp_path):
    con = duck(tables)
    movies = SR.movie_rating_upsert_stream(spark, split_tables, table_root=str(tmp_path / "m"),
                                           checkpoint=str(tmp_path / "mc"), max_files_per_trigger=1)
    assert_same(movies, con, SR.MOVIE_TOTALS_SQL)
    weather = SW.weather_latest_stream(spark, split_tables, table_root=str(tmp_path / "w"),
                                       checkpoint=str(tmp_path / "wc"), max_files_per_trigger=1)
    assert_same(weather, con, SW.WEATHER_LATEST_SQL)
    versions = [n for n in os.listdir(tmp_path / "m") if n.startswith("v=")]
    assert len(versions) == min(PARTS, VERSIONS_KEPT)


def test_sensor_stream_over_batches(spark, tables, split_tables, tmp_path):
    streamed = spark_rows(SS.status_sensor_stream(spark, split_tables, output=str(tmp_path / "o"),
                                                  checkpoint=str(tmp_path / "c"), max_files_per_trigger=1))
    batch = set(spark_rows(sensors.status_sensor_wait(spark, tables)))
    assert streamed and all(r in batch for r in streamed)
    assert len({r[0] for r in streamed}) == len(streamed)


def test_consumer_over_batches(spark, tables, split_tables, tmp_path):
    out = SD.dataset_triggered_consumer(spark, split_tables, output=str(tmp_path / "o"),
                                        checkpoint=str(tmp_path / "c"), max_files_per_trigger=1)
    assert_same(out, duck(tables), SD.CONSUMER_SQL)
    assert len(os.listdir(tmp_path / "o")) >= PARTS


def test_runs_are_released_once_after_their_manifest(spark, tables, split_tables, tmp_path):
    from sluice.plans import datasets as D

    released = SD.complete_runs_stream(spark, split_tables, output=str(tmp_path / "o"),
                                       checkpoint=str(tmp_path / "c"), max_files_per_trigger=1)
    rows = released.collect()
    runs = {(r["producer"], r["run_ts"]) for r in rows}
    complete = {(r["producer"], r["run_ts"]) for r in D.complete_runs(D.listing(spark, tables)).collect()}
    assert runs and runs <= complete
    assert len(rows) == len({(r["producer"], r["run_ts"], r["object_key"]) for r in rows})
    # Runs whose keys belong to them alone release exactly the batch job's objects.
    batch = D.dataset_complete_runs(spark, tables).where(F.col("producer").startswith("counts_per_year"))
    want = {}
    for r in batch.collect():
        want.setdefault((r["producer"], r["run_ts"]), set()).add(r["object_key"])
    for run in runs:
        if run in want:
            assert {r["object_key"] for r in rows if (r["producer"], r["run_ts"]) == run} == want[run]
    again = SD.complete_runs_stream(spark, split_tables, output=str(tmp_path / "o"),
                                    checkpoint=str(tmp_path / "c"), max_files_per_trigger=1)
    assert again.count() == len(rows)
