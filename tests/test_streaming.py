"""Streaming jobs: final results equal the batch results, and restarts add nothing."""

from __future__ import annotations

import pytest

from sluice.plans import schedules, sensors
from sluice.streaming import datasets as SD
from sluice.streaming import ratings as SR
from sluice.streaming import sensors as SS
from sluice.streaming import weather as SW
from tests.oracle import assert_same, duck, spark_rows


def test_interval_stream_equals_batch_for_closed_intervals(spark, tables, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streamed = SR.ratings_interval_stream(spark, tables, output=out, checkpoint=ckpt)
    batch = schedules.ratings_per_interval(spark, tables)
    got = spark_rows(streamed)
    want = {r for r in spark_rows(batch)}
    assert got and all(r in want for r in got)
    max_ts = spark.read.parquet(f"{tables}/ratings.parquet").agg({"timestamp": "max"}).collect()[0][0]
    closed = [r for r in want if r[1] <= _iso(max_ts - 4 * 86400)]
    assert len({r[0] for r in got}) == len(got) and set(closed) <= set(got)
    again = SR.ratings_interval_stream(spark, tables, output=out, checkpoint=ckpt)
    assert again.count() == len(got)


def _iso(epoch: int) -> str:
    from datetime import datetime, timezone

    return datetime.fromtimestamp(epoch, tz=timezone.utc).replace(tzinfo=None).isoformat()


def test_upsert_streams_match_sql(spark, tables):
    con = duck(tables)
    assert_same(SR.movie_rating_upsert_stream(spark, tables), con, SR.MOVIE_TOTALS_SQL)
    assert_same(SW.weather_latest_stream(spark, tables), con, SW.WEATHER_LATEST_SQL)


def test_upsert_restart_counts_nothing_twice(spark, tables, tmp_path):
    root, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = spark_rows(SR.movie_rating_upsert_stream(spark, tables, table_root=root, checkpoint=ckpt))
    second = spark_rows(SR.movie_rating_upsert_stream(spark, tables, table_root=root, checkpoint=ckpt))
    assert first == second


def test_consumer_handles_each_entry_once(spark, tables, tmp_path):
    out, ckpt = str(tmp_path / "handled"), str(tmp_path / "ckpt")
    con = duck(tables)
    assert_same(SD.dataset_triggered_consumer(spark, tables, output=out, checkpoint=ckpt), con, SD.CONSUMER_SQL)
    assert_same(SD.dataset_triggered_consumer(spark, tables, output=out, checkpoint=ckpt), con, SD.CONSUMER_SQL)


def test_sensor_stream_agrees_with_batch(spark, tables, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streamed = spark_rows(SS.status_sensor_stream(spark, tables, output=out, checkpoint=ckpt))
    batch = set(spark_rows(sensors.status_sensor_wait(spark, tables)))
    assert streamed and all(r in batch for r in streamed)
    assert len({r[0] for r in streamed}) == len(streamed)
    again = SS.status_sensor_stream(spark, tables, output=out, checkpoint=ckpt)
    assert again.count() == len(streamed)


@pytest.mark.parametrize("stream", [SR.movie_rating_upsert_stream, SW.weather_latest_stream])
def test_upsert_resumes_after_a_crash_and_on_a_new_checkpoint(spark, tables, tmp_path, stream):
    root, ckpt = str(tmp_path / "table"), tmp_path / "ckpt"
    first = spark_rows(stream(spark, tables, table_root=root, checkpoint=str(ckpt)))
    # As after a crash between the table's commit and the checkpoint's.
    last = max((p for p in (ckpt / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (ckpt / "commits" / f".{last.name}.crc").unlink(missing_ok=True)
    assert spark_rows(stream(spark, tables, table_root=root, checkpoint=str(ckpt))) == first
    # A new stream's batches have the same numbers, but are no replays.
    from sluice.sinks.versioned import VersionedTable

    table = VersionedTable(root, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream(spark, tables, table_root=root, checkpoint=str(ckpt)).schema))
    table.replace(table.read(spark).where("false"))
    assert spark_rows(stream(spark, tables, table_root=root, checkpoint=str(tmp_path / "other"))) == first


def test_a_stream_leaves_few_versions(spark, tmp_path):
    from sluice.sinks.versioned import VersionedTable
    from sluice.streaming.common import VERSIONS_KEPT

    table = VersionedTable(str(tmp_path / "t"), SR.TOTALS_SCHEMA)
    films = spark.createDataFrame([(1, "tt1", "A")], "id BIGINT, imdbId STRING, title STRING")
    upsert = SR.movie_totals_upsert(spark, films, table, "s")
    for batch in range(VERSIONS_KEPT + 3):
        upsert(spark.createDataFrame([(1, 8.0 * (batch + 1), 2)], "movieId BIGINT, _sum DOUBLE, _n BIGINT"), batch)
    assert len([p for p in (tmp_path / "t").iterdir() if p.name.startswith("v=")]) == VERSIONS_KEPT
    assert [(r["avg_rating"], r["num_ratings"]) for r in table.read(spark).collect()] == [(4.0 * (VERSIONS_KEPT + 3), 2)]


def test_a_finished_sensor_run_is_not_emitted_again(spark, tmp_path):
    # Made-up polls, one file per batch: run 1 fails and succeeds three hours later; run 2 moves the time on.
    folder, files = tmp_path / "polls", [[(1, 0.0, 500)], [(2, 4000.0, 200)], [(2, 8000.0, 200)], [(1, 10_800.0, 200)], [(2, 20_000.0, 200)]]
    schema = "poll_id BIGINT, run_id BIGINT, poke INT, timestamp DOUBLE, status_code INT, json_response STRING"
    for number, polls in enumerate(files):
        rows = [(number, run, number, 1.7e9 + at, code, None) for run, at, code in polls]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/status_polls.parquet")
    out = SS.status_sensor_stream(spark, str(folder), output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), max_files_per_trigger=1)
    assert sorted((r.run_id, r.succeeded) for r in out.collect()) == [(1, False), (2, True)]
