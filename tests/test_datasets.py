"""Listing jobs against expected-result SQL, plus the completeness rule on made-up entries."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from sluice.plans import datasets as D
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (D.bucket_listing, D.BUCKET_LISTING_SQL),
    (D.dataset_complete_runs, D.COMPLETE_RUNS_SQL),
    (D.ready_when_all_updated, D.READY_HOURS_SQL),
    (D.ready_consumers, D.READY_CONSUMERS_SQL),
    (D.superseded_objects, D.SUPERSEDED_SQL),
    (D.latest_run_objects, D.LATEST_RUN_SQL),
    (D.run_objects_gathered, D.RUN_OBJECTS_SQL),
    (D.run_pages_pick, D.RUN_PAGES_PICK_SQL),
    (D.run_landing_audit, D.RUN_AUDIT_SQL),
])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("job, sql", [
    (D.bucket_listing, D.BUCKET_LISTING_SQL),
    (D.dataset_complete_runs, D.COMPLETE_RUNS_SQL),
    (D.ready_consumers, D.READY_CONSUMERS_SQL),
    (D.superseded_objects, D.SUPERSEDED_SQL),
    (D.run_objects_gathered, D.RUN_OBJECTS_SQL),
    (D.run_pages_pick, D.RUN_PAGES_PICK_SQL),
    (D.run_landing_audit, D.RUN_AUDIT_SQL),
])
def test_matches_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), duck(odd_tables), sql)


def _entries(spark, rows):
    """Made-up listing entries for the test below."""
    return spark.createDataFrame(rows, "object_id BIGINT, bucket STRING, object_key STRING, size_bytes BIGINT, "
                                       "modified_at TIMESTAMP, producer STRING, run_ts TIMESTAMP, "
                                       "batch_index INT, row_count BIGINT, kind STRING")


def test_partial_run_is_withheld(spark):
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    later = datetime(2024, 1, 1, 0, 5, tzinfo=timezone.utc)
    rows = [(1, "b", "r1/0.csv", 10, t, "p", t, 0, 5, "data"),
            (2, "b", "r1/1.csv", 10, t, "p", t, 1, 5, "data"),
            (3, "b", "p/_r1/_COMPLETE", 0, later, "p", t, None, None, "manifest"),
            (4, "b", "r2/0.csv", 10, t, "p", later, 0, 5, "data"),
            (5, "b", "r1/1.csv", 12, later, "p", t, 1, 6, "data")]
    entries = _entries(spark, rows)
    released = D.current_entries(entries).where("kind = 'data'").join(D.complete_runs(entries), ["producer", "run_ts"])
    got = sorted((r["object_key"], r["size_bytes"]) for r in released.collect())
    assert got == [("r1/0.csv", 10), ("r1/1.csv", 12)]


def test_superseded_objects_by_hand(spark, tmp_path):
    hour = [datetime(2024, 1, 1, h, tzinfo=timezone.utc) for h in range(6)]
    data = lambda i, key, producer, run: (i, "b", key, i, hour[run], producer, hour[run], 0, 1, "data")
    manifest = lambda i, key, producer, run: (i, "b", key, 0, hour[run], producer, hour[run], None, None, "manifest")
    # Made-up listing: "m" writes manifests (run 3 is not complete), "n" never does, "s" has a single complete run.
    rows = [data(1, "m/0", "m", 0), manifest(2, "m/0/done", "m", 0), data(3, "m/1", "m", 1), manifest(4, "m/1/done", "m", 1),
            data(5, "m/2", "m", 2), manifest(6, "m/2/done", "m", 2), data(7, "m/3", "m", 3),
            data(8, "n/0", "n", 0), data(9, "n/1", "n", 1), data(10, "n/2", "n", 2), data(11, "n/fixed", "n", 0), data(12, "n/fixed", "n", 2),
            data(13, "s/0", "s", 0), data(14, "s/1", "s", 1), manifest(15, "s/1/done", "s", 1), data(16, "m/0", "s", 1)]
    _entries(spark, rows).write.parquet(f"{tmp_path}/landed_objects.parquet")
    removed = lambda keep: {r.object_key for r in D.superseded_objects(spark, str(tmp_path), keep).collect()}
    assert removed(1) == {"m/0/done", "m/1", "m/1/done", "n/0", "n/1", "s/0"}
    assert removed(2) == {"m/0/done", "n/0"}
    assert removed(4) == set()
