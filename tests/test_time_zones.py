"""Results do not depend on the session time zone: hours, truncation and labels are UTC."""

from __future__ import annotations

import pytest

from sluice.plans import datasets as D
from sluice.plans import movies as M
from sluice.plans import schedules as S
from tests.oracle import spark_rows

JOBS = [S.run_time_labels, S.ratings_blackout_hours, S.manual_run_intervals, S.missed_intervals,
        S.ratings_trailing_window, D.ready_when_all_updated]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", JOBS)
def test_same_rows_in_another_zone(spark, tables, job, request):
    utc = spark_rows(job(spark, tables))
    request.getfixturevalue("new_york")
    assert spark_rows(job(spark, tables)) == utc


def test_backfill_run_folders_in_another_zone(spark, tables, new_york, tmp_path):
    rows = M.movie_snapshot_backfill(spark, tables, target=str(tmp_path / "s"))
    folders = {p.name for p in (tmp_path / "s").iterdir() if p.name.startswith("run_id=")}
    dates = {r[0] for r in rows.select("logical_date").distinct().collect()}
    assert folders and folders == {"run_id=" + d.strftime("%Y%m%dT%H%M%S") for d in dates}
