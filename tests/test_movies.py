"""Movie catalogue jobs against expected-result SQL, plus the snapshot laws."""

from __future__ import annotations

from datetime import datetime, timezone


from sluice.operators import relational as rel
from sluice.plans import movies
from tests.oracle import assert_same, duck


def test_rating_snapshot_matches_sql(spark, tables):
    assert_same(movies.movie_rating_snapshot(spark, tables), duck(tables), movies.RATING_SNAPSHOT_SQL)


def test_racy_snapshot_matches_sql(spark, tables):
    assert_same(movies.movie_rating_snapshot_racy(spark, tables), duck(tables), movies.RATING_SUMMARY_APPENDED_SQL)


def test_latest_only_matches_sql(spark, tables):
    assert_same(movies.movie_rating_snapshot_latest_only(spark, tables), duck(tables), movies.RATING_SNAPSHOT_SQL)


def test_compact_and_fold(spark, tables):
    con = duck(tables)
    assert_same(movies.films_compact(spark, tables), con, movies.FILMS_DISTINCT_SQL)
    assert_same(movies.films_distinct_ci(spark, tables), con, movies.FILMS_FOLDED_SQL)


def test_copy_and_counts(spark, tables):
    con = duck(tables)
    assert_same(movies.movie_copy_to_sink(spark, tables), con, movies.MOVIE_SINK_SQL)
    assert_same(movies.copy_reconcile_counts(spark, tables), con, movies.COPY_COUNTS_SQL)


def test_ratings_jobs(spark, tables):
    con = duck(tables)
    assert_same(movies.ratings_load(spark, tables), con, movies.RATINGS_TYPED_SQL)
    assert_same(movies.ratings_latest_per_user_movie(spark, tables), con, movies.RATINGS_LATEST_SQL)
    assert_same(movies.ratings_purge_movie(spark, tables), con, movies.RATINGS_PURGED_SQL)


def test_backfill_matches_sql(spark, tables):
    assert_same(movies.movie_snapshot_backfill(spark, tables), duck(tables), movies.RATING_SNAPSHOT_BACKFILL_SQL)


def _films(spark, rows):
    """Made-up movie rows for the tests below."""
    return spark.createDataFrame(rows, "id BIGINT, imdbId STRING, title STRING")


def _ratings(spark, rows):
    """Made-up rating rows for the tests below."""
    return spark.createDataFrame(rows, "userId BIGINT, movieId BIGINT, rating FLOAT, timestamp BIGINT")


def test_doubled_movie_counts(spark):
    run = datetime(2024, 1, 1, tzinfo=timezone.utc)
    films = _films(spark, [(1, "tt0000001", "A"), (1, "tt0000001", "A"), (2, "tt0000002", None)])
    ratings = _ratings(spark, [(1, 1, 3.0, 0), (2, 1, 5.0, 0), (3, None, 4.0, 0), (4, 9, 1.0, 0), (5, 1, None, 0)])
    racy = {r["id"]: r for r in rel.rating_summary(films, ratings, run).collect()}
    dedup = {r["id"]: r for r in rel.rating_snapshot(films, ratings, run).collect()}
    assert (racy[1]["avg_rating"], racy[1]["num_ratings"]) == (4.0, 4)
    assert (dedup[1]["avg_rating"], dedup[1]["num_ratings"]) == (4.0, 2)
    assert dedup[2]["avg_rating"] is None and dedup[2]["num_ratings"] == 0


def test_snapshot_replace_is_idempotent_and_isolated(spark, tmp_path):
    from sluice.sinks.snapshot import read_snapshot, snapshot_replace

    target = str(tmp_path / "snap")
    films = _films(spark, [(1, "tt1", "A"), (2, "tt2", "B")])
    ratings = _ratings(spark, [(1, 1, 4.0, 0)])
    r1, r2 = datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 1, 1, 1, tzinfo=timezone.utc)
    movies.publish_rating_snapshot(films, ratings, r1, target)
    movies.publish_rating_snapshot(films, ratings, r2, target)
    movies.publish_rating_snapshot(films, ratings, r2, target)
    rows = read_snapshot(spark, target, movies.SNAPSHOT_SCHEMA)
    assert rows.groupBy("run_id").count().orderBy("run_id").collect() == [
        ("20240101T000000", 2), ("20240101T010000", 2)]
    # An empty result still clears its run and leaves the other run alone.
    snapshot_replace(spark.createDataFrame([], movies.SNAPSHOT_SCHEMA), target, "20240101T010000")
    rows = read_snapshot(spark, target, movies.SNAPSHOT_SCHEMA)
    assert rows.groupBy("run_id").count().collect() == [("20240101T000000", 2)]


def test_compaction_keeps_retitles_and_survives_rereads(spark, tmp_path):
    from sluice.sinks.versioned import VersionedTable

    table = VersionedTable(str(tmp_path / "films"), "id BIGINT, imdbId STRING, title STRING")
    table.replace(_films(spark, [(1, "tt1", "A"), (1, "tt1", "A"), (1, "tt1", "a"), (1, "tt9", "A"),
                                 (2, "tt2", None), (2, "tt2", None)]))
    once = sorted(movies.compact_movies(spark, table).collect(), key=repr)
    twice = sorted(movies.compact_movies(spark, table).collect(), key=repr)
    assert once == twice and len(once) == 4


def test_ratings_quarantine_law(spark, odd_tables, tmp_path):
    target = str(tmp_path / "typed")
    typed = movies.ratings_load(spark, odd_tables, target)
    rejected = spark.read.parquet(f"{target}/quarantine")
    raw = spark.read.parquet(f"{odd_tables}/ratings.parquet")
    assert typed.count() + rejected.count() == raw.count()
    reasons = {r[0] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_movie", "null_rating", "bad_rating", "null_time"}


def test_purge_keeps_null_movie(spark):
    ratings = _ratings(spark, [(1, 1, 4.0, 0), (2, None, 3.0, 0), (3, 2, 1.0, 0)])
    kept = rel.filter_by_keys(ratings, "movieId", [1], keep=False)
    assert sorted(r["userId"] for r in kept.collect()) == [2, 3]
    assert rel.filter_by_keys(ratings, "movieId", [], keep=False).count() == 3


def test_fold_titles(spark):
    films = _films(spark, [(1, "tt1", "Éclair Noir"), (1, "tt1", "ÉCLAIR NOIR"), (1, "tt1", None)])
    from sluice.functions.text import fold_case_accents
    got = sorted((r[0] for r in films.select(fold_case_accents("title")).collect()), key=str)
    assert got == ["eclair noir", "eclair noir", None] or got == [None, "eclair noir", "eclair noir"]


def test_runs_take_the_snapshot_without_a_shuffle(spark, capsys):
    starts = [datetime(2024, 1, 1, hour, tzinfo=timezone.utc) for hour in (3, 4, 9)]
    stamped = movies.at_each_run(spark.range(0, 40, 1, 2).withColumnRenamed("id", "movie"), starts)
    rows = stamped.collect()
    assert len({(r.movie, r.run_id) for r in rows}) == len(rows) == 120
    assert {(r.logical_date.hour, r.run_id) for r in rows} == {(s.hour, movies.run_id(s)) for s in starts}
    stamped.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_backfill_without_movies(spark, tmp_path):
    _films(spark, []).write.parquet(f"{tmp_path}/films.parquet")
    _ratings(spark, [(1, 1, 4.0, 0)]).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([], movies.SCHEMAS["dag_runs"]).write.parquet(f"{tmp_path}/dag_runs.parquet")
    found = movies.movie_snapshot_backfill(spark, str(tmp_path), end="2024-01-01T02:00:00+00:00")
    assert found.count() == 0
