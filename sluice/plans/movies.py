"""Movie catalogue jobs: copy to the sink, rating snapshots per run, compaction.

The source catalogue may hold exact copies, retitled copies and second external
ids of one movie, and the ratings export holds repeated deliveries and one very
hot movie.  The snapshot jobs therefore aggregate the ratings to one row per
movie before any join, and publish a run by replacing that run's folder only.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import fold_case_accents
from sluice.functions.time import as_utc, run_id
from sluice.operators import relational as rel
from sluice.session import fresh_folder
from sluice.sinks.snapshot import read_snapshot, run_folder, snapshot_append, snapshot_replace, snapshot_replace_many
from sluice.sinks.versioned import VersionedTable
from sluice.sinks import fs
from sluice.sources.tables import SCHEMAS, read_table

DEFAULT_RUN = "2024-03-31T23:00:00+00:00"
SCHEDULE_START = "2024-01-01T00:00:00+00:00"
SCHEDULE_END = "2024-04-01T00:00:00+00:00"

SNAPSHOT_SCHEMA = ("id BIGINT, imdb_id STRING, movie_title STRING, avg_rating DOUBLE, "
                   "num_ratings BIGINT, logical_date TIMESTAMP")
SINK_SCHEMA = "imdbId STRING, movieId BIGINT, title STRING"


def hourly_runs(start=SCHEDULE_START, end=SCHEDULE_END) -> list[datetime]:
    """Logical dates of an hourly schedule: every whole hour in ``[start, end)``."""
    t, stop = as_utc(start), as_utc(end)
    out = []
    while t < stop:
        out.append(t)
        t += timedelta(hours=1)
    return out


# --- snapshots ---------------------------------------------------------------

def publish_rating_snapshot(films: DataFrame, ratings: DataFrame, run, target: str) -> None:
    """Replace the run's snapshot rows with the deduplicated per-movie ratings."""
    run = as_utc(run)
    snapshot_replace(rel.rating_snapshot(films, ratings, run), target, run_id(run))


def movie_rating_snapshot(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN,
                          target: str | None = None) -> DataFrame:
    """Flagship job: per movie ``(id, imdbId)`` the average and count of its
    ratings at ``run``, written over that run's earlier snapshot rows.

    Returns the run's rows as read back from the snapshot table.
    """
    target = target or fresh_folder(spark, "movie_ratings")
    films = read_table(spark, tables_dir, "films")
    ratings = read_table(spark, tables_dir, "ratings")
    publish_rating_snapshot(films, ratings, run, target)
    return read_snapshot(spark, target, SNAPSHOT_SCHEMA, run_id(run)).drop("run_id")


def movie_rating_snapshot_racy(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN,
                               target: str | None = None) -> DataFrame:
    """Per stored movie row, appended without deduplicating first.

    This is the form whose counts grow with every stored copy of a movie; it is
    kept because downstream tables were built with it.  Returns this run's rows.
    """
    target = target or fresh_folder(spark, "movie_ratings_appended")
    run = as_utc(run)
    rows = rel.rating_summary(read_table(spark, tables_dir, "films"),
                              read_table(spark, tables_dir, "ratings"), run)
    snapshot_append(rows, target, run_id(run))
    return rows


def movie_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> VersionedTable:
    """The movie table as a versioned table; loaded from the export on first use."""
    table = VersionedTable(root or fresh_folder(spark, "films"), SCHEMAS["films"])
    if table.current_version(spark) is None:
        table.replace(read_table(spark, tables_dir, "films"))
    return table


def compact_movies(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """Rewrite the movie table as its distinct rows: a new version, then its commit."""
    table.replace(rel.distinct_rows(table.read(spark)))
    return table.read(spark)


def films_compact(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Distinct ``(id, imdbId, title)`` rows, replacing the table they were read from."""
    return compact_movies(spark, movie_table(spark, tables_dir, root))


def movie_rating_snapshot_latest_only(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN,
                                      runs=None, target: str | None = None,
                                      films_root: str | None = None) -> DataFrame:
    """Snapshot as the flagship does; for the newest run also compact the movie table.

    ``runs`` are the logical dates the schedule knows (default: every hour of the
    schedule).  A backfilled older run leaves the movie table unchanged.
    """
    run = as_utc(run)
    runs = [as_utc(r) for r in (runs if runs is not None else hourly_runs())]
    table = movie_table(spark, tables_dir, films_root)
    target = target or fresh_folder(spark, "movie_ratings")
    publish_rating_snapshot(table.read(spark), read_table(spark, tables_dir, "ratings"), run, target)
    if not any(r > run for r in runs):
        compact_movies(spark, table)
    return read_snapshot(spark, target, SNAPSHOT_SCHEMA, run_id(run)).drop("run_id")


def films_distinct_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie rows grouped with titles folded for case and accents, with copy counts."""
    films = read_table(spark, tables_dir, "films")
    folded = films.withColumn("title_folded", fold_case_accents("title"))
    return (folded.groupBy("id", "imdbId", "title_folded")
            .agg(F.min("title").alias("title"), F.count(F.lit(1)).alias("copies"))
            .select("id", "imdbId", "title_folded", "title", "copies"))


# --- copy to the sink ----------------------------------------------------------

def movies_for_sink(films: DataFrame) -> DataFrame:
    """Source movie rows renamed by meaning for the sink (``id`` becomes ``movieId``)."""
    return rel.project_rename(films, {"imdbId": "imdbId", "id": "movieId", "title": "title"})


def movie_copy_to_sink(spark: SparkSession, tables_dir: str, truncate: bool = True,
                       sink_root: str | None = None) -> DataFrame:
    """Copy the source movies into the sink table and read the sink back.

    With ``truncate`` the sink is replaced by exactly the source rows; without,
    the rows are added to what it held.  Typed rows go straight to the sink, with
    no text export in between.
    """
    sink = VersionedTable(sink_root or fresh_folder(spark, "movie_sink"), SINK_SCHEMA)
    from sluice.sinks.transfer import table_transfer

    table_transfer(movies_for_sink(read_table(spark, tables_dir, "films")), sink, truncate)
    return sink.read(spark)


def copy_reconcile_counts(spark: SparkSession, tables_dir: str, truncate: bool = True,
                          sink_root: str | None = None) -> DataFrame:
    """Copy the movies, then report source rows, sink rows and their difference."""
    sink = movie_copy_to_sink(spark, tables_dir, truncate, sink_root)
    return rel.reconcile_counts(read_table(spark, tables_dir, "films"), sink)


# --- ratings -----------------------------------------------------------------

RATINGS_TYPED_SCHEMA = "userId BIGINT, movieId BIGINT, rating FLOAT, rated_at TIMESTAMP"


def rating_reject_reason(df: DataFrame):
    """The first reason a rating row cannot be valid, NULL for a valid row."""
    rating = F.col("rating")
    half_step = (rating * 2 == F.round(rating * 2)) & rating.between(0.5, 5.0)
    return (F.when(F.col("movieId").isNull(), "null_movie")
            .when(rating.isNull(), "null_rating")
            .when(~F.coalesce(half_step, F.lit(False)), "bad_rating")
            .when(F.col("timestamp").isNull(), "null_time"))


def ratings_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Typed ratings with timestamps; rejected rows go to ``quarantine`` with a reason."""
    target = target or fresh_folder(spark, "ratings_typed")
    raw = read_table(spark, tables_dir, "ratings")
    reason = rating_reject_reason(raw)
    (raw.where(reason.isNotNull()).withColumn("reason", reason)
        .write.mode("overwrite").parquet(f"{target}/quarantine"))
    (raw.where(reason.isNull())
        .select("userId", "movieId", "rating", F.timestamp_seconds("timestamp").alias("rated_at"))
        .write.mode("overwrite").parquet(f"{target}/ratings"))
    return spark.read.schema(RATINGS_TYPED_SCHEMA).parquet(f"{target}/ratings")


def ratings_latest_per_user_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per (user, movie): the one with the greatest timestamp."""
    ratings = read_table(spark, tables_dir, "ratings")
    latest = (ratings.where(F.col("movieId").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("userId", "movieId")
              .agg(F.max(F.struct("timestamp", "rating")).alias("_last")))
    return latest.select("userId", "movieId", F.timestamp_seconds("_last.timestamp").alias("rated_at"),
                         F.col("_last.rating").alias("rating"))


def ratings_purge_movie(spark: SparkSession, tables_dir: str, movie_ids=(1,)) -> DataFrame:
    """Ratings without those of the given movies; NULL movie ids stay."""
    return rel.filter_by_keys(read_table(spark, tables_dir, "ratings"), "movieId", movie_ids, keep=False)


# --- catch-up ----------------------------------------------------------------

def successful_intervals(dag_runs: DataFrame, dag_id: str) -> DataFrame:
    return (dag_runs.where((F.col("dag_id") == dag_id) & (F.col("state") == "success"))
            .select("data_interval_start", "data_interval_end").distinct())


def at_each_run(rows: DataFrame, starts: list[datetime]) -> DataFrame:
    """All ``rows`` once for every run, with its ``logical_date`` and ``run_id``.

    Each task takes one run and a part of the rows, so a run's rows are together
    without a shuffle of what is by far the largest table of a catch-up.
    """
    # Each run's date and folder id are literals, so no row pays for formatting its run id.
    runs = F.array(*[F.struct(F.lit(s).alias("logical_date"), F.lit(run_id(s)).alias("run_id")) for s in starts])
    one_each = rows.sparkSession.range(0, len(starts), 1, len(starts)).select(F.get(runs, F.col("id")).alias("run"))
    return rows.crossJoin(one_each.select("run.*").hint("shuffle_replicate_nl"))


def movie_snapshot_backfill(spark: SparkSession, tables_dir: str, catchup: bool = True,
                            dag_id: str = "movie_snapshot_hourly", start=SCHEDULE_START,
                            end=SCHEDULE_END, target: str | None = None) -> DataFrame:
    """Snapshots for every hourly run without a successful run (all, or only the latest).

    The snapshot over the tables as they are does not depend on the run, so it
    is computed once and stamped with each missing logical date in one write
    that replaces exactly those runs' folders.
    """
    from sluice.operators.intervals import expected_intervals, missing_intervals

    target = target or fresh_folder(spark, "movie_ratings")
    expected = expected_intervals(spark, start, end, timedelta(hours=1))
    missing = missing_intervals(expected, successful_intervals(read_table(spark, tables_dir, "dag_runs"), dag_id))
    if not catchup:
        latest = max(hourly_runs(start, end))
        missing = missing.where(F.col("data_interval_start") == F.lit(latest))
    # One row per schedule interval at most: bounded by the schedule, not the data.
    starts = sorted(r["data_interval_start"] for r in missing.select("data_interval_start").collect())
    if not starts:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    base = rel.rating_snapshot(read_table(spark, tables_dir, "films"),
                               read_table(spark, tables_dir, "ratings"), None).drop("logical_date")
    # Every run reads the snapshot again, so it is written once; in order of ids it takes less space.
    folder = fresh_folder(spark, "snapshot")
    base.repartitionByRange("id", "imdb_id").sortWithinPartitions("id", "imdb_id").write.parquet(folder)
    snapshot_replace_many(at_each_run(spark.read.schema(base.schema).parquet(folder), [as_utc(s) for s in starts]), target)
    ids = [run_id(s) for s in starts]
    written = set(fs.list_names(spark, target))
    for rid in ids:
        if f"run_id={rid}" not in written:
            # No movie rows at all: the run must still be cleared.
            snapshot_replace(spark.createDataFrame([], SNAPSHOT_SCHEMA), target, rid)
    return (read_snapshot(spark, target, SNAPSHOT_SCHEMA)
            .where(F.col("run_id").isin(ids)).drop("run_id"))


# --- expected results as DuckDB SQL (tables registered as views under their names) ---

RATING_SNAPSHOT_SQL = """
SELECT m.id, m.imdbId AS imdb_id, m.title AS movie_title,
       avg(r.rating)::DOUBLE AS avg_rating, count(r.rating)::BIGINT AS num_ratings,
       TIMESTAMPTZ '2024-03-31 23:00:00+00' AS logical_date
FROM (SELECT id, imdbId, min(title) AS title FROM films GROUP BY id, imdbId) m
LEFT JOIN ratings r ON r.movieId = m.id
GROUP BY m.id, m.imdbId, m.title
"""

RATING_SUMMARY_APPENDED_SQL = """
SELECT f.id, f.imdbId AS imdb_id, f.title AS movie_title,
       avg(r.rating)::DOUBLE AS avg_rating, count(r.rating)::BIGINT AS num_ratings,
       TIMESTAMPTZ '2024-03-31 23:00:00+00' AS logical_date
FROM films f LEFT JOIN ratings r ON r.movieId = f.id
GROUP BY f.id, f.imdbId, f.title
"""

FILMS_DISTINCT_SQL = "SELECT DISTINCT id, imdbId, title FROM films"

FILMS_FOLDED_SQL = """
SELECT id, imdbId, lower(strip_accents(title)) AS title_folded, min(title) AS title,
       count(*)::BIGINT AS copies
FROM films GROUP BY id, imdbId, lower(strip_accents(title))
"""

MOVIE_SINK_SQL = "SELECT imdbId, id AS movieId, title FROM films"

COPY_COUNTS_SQL = """
SELECT count(*)::BIGINT AS source_rows, count(*)::BIGINT AS sink_rows, 0::BIGINT AS difference FROM films
"""

RATINGS_TYPED_SQL = """
SELECT userId, movieId, rating, to_timestamp("timestamp") AS rated_at
FROM ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL
  AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = round(rating * 2)
"""

RATINGS_LATEST_SQL = """
SELECT userId, movieId, to_timestamp("timestamp") AS rated_at, rating
FROM (SELECT *, row_number() OVER (PARTITION BY userId, movieId
                                   ORDER BY "timestamp" DESC, rating DESC NULLS LAST) AS pick
      FROM ratings WHERE movieId IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE pick = 1
"""

RATINGS_PURGED_SQL = "SELECT * FROM ratings WHERE movieId IS NULL OR movieId NOT IN (1)"

RATING_SNAPSHOT_BACKFILL_SQL = """
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-03-31 23:00:00+00',
                                INTERVAL 1 HOUR)) AS t
), missing AS (
  SELECT t FROM hours h
  WHERE NOT EXISTS (SELECT 1 FROM dag_runs d
                    WHERE d.dag_id = 'movie_snapshot_hourly' AND d.state = 'success'
                      AND d.data_interval_start = h.t AND d.data_interval_end = h.t + INTERVAL 1 HOUR)
), snap AS (
  SELECT m.id, m.imdbId AS imdb_id, m.title AS movie_title,
         avg(r.rating)::DOUBLE AS avg_rating, count(r.rating)::BIGINT AS num_ratings
  FROM (SELECT id, imdbId, min(title) AS title FROM films GROUP BY id, imdbId) m
  LEFT JOIN ratings r ON r.movieId = m.id
  GROUP BY m.id, m.imdbId, m.title
)
SELECT snap.*, missing.t AS logical_date FROM snap, missing
"""
