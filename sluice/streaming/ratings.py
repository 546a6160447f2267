"""Rating streams: closed hourly intervals and per-movie totals kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import relational as rel
from sluice.session import fresh_folder
from sluice.sinks.versioned import VersionedTable
from sluice.sources.tables import read_table, stream_table
from sluice.streaming.common import append_files, run_to_end, stream_identity, versioned_upsert

INTERVAL_SCHEMA = "logical_date TIMESTAMP, interval_end TIMESTAMP, n_rows BIGINT, n_rated BIGINT, avg_rating DOUBLE"
TOTALS_SCHEMA = "id BIGINT, imdb_id STRING, movie_title STRING, avg_rating DOUBLE, num_ratings BIGINT"


def closed_interval_counts(ratings: DataFrame, every: str = "1 hour", lateness: str = "4 days") -> DataFrame:
    """Streaming counts per tumbling interval, emitted once the watermark closes it."""
    events = (ratings.where(F.col("timestamp").isNotNull())
              .select(F.timestamp_seconds("timestamp").alias("ts"), "rating")
              .withWatermark("ts", lateness))
    counts = events.groupBy(F.window("ts", every).alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.avg("rating").alias("avg_rating"))
    return counts.select(F.col("w.start").alias("logical_date"), F.col("w.end").alias("interval_end"),
                         "n_rows", "n_rated", "avg_rating")


def ratings_interval_stream(spark: SparkSession, tables_dir: str, every: str = "1 hour",
                            lateness: str = "4 days", output: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly rating counts from ratings read as a stream; each closed interval is
    appended once.  Rerunning with the same checkpoint resumes without repeats."""
    base = fresh_folder(spark, "ratings_intervals")
    output = output or f"{base}/out"
    checkpoint = checkpoint or f"{base}/_checkpoint"
    append_files(closed_interval_counts(stream_table(spark, tables_dir, "ratings", max_files_per_trigger), every, lateness),
                 output, checkpoint)
    return spark.read.schema(INTERVAL_SCHEMA).parquet(output)


def movie_totals_upsert(spark: SparkSession, films: DataFrame, table: VersionedTable, stream_id: str):
    """``foreachBatch`` body: merge the changed movies' running totals into ``table``.

    The streaming aggregation keeps per-movie sums in its state store and hands
    over only the movies a micro-batch changed.
    """
    movies = rel.dedupe_by_key(films, ["id", "imdbId"], "title")

    def rows_of(changed: DataFrame) -> DataFrame:
        return changed.join(movies, changed["movieId"] == movies["id"]).select(
            "id", F.col("imdbId").alias("imdb_id"), F.col("title").alias("movie_title"),
            (F.col("_sum") / F.col("_n")).alias("avg_rating"), F.col("_n").alias("num_ratings"))

    return versioned_upsert(spark, table, stream_id, ["id", "imdb_id"], rows_of)


def movie_rating_upsert_stream(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-movie rating totals kept current from ratings read as a stream."""
    base = fresh_folder(spark, "movie_totals")
    table = VersionedTable(table_root or f"{base}/table", TOTALS_SCHEMA)
    checkpoint = checkpoint or f"{base}/_checkpoint"
    ratings = stream_table(spark, tables_dir, "ratings", max_files_per_trigger).where(
        F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    totals = rel.rating_sums(ratings)
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(movie_totals_upsert(spark, read_table(spark, tables_dir, "films"), table,
                                                stream_identity(spark, checkpoint))))
    run_to_end(writer)
    return table.read(spark)


# --- expected results as DuckDB SQL (tables registered as views under their names) ---

MOVIE_TOTALS_SQL = """
SELECT m.id, m.imdbId AS imdb_id, m.title AS movie_title,
       avg(r.rating)::DOUBLE AS avg_rating, count(r.rating)::BIGINT AS num_ratings
FROM (SELECT id, imdbId, min(title) AS title FROM films GROUP BY id, imdbId) m
JOIN ratings r ON r.movieId = m.id AND r.rating IS NOT NULL
GROUP BY m.id, m.imdbId, m.title
"""
