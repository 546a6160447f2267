"""Rating counts per schedule interval, run intervals and run labels.

Each schedule shape of the hourly jobs -- tumbling hourly or 5-minute
intervals, a trailing 3 of every 5 minutes, hourly with an afternoon gap, and
manual triggers -- is applied to the ratings (or the run log) as labels and
one aggregation, so every interval of a quarter is computed in one job.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import as_utc, format_run_time
from sluice.operators import intervals as iv
from sluice.sources.tables import read_table

SCHEDULE_START = "2024-01-01T00:00:00+00:00"
SCHEDULE_END = "2024-04-01T00:00:00+00:00"
FIRST_DAY_END = "2024-01-02T00:00:00+00:00"


def _rating_aggs():
    return [F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
            F.avg("rating").alias("avg_rating")]


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = read_table(spark, tables_dir, "ratings")
    return ratings.select(F.timestamp_seconds("timestamp").alias("ts"), "rating")


def ratings_per_interval(spark: SparkSession, tables_dir: str, every: timedelta = timedelta(hours=1)) -> DataFrame:
    """Rating rows, rated rows and mean rating per tumbling interval."""
    return iv.interval_aggregate(_rated(spark, tables_dir), "ts", every, _rating_aggs())


def ratings_trailing_window(spark: SparkSession, tables_dir: str, every: timedelta = timedelta(minutes=5),
                            lookback: timedelta = timedelta(minutes=3)) -> DataFrame:
    """Rating counts of the trailing ``lookback`` before each tick of ``every``."""
    return iv.trailing_interval(_rated(spark, tables_dir), "ts", every, lookback, _rating_aggs())


def ratings_blackout_hours(spark: SparkSession, tables_dir: str, start=None, end=None,
                           gap: tuple[int, int] = iv.BLACKOUT_GAP) -> DataFrame:
    """Hourly rating counts with no interval for the afternoon gap hours."""
    return iv.blackout_intervals(_rated(spark, tables_dir), "ts", _rating_aggs(), start, end, gap)


def manual_run_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data interval of each manual run, inferred from its trigger time."""
    runs = read_table(spark, tables_dir, "dag_runs").where(F.col("run_type") == "manual")
    start = iv.adhoc_interval_start(F.col("logical_date"))
    return runs.select("run_pk", "dag_id", F.col("logical_date").alias("trigger"),
                       start.alias("interval_start"),
                       (start + F.expr("INTERVAL 1 HOUR")).alias("interval_end"))


def schedule_intervals(spark: SparkSession) -> DataFrame:
    """Expected intervals of the six schedules the run log covers."""
    hour, five = timedelta(hours=1), timedelta(minutes=5)
    parts = []
    for dag in ("movie_snapshot_hourly", "fire_counts_hourly", "weather_hourly"):
        parts.append(iv.expected_intervals(spark, SCHEDULE_START, SCHEDULE_END, hour)
                     .withColumn("dag_id", F.lit(dag)))
    parts.append(iv.expected_intervals(spark, SCHEDULE_START, FIRST_DAY_END, five)
                 .withColumn("dag_id", F.lit("every_5_minutes")))
    parts.append(iv.expected_intervals(spark, SCHEDULE_START, FIRST_DAY_END, five, lookback=timedelta(minutes=3))
                 .withColumn("dag_id", F.lit("trailing_3_of_5")))
    blackout = iv.expected_intervals(spark, SCHEDULE_START, SCHEDULE_END, hour,
                                     hours_filter=~iv.in_blackout(F.col("data_interval_start")))
    parts.append(blackout.withColumn("dag_id", F.lit("blackout_hourly")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missed_intervals(spark: SparkSession, tables_dir: str, catchup: bool = True) -> DataFrame:
    """Each schedule's intervals without a successful run; only the latest without catch-up."""
    expected = schedule_intervals(spark)
    done = (read_table(spark, tables_dir, "dag_runs").where(F.col("state") == "success")
            .select("dag_id", "data_interval_start", "data_interval_end").distinct())
    if not catchup:
        latest = expected.groupBy("dag_id").agg(F.max("data_interval_start").alias("data_interval_start"))
        expected = expected.join(latest, ["dag_id", "data_interval_start"], "left_semi")
    missing = expected.join(done, ["dag_id", "data_interval_start", "data_interval_end"], "left_anti")
    return missing.select("dag_id", "data_interval_start", "data_interval_end",
                          F.col("data_interval_start").alias("logical_date"))


def dag_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schedule: runs by state and type, runs logged twice, and the mean and
    longest duration of finished runs -- how reliably each schedule keeps up."""
    runs = read_table(spark, tables_dir, "dag_runs")
    duration = F.unix_micros("end_date") / F.lit(1e6) - F.unix_micros("start_date") / F.lit(1e6)
    per_dag = runs.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("state") == "success", F.lit(1))).alias("succeeded"),
        F.count(F.when(F.col("state") == "failed", F.lit(1))).alias("failed"),
        F.count(F.when(F.col("state").isin("running", "queued"), F.lit(1))).alias("unfinished"),
        F.count(F.when(F.col("run_type") == "manual", F.lit(1))).alias("manual"),
        (F.count(F.lit(1)) - F.count_distinct("run_id")).alias("repeated_run_ids"),
        F.avg(duration).alias("avg_duration_s"),
        F.max(duration).alias("max_duration_s"))
    return per_dag


def run_time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO, compact and plain text of each run's logical date."""
    runs = read_table(spark, tables_dir, "dag_runs")
    return runs.select("run_pk", format_run_time("logical_date", "iso").alias("iso"),
                       format_run_time("logical_date", "nodash").alias("ts_nodash"),
                       format_run_time("logical_date", "plain").alias("plain"))


# --- expected results as DuckDB SQL (tables registered as views under their names) ---

RATINGS_HOURLY_SQL = """
SELECT to_timestamp("timestamp" - "timestamp" % 3600) AS logical_date,
       to_timestamp("timestamp" - "timestamp" % 3600 + 3600) AS interval_end,
       count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated, avg(rating)::DOUBLE AS avg_rating
FROM ratings WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

RATINGS_TRAILING_SQL = """
SELECT to_timestamp(tick - 180) AS logical_date, to_timestamp(tick) AS interval_end,
       count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated, avg(rating)::DOUBLE AS avg_rating
FROM (SELECT *, "timestamp" - "timestamp" % 300 + 300 AS tick FROM ratings WHERE "timestamp" IS NOT NULL)
WHERE "timestamp" >= tick - 180
GROUP BY tick
"""

RATINGS_BLACKOUT_SQL = """
SELECT to_timestamp("timestamp" - "timestamp" % 3600) AS logical_date,
       to_timestamp("timestamp" - "timestamp" % 3600 + 3600) AS interval_end,
       count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated, avg(rating)::DOUBLE AS avg_rating
FROM ratings
WHERE "timestamp" IS NOT NULL AND (("timestamp" % 86400) // 3600) NOT IN (13, 14, 15, 16)
GROUP BY 1, 2
"""

MANUAL_INTERVALS_SQL = """
SELECT run_pk, dag_id, logical_date AS "trigger",
       CASE WHEN hour(logical_date) BETWEEN 12 AND 17
            THEN logical_date - to_hours(hour(logical_date) - 12)
            ELSE logical_date - INTERVAL 1 HOUR END AS interval_start,
       CASE WHEN hour(logical_date) BETWEEN 12 AND 17
            THEN logical_date - to_hours(hour(logical_date) - 12)
            ELSE logical_date - INTERVAL 1 HOUR END + INTERVAL 1 HOUR AS interval_end
FROM dag_runs WHERE run_type = 'manual'
"""

MISSED_INTERVALS_SQL = """
WITH expected AS (
  SELECT d.dag_id, t AS s, t + INTERVAL 1 HOUR AS e
  FROM (VALUES ('movie_snapshot_hourly'), ('fire_counts_hourly'), ('weather_hourly')) d(dag_id),
       unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-03-31 23:00:00+00',
                              INTERVAL 1 HOUR)) g(t)
  UNION ALL
  SELECT 'every_5_minutes', t, t + INTERVAL 5 MINUTE
  FROM unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-01-01 23:55:00+00',
                              INTERVAL 5 MINUTE)) g(t)
  UNION ALL
  SELECT 'trailing_3_of_5', t - INTERVAL 3 MINUTE, t
  FROM unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:05:00+00', TIMESTAMPTZ '2024-01-02 00:00:00+00',
                              INTERVAL 5 MINUTE)) g(t)
  UNION ALL
  SELECT 'blackout_hourly', t, t + INTERVAL 1 HOUR
  FROM unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-03-31 23:00:00+00',
                              INTERVAL 1 HOUR)) g(t)
  WHERE hour(t) NOT IN (13, 14, 15, 16)
)
SELECT dag_id, s AS data_interval_start, e AS data_interval_end, s AS logical_date
FROM expected x
WHERE NOT EXISTS (SELECT 1 FROM dag_runs r WHERE r.dag_id = x.dag_id AND r.state = 'success'
                  AND r.data_interval_start = x.s AND r.data_interval_end = x.e)
"""

RUN_LABELS_SQL = """
SELECT run_pk,
       strftime(logical_date, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(logical_date) % 1000000 <> 0 THEN strftime(logical_date, '.%f') ELSE '' END
         || '+00:00' AS iso,
       strftime(logical_date, '%Y%m%dT%H%M%S') AS ts_nodash,
       strftime(logical_date, '%Y-%m-%d %H:%M:%S')
         || CASE WHEN epoch_us(logical_date) % 1000000 <> 0 THEN strftime(logical_date, '.%f') ELSE '' END AS plain
FROM dag_runs
"""

DAG_SUMMARY_SQL = """
SELECT dag_id, count(*) AS runs, count(*) FILTER (WHERE state = 'success') AS succeeded,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state IN ('running', 'queued')) AS unfinished,
       count(*) FILTER (WHERE run_type = 'manual') AS manual,
       count(*) - count(DISTINCT run_id) AS repeated_run_ids,
       avg(epoch_us(end_date) / 1e6 - epoch_us(start_date) / 1e6) AS avg_duration_s,
       max(epoch_us(end_date) / 1e6 - epoch_us(start_date) / 1e6) AS max_duration_s
FROM dag_runs GROUP BY dag_id
"""
