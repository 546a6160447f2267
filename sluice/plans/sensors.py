"""Sensor polls of a status endpoint: classification and the first success per run.

A sensor run pokes every few seconds until it sees a success or gives up after
a timeout.  Given the table of pokes, the outcome of every run is one grouped
aggregation: the earliest success wins if it lies within the timeout of the
run's first poke.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import epoch_to_timestamp
from sluice.operators.relational import classify_status
from sluice.sources.tables import read_table

PAYLOAD_SCHEMA = "code INT, description STRING"
OUTCOME_SCHEMA = ("run_id BIGINT, succeeded BOOLEAN, code INT, description STRING, "
                  "success_at TIMESTAMP, waited_s DOUBLE")


def polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_polls")


def status_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poll flagged ok for codes 200 to 208, payload kept only for successes."""
    ok = classify_status("status_code")
    return polls(spark, tables_dir).select(
        "poll_id", "run_id", "status_code", ok.alias("ok"),
        F.when(ok, F.col("json_response")).alias("payload"),
        epoch_to_timestamp("timestamp").alias("polled_at"))


def sensor_outcomes(df: DataFrame, timeout: float = 600.0) -> DataFrame:
    """First success within ``timeout`` seconds of each run's first poke.

    One aggregation per run: the least poll time and the earliest success
    (ties: lowest poke, then lowest poll id).  If even the earliest success is
    past the deadline, no success lies within it, so the run timed out.
    Arrival order and repeated deliveries do not change the result.
    """
    ok = classify_status("status_code")
    best = F.min(F.when(ok, F.struct("timestamp", "poke", "poll_id", "json_response"))).alias("_s")
    per_run = df.groupBy("run_id").agg(F.min("timestamp").alias("_first"), best)
    succeeded = F.coalesce(F.col("_s.timestamp") <= F.col("_first") + F.lit(float(timeout)), F.lit(False))
    payload = F.from_json(F.col("_s.json_response"), PAYLOAD_SCHEMA)
    return per_run.select(
        "run_id", succeeded.alias("succeeded"),
        F.when(succeeded, payload["code"]).alias("code"),
        F.when(succeeded, payload["description"]).alias("description"),
        F.when(succeeded, epoch_to_timestamp(F.col("_s.timestamp"))).alias("success_at"),
        F.when(succeeded, F.col("_s.timestamp") - F.col("_first")).alias("waited_s"))


def status_sensor_wait(spark: SparkSession, tables_dir: str, timeout: float = 600.0) -> DataFrame:
    """For each sensor run, its first success within the timeout, or a timeout."""
    return sensor_outcomes(polls(spark, tables_dir), timeout)


# --- expected results as DuckDB SQL (tables registered as views under their names) ---

STATUS_CLASSIFY_SQL = """
SELECT poll_id, run_id, status_code, status_code BETWEEN 200 AND 208 AS ok,
       CASE WHEN status_code BETWEEN 200 AND 208 THEN json_response END AS payload,
       make_timestamptz(CAST(round("timestamp" * 1000000) AS BIGINT)) AS polled_at
FROM status_polls
"""

SENSOR_WAIT_SQL = """
WITH firsts AS (SELECT run_id, min("timestamp") AS first FROM status_polls GROUP BY run_id),
wins AS (
  SELECT * FROM (
    SELECT p.*, f.first, row_number() OVER (PARTITION BY p.run_id ORDER BY p."timestamp", p.poke, p.poll_id) AS k
    FROM status_polls p JOIN firsts f USING (run_id)
    WHERE p.status_code BETWEEN 200 AND 208 AND p."timestamp" <= f.first + 600)
  WHERE k = 1)
SELECT f.run_id, w.run_id IS NOT NULL AS succeeded,
       CAST(json_extract(w.json_response, '$.code') AS INT) AS code,
       json_extract_string(w.json_response, '$.description') AS description,
       make_timestamptz(CAST(round(w."timestamp" * 1000000) AS BIGINT)) AS success_at,
       w."timestamp" - w.first AS waited_s
FROM firsts f LEFT JOIN wins w USING (run_id)
"""
