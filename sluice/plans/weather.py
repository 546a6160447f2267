"""Weather enrichment of the city list: lookups, flattening, staging and publication.

Recorded answers (one row per HTTP attempt) are reduced to one answer per
city and run, flattened from JSON into columns, staged per batch and published
as one CSV per run.  The live variant sends the requests itself through
:mod:`sluice.operators.http`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import keys as K
from sluice.functions.json import flatten_weather
from sluice.functions.time import as_utc, run_iso
from sluice.operators import paging
from sluice.operators import relational as rel
from sluice.operators.http import HttpClient, RetryPolicy, http_lookup
from sluice.session import fresh_folder
from sluice.sinks import files as sinks
from sluice.sinks import fs
from sluice.sources import files as sources
from sluice.sources.tables import CITY_READ_COLUMNS, SCHEMAS, read_table

DEFAULT_RUN = "2024-01-01T01:00:00+00:00"
JOB = "weather_publish"
WEATHER_API = "http://api.invalid/data/2.5/weather"

FLAT_COLUMNS = ["weather_descr", "weather", "temp", "feels_like", "wind_speed", "lat", "lng"]
OUTPUT_SCHEMA = ("city_id BIGINT, city STRING, country STRING, iso3 STRING, weather_descr STRING, weather STRING, "
                 "temp DOUBLE, feels_like DOUBLE, wind_speed DOUBLE, lat DOUBLE, lng DOUBLE, timestamp TIMESTAMP")
CITY_RECORD = "struct<city_ascii:string,lat:double,lng:double,country:string,iso2:string,iso3:string>"


def cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "world_cities")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_responses")


def first_success(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the status-200 answer with the lowest attempt, then lowest response id."""
    best = F.min(F.struct("attempt", "response_id", "body", "requested_at")).alias("_a")
    return (answers.where(F.col("status") == 200).groupBy(*keys).agg(best)
            .select(*keys, "_a.attempt", "_a.response_id", "_a.body", "_a.requested_at"))


def flatten(df: DataFrame, body: str = "body") -> DataFrame:
    fields = flatten_weather(body)
    return df.withColumns(fields)


def weather_rows(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN) -> DataFrame:
    """One flattened row per city of the run that has a successful answer."""
    run = as_utc(run)
    answers = first_success(responses(spark, tables_dir).where(F.col("run_ts") == F.lit(run)), ["city_id"])
    joined = answers.join(cities(spark, tables_dir).select("id", "city_ascii", "country", "iso3"),
                          answers["city_id"] == F.col("id"))
    return flatten(joined).select("city_id", F.col("city_ascii").alias("city"), "country", "iso3",
                                  *FLAT_COLUMNS, F.col("requested_at").alias("timestamp"))


def stage_rows(rows: DataFrame, folder: str, size: int = 5) -> None:
    """Stage the rows as one column-oriented JSON part per batch of ``size`` in city order."""
    batched = paging.assign_batches(rows, "city_id", size)
    sinks.json_stage(batched, folder, "batch", "position")


def weather_collection(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN, job: str = JOB,
                       bucket: str | None = None) -> DataFrame:
    """Flatten a run's answers, stage them per batch, publish one CSV for the run.

    The CSV's key is ``{job}/{run as ISO time}.csv`` (stored with ``:`` as
    ``%3A``, see :func:`sluice.functions.keys.storage_path`); a rerun replaces it.  The staged
    parts are removed after publication, also when it fails.  Returns the published rows.
    """
    bucket = bucket or fresh_folder(spark, "weatherdata")
    staging = fresh_folder(spark, "staging")
    target = f"{bucket}/{K.storage_path(K.publish_key(job, run_iso(as_utc(run))))}"
    try:
        stage_rows(weather_rows(spark, tables_dir, run), staging)
        sinks.csv_consolidate(sources.json_parts_scan(spark, staging, OUTPUT_SCHEMA), target)
    finally:
        fs.remove_own(spark, staging)
    return sources.read_csv(spark, target, OUTPUT_SCHEMA)


def weather_batch_zip(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN, size: int = 5) -> DataFrame:
    """Pair the city at each position of a batch with the answer at the same position.

    A batch's answer list skips cities without a success, so it can be shorter;
    positions past the shorter side are dropped, never padded.
    """
    run = as_utc(run)
    in_run = responses(spark, tables_dir).where(F.col("run_ts") == F.lit(run))
    requested = cities(spark, tables_dir).join(in_run.select(F.col("city_id").alias("id")).distinct(), "id", "left_semi")
    city_side = paging.assign_batches(requested, "id", size).select("batch", "id", "city_ascii", "country", "iso3")
    answers = first_success(in_run, ["city_id"])
    answer_side = (city_side.select("batch", F.col("id").alias("city_id"))
                   .join(answers, "city_id").select("batch", "city_id", "body"))
    paired = rel.zip_join(city_side, flatten(answer_side), "batch", "id", "city_id")
    return paired.select("batch", "pos", F.col("city_ascii").alias("city"), "country", "iso3", *FLAT_COLUMNS)


def weather_fetch_outcome(spark: SparkSession, tables_dir: str, attempts: int = 3) -> DataFrame:
    """Per request (city, run): success at the lowest 2xx try, else the highest try.

    Two aggregation levels, both with map-side partial aggregation: repeated
    answers to one attempt collapse before the first shuffle, so even a request
    answered very many times moves a handful of rows.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    tries = responses(spark, tables_dir).where(F.col("attempt") <= attempts)
    per_try = (tries.groupBy("city_id", "run_ts", "attempt")
               .agg(F.min(F.struct("response_id", "status", "body")).alias("_t"))
               .select("city_id", "run_ts", "attempt", "_t.status", "_t.body"))
    ok = F.col("status").between(200, 299)
    outcome = per_try.groupBy("city_id", "run_ts").agg(
        F.min(F.when(ok, F.struct("attempt", "status", "body"))).alias("_ok"),
        F.max(F.struct("attempt", "status", "body")).alias("_last"))
    chosen = F.coalesce(F.col("_ok"), F.col("_last"))
    return outcome.select(
        "city_id", "run_ts", F.col("_ok").isNotNull().alias("ok"),
        chosen["status"].alias("status"), chosen["body"].alias("body"),
        chosen["attempt"].alias("attempts_used"),
        F.when(F.col("_ok").isNull(), F.concat(F.lit("HTTP "), chosen["status"].cast("string"))).alias("error"))


def live_weather_lookup(spark: SparkSession, tables_dir: str, n: int = 25, seed: int | None = None,
                        client: HttpClient | None = None, api: str = WEATHER_API) -> DataFrame:
    """Sample cities, send one weather request per city, attach and flatten each answer.

    The service key belongs in the client's headers, not in the URL or a
    column.  Requests that fail after all retries keep their error.
    """
    client = client or HttpClient(policy=RetryPolicy(attempts=3, delay=0.2, timeout=5.0), concurrency=5)
    sample = paging.sample_exact(cities(spark, tables_dir), n, "id", seed)
    url = K.request_url(api, "", [("lat", F.col("lat")), ("lon", F.col("lng"))])
    fetched = http_lookup(sample.select("id", "city_ascii", "country", "iso3", "lat", "lng"), url, client)
    fields = flatten_weather(F.when(F.col("status") == 200, F.col("response")))
    return fetched.select(F.col("id").alias("city_id"), F.col("city_ascii").alias("city"), "country", "iso3",
                          "status", "attempts", "error",
                          *[fields[c].alias(c) for c in FLAT_COLUMNS])


def weather_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly run: cities asked, cities answered, attempts, failures by kind,
    repeated answers and late requests -- the lookup's health over time."""
    rows = responses(spark, tables_dir)
    ok = F.col("status") == 200
    per_run = rows.groupBy("run_ts").agg(
        F.count_distinct("city_id").alias("cities"),
        F.count_distinct(F.when(ok, F.col("city_id"))).alias("cities_answered"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~ok, F.lit(1))).alias("failed_attempts"),
        F.count(F.when(F.col("status") == 429, F.lit(1))).alias("throttled"),
        F.count(F.when(F.col("status") >= 500, F.lit(1))).alias("server_errors"),
        F.count(F.when(F.col("requested_at") >= F.col("run_ts") + F.expr("INTERVAL 1 HOUR"), F.lit(1)))
        .alias("late_requests"))
    repeats = (rows.groupBy("run_ts", "city_id", "attempt", "body").agg(F.count(F.lit(1)).alias("_k"))
               .groupBy("run_ts").agg(F.sum(F.col("_k") - 1).cast("bigint").alias("repeated_answers")))
    return per_run.join(repeats, "run_ts")


# --- the city list -----------------------------------------------------------------

def city_columns_read(spark: SparkSession, tables_dir: str,
                      columns: Sequence[str] = tuple(CITY_READ_COLUMNS)) -> DataFrame:
    """Chosen city columns with text as stored; unknown names fail before reading."""
    return rel.select_columns(cities(spark, tables_dir), list(columns))


def city_sample(spark: SparkSession, tables_dir: str, n: int = 25, seed: int | None = None) -> DataFrame:
    """Exactly ``n`` distinct cities, reproducible for a seed (0 included)."""
    df = cities(spark, tables_dir).select("id", *CITY_READ_COLUMNS)
    return paging.sample_exact(df, n, "id", seed)


def city_chunks(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """Arrays of at most ``size`` city records in id order, one per lookup batch."""
    chunks = paging.chunk_records(cities(spark, tables_dir), "id", size, CITY_READ_COLUMNS, name="cities")
    return chunks.withColumn("n", F.size("cities"))


def city_batch_params(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """Per batch, request parameters ``(lat, lon)`` in city order beside the city records."""
    chunks = paging.chunk_records(cities(spark, tables_dir), "id", size, CITY_READ_COLUMNS, name="cities")
    return chunks.select("batch", K.batch_to_params("cities").alias("params"), "cities")


def cities_csv_replace(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the city list as one CSV object, replacing it, and read it back."""
    target = target or f"{fresh_folder(spark, 'cities')}/worldcities.csv"
    sinks.csv_replace(cities(spark, tables_dir), target)
    return sources.read_csv(spark, target, SCHEMAS["world_cities"])


# --- expected results as DuckDB SQL (tables registered as views under their names) ---

_FLAT = """
  json_extract_string(b, '$.weather[0].description') AS weather_descr,
  json_extract_string(b, '$.weather[0].main') AS weather,
  CAST(json_extract(b, '$.main.temp') AS DOUBLE) AS temp,
  CAST(json_extract(b, '$.main.feels_like') AS DOUBLE) AS feels_like,
  CAST(json_extract(b, '$.wind.speed') AS DOUBLE) AS wind_speed,
  CAST(json_extract(b, '$.coord.lat') AS DOUBLE) AS lat,
  CAST(json_extract(b, '$.coord.lon') AS DOUBLE) AS lng
"""

_UNWRAP = "CASE WHEN ltrim(body) LIKE '\"%' THEN json_extract_string(body, '$') ELSE body END"

WEATHER_COLLECTION_SQL = f"""
WITH best AS (
  SELECT * FROM (SELECT *, {_UNWRAP} AS b,
                        row_number() OVER (PARTITION BY city_id ORDER BY attempt, response_id) AS pick
                 FROM weather_responses
                 WHERE run_ts = TIMESTAMPTZ '2024-01-01 01:00:00+00' AND status = 200)
  WHERE pick = 1)
SELECT best.city_id, c.city_ascii AS city, c.country, c.iso3, {_FLAT}, best.requested_at AS "timestamp"
FROM best JOIN world_cities c ON c.id = best.city_id
"""

FETCH_OUTCOME_SQL = """
WITH tries AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id, run_ts, attempt ORDER BY response_id) AS k
                 FROM weather_responses WHERE attempt <= 3) WHERE k = 1
), ranked AS (
  SELECT *, bool_or(status BETWEEN 200 AND 299) OVER (PARTITION BY city_id, run_ts) AS any_ok,
         row_number() OVER (PARTITION BY city_id, run_ts
                            ORDER BY CASE WHEN status BETWEEN 200 AND 299 THEN 0 ELSE 1 END, attempt) AS first_ok,
         row_number() OVER (PARTITION BY city_id, run_ts ORDER BY attempt DESC) AS last_try
  FROM tries)
SELECT city_id, run_ts, any_ok AS ok, status, body, attempt AS attempts_used,
       CASE WHEN any_ok THEN NULL ELSE 'HTTP ' || status END AS error
FROM ranked WHERE (any_ok AND first_ok = 1) OR (NOT any_ok AND last_try = 1)
"""

CITY_COLUMNS_SQL = "SELECT city_ascii, lat, lng, country, iso2, iso3 FROM world_cities"

_CITY_STRUCT = ("{'city_ascii': city_ascii, 'lat': lat, 'lng': lng, 'country': country, "
                "'iso2': iso2, 'iso3': iso3}")

CITY_CHUNKS_SQL = f"""
SELECT batch, list({_CITY_STRUCT} ORDER BY id) AS cities, count(*)::INT AS n
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 5 AS batch FROM world_cities)
GROUP BY batch
"""

CITY_PARAMS_SQL = f"""
SELECT batch, list({{'lat': lat, 'lon': lng}} ORDER BY id) AS params, list({_CITY_STRUCT} ORDER BY id) AS cities
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 5 AS batch FROM world_cities)
GROUP BY batch
"""

WEATHER_BATCH_ZIP_SQL = f"""
WITH req AS (
  SELECT c.*, (row_number() OVER (ORDER BY c.id) - 1) // 5 AS batch,
         (row_number() OVER (ORDER BY c.id) - 1) % 5 AS pos
  FROM world_cities c
  WHERE c.id IN (SELECT city_id FROM weather_responses WHERE run_ts = TIMESTAMPTZ '2024-01-01 01:00:00+00')
), ans AS (
  SELECT * FROM (SELECT *, {_UNWRAP} AS b,
                        row_number() OVER (PARTITION BY city_id ORDER BY attempt, response_id) AS pick
                 FROM weather_responses
                 WHERE run_ts = TIMESTAMPTZ '2024-01-01 01:00:00+00' AND status = 200)
  WHERE pick = 1
), ans_pos AS (
  SELECT req.batch, row_number() OVER (PARTITION BY req.batch ORDER BY req.id) - 1 AS pos, ans.b
  FROM req JOIN ans ON ans.city_id = req.id
)
SELECT req.batch, req.pos::INT AS pos, req.city_ascii AS city, req.country, req.iso3,
       {_FLAT.replace('b,', 'ans_pos.b,')}
FROM req JOIN ans_pos ON ans_pos.batch = req.batch AND ans_pos.pos = req.pos
"""

CITIES_SQL = "SELECT * FROM world_cities"

RUN_HEALTH_SQL = """
WITH reps AS (
  SELECT run_ts, sum(k - 1)::BIGINT AS repeated_answers
  FROM (SELECT run_ts, city_id, attempt, body, count(*) AS k FROM weather_responses GROUP BY ALL)
  GROUP BY run_ts)
SELECT w.run_ts, count(DISTINCT city_id) AS cities,
       count(DISTINCT city_id) FILTER (WHERE status = 200) AS cities_answered,
       count(*) AS attempts, count(*) FILTER (WHERE status <> 200) AS failed_attempts,
       count(*) FILTER (WHERE status = 429) AS throttled, count(*) FILTER (WHERE status >= 500) AS server_errors,
       count(*) FILTER (WHERE requested_at >= w.run_ts + INTERVAL 1 HOUR) AS late_requests,
       reps.repeated_answers
FROM weather_responses w JOIN reps USING (run_ts)
GROUP BY w.run_ts, reps.repeated_answers
"""
