"""The latest successful weather reading per city, kept current from a stream of answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.weather import FLAT_COLUMNS, OUTPUT_SCHEMA, flatten
from sluice.session import fresh_folder
from sluice.sinks.versioned import VersionedTable
from sluice.sources.tables import read_table, stream_table
from sluice.streaming.common import run_to_end, stream_identity, versioned_upsert


def latest_answers(answers: DataFrame) -> DataFrame:
    """Per city, the successful answer with the greatest ``requested_at`` (ties: highest id).

    As a streaming aggregation its state holds one answer per city, so an
    answer arriving after a newer one never replaces it.
    """
    newest = F.max(F.struct("requested_at", "response_id", "body")).alias("_a")
    return (answers.where(F.col("status") == 200).groupBy("city_id").agg(newest)
            .select("city_id", "_a.requested_at", "_a.response_id", "_a.body"))


def weather_upsert(spark: SparkSession, cities: DataFrame, table: VersionedTable, stream_id: str):
    """``foreachBatch`` body: replace the readings of the cities a micro-batch changed."""
    city_cols = cities.select(F.col("id").alias("city_id"), F.col("city_ascii").alias("city"), "country", "iso3")

    def rows_of(changed: DataFrame) -> DataFrame:
        return flatten(changed.join(city_cols, "city_id")).select(
            "city_id", "city", "country", "iso3", *FLAT_COLUMNS, F.col("requested_at").alias("timestamp"))

    return versioned_upsert(spark, table, stream_id, ["city_id"], rows_of)


def weather_latest_stream(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest successful reading per listed city, upserted per micro-batch."""
    base = fresh_folder(spark, "weather_latest")
    table = VersionedTable(table_root or f"{base}/table", OUTPUT_SCHEMA)
    checkpoint = checkpoint or f"{base}/_checkpoint"
    answers = latest_answers(stream_table(spark, tables_dir, "weather_responses", max_files_per_trigger))
    writer = (answers.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(weather_upsert(spark, read_table(spark, tables_dir, "world_cities"), table,
                                           stream_identity(spark, checkpoint))))
    run_to_end(writer)
    return table.read(spark)


# --- expected results as DuckDB SQL (tables registered as views under their names) ---

WEATHER_LATEST_SQL = """
WITH best AS (
  SELECT * FROM (SELECT *, CASE WHEN ltrim(body) LIKE '"%' THEN json_extract_string(body, '$') ELSE body END AS b,
                        row_number() OVER (PARTITION BY city_id ORDER BY requested_at DESC, response_id DESC) AS pick
                 FROM weather_responses WHERE status = 200)
  WHERE pick = 1)
SELECT best.city_id, c.city_ascii AS city, c.country, c.iso3,
  json_extract_string(b, '$.weather[0].description') AS weather_descr,
  json_extract_string(b, '$.weather[0].main') AS weather,
  CAST(json_extract(b, '$.main.temp') AS DOUBLE) AS temp,
  CAST(json_extract(b, '$.main.feels_like') AS DOUBLE) AS feels_like,
  CAST(json_extract(b, '$.wind.speed') AS DOUBLE) AS wind_speed,
  CAST(json_extract(b, '$.coord.lat') AS DOUBLE) AS lat,
  CAST(json_extract(b, '$.coord.lon') AS DOUBLE) AS lng,
  best.requested_at AS "timestamp"
FROM best JOIN world_cities c ON c.id = best.city_id
"""
