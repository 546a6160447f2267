"""Declared schemas of the job inputs and a typed reader for them.

Every input is read with an explicit schema so that a drifting file cannot
silently change column types between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.session import table_path

# Columns of every input table, in file order, as (name, Spark SQL type).
COLUMNS: dict[str, list[tuple[str, str]]] = {
    "films": [("id", "BIGINT"), ("imdbId", "STRING"), ("title", "STRING")],
    "ratings": [("userId", "BIGINT"), ("movieId", "BIGINT"), ("rating", "FLOAT"), ("timestamp", "BIGINT")],
    "match_scores": [
        ("match_id", "BIGINT"), ("Div", "STRING"), ("Date", "STRING"), ("HomeTeam", "STRING"),
        ("AwayTeam", "STRING"), ("FTHG", "INT"), ("FTAG", "INT"), ("FTR", "STRING"), ("HTHG", "INT"),
        ("HTAG", "INT"), ("HTR", "STRING"), ("Referee", "STRING"), ("HS", "INT"), ("AS", "INT"),
        ("HST", "INT"), ("AST", "INT"), ("HF", "INT"), ("AF", "INT"), ("HC", "INT"), ("AC", "INT"),
        ("HY", "INT"), ("AY", "INT"), ("HR", "INT"), ("AR", "INT")],
    "wildfires": [
        ("FOD_ID", "BIGINT"), ("FIRE_NAME", "STRING"), ("FIRE_YEAR", "INT"), ("DISCOVERY_DOY", "INT"),
        ("LATITUDE", "DOUBLE"), ("LONGITUDE", "DOUBLE"), ("STATE", "STRING"), ("COUNTY", "STRING"),
        ("STAT_CAUSE_CODE", "DOUBLE"), ("STAT_CAUSE_DESCR", "STRING"), ("FIRE_SIZE", "DOUBLE"),
        ("FIRE_SIZE_CLASS", "STRING")],
    "world_cities": [
        ("id", "BIGINT"), ("city", "STRING"), ("city_ascii", "STRING"), ("lat", "DOUBLE"), ("lng", "DOUBLE"),
        ("country", "STRING"), ("iso2", "STRING"), ("iso3", "STRING"), ("admin_name", "STRING"),
        ("capital", "STRING"), ("population", "DOUBLE")],
    "weather_responses": [
        ("response_id", "BIGINT"), ("city_id", "BIGINT"), ("run_ts", "TIMESTAMP"), ("attempt", "INT"),
        ("requested_at", "TIMESTAMP"), ("status", "INT"), ("body", "STRING")],
    "status_polls": [
        ("poll_id", "BIGINT"), ("run_id", "BIGINT"), ("poke", "INT"), ("timestamp", "DOUBLE"),
        ("status_code", "INT"), ("json_response", "STRING")],
    "landed_objects": [
        ("object_id", "BIGINT"), ("bucket", "STRING"), ("object_key", "STRING"), ("size_bytes", "BIGINT"),
        ("modified_at", "TIMESTAMP"), ("producer", "STRING"), ("run_ts", "TIMESTAMP"), ("batch_index", "INT"),
        ("row_count", "BIGINT"), ("kind", "STRING")],
    "page_answers": [
        ("answer_id", "BIGINT"), ("register_id", "BIGINT"), ("run_ts", "TIMESTAMP"), ("endpoint", "STRING"),
        ("start", "BIGINT"), ("page_limit", "INT"), ("attempt", "INT"), ("requested_at", "TIMESTAMP"),
        ("status", "INT"), ("body", "STRING")],
    "dataset_updates": [
        ("update_id", "BIGINT"), ("dataset", "STRING"), ("run_ts", "TIMESTAMP"), ("updated_at", "TIMESTAMP")],
    "dataset_waits": [("consumer_id", "BIGINT"), ("consumer", "STRING"), ("datasets", "ARRAY<STRING>")],
    "dag_runs": [
        ("run_pk", "BIGINT"), ("dag_id", "STRING"), ("run_id", "STRING"), ("run_type", "STRING"),
        ("logical_date", "TIMESTAMP"), ("data_interval_start", "TIMESTAMP"), ("data_interval_end", "TIMESTAMP"),
        ("state", "STRING"), ("start_date", "TIMESTAMP"), ("end_date", "TIMESTAMP")],
}


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string for (name, type) pairs; names are quoted (``AS`` is a keyword)."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def column_names(table: str) -> list[str]:
    return [name for name, _ in COLUMNS[table]]


def schema_of(table: str, names: list[str] | None = None) -> str:
    """DDL of a table's columns, or of the named ones in the order given."""
    if names is None:
        return ddl(COLUMNS[table])
    kinds = dict(COLUMNS[table])
    return ddl([(n, kinds[n]) for n in names])


SCHEMAS: dict[str, str] = {table: ddl(cols) for table, cols in COLUMNS.items()}

# The columns the paged fire ingest fetches when no list is given.
FIRE_INGEST_COLUMNS = [
    "FOD_ID", "LATITUDE", "LONGITUDE", "COUNTY", "FIRE_YEAR", "STAT_CAUSE_CODE", "STAT_CAUSE_DESCR",
]

# The city columns the weather job reads.
CITY_READ_COLUMNS = ["city_ascii", "lat", "lng", "country", "iso2", "iso3"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of new rows, in file order.

    A table stored as a folder (``{name}.parquet/`` holding part files) is
    streamed file by file; a table stored as one file is picked out of the
    tables folder by name.
    """
    from sluice.sinks import fs

    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
