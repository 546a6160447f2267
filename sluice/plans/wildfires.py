"""Fire register jobs: paged ingest, counts per year, pages as JSON, keys and URLs.

The register is served page by page in ``FOD_ID`` order.  Here the page of a
row is computed once from its global position (see
:func:`sluice.operators.paging.assign_positions`), and every page-shaped
output -- CSV objects, JSON bodies, partial counts -- is one grouped Spark
job over all pages instead of one task per page.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import keys as K
from sluice.functions.json import json_array_length, json_records_decode, json_records_encode
from sluice.functions.time import as_utc, run_id
from sluice.operators import paging
from sluice.operators import relational as rel
from sluice.operators.nearest import is_place, nearest_places
from sluice.session import fresh_folder
from sluice.sinks import files as sinks
from sluice.sinks import fs
from sluice.sources import files as sources
from sluice.sources.tables import FIRE_INGEST_COLUMNS, SCHEMAS, column_names, read_table, schema_of

DEFAULT_RUN = "2024-03-31T23:00:00+00:00"
API_BASE = "http://api.invalid:8000"
API_ENDPOINT = "/api/get_for_columns"


def _schema_of(columns: Sequence[str]) -> str:
    return schema_of("wildfires", list(columns))


def fires(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wildfires")


def register_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the register, as the count endpoint reports before paging."""
    return rel.row_count(fires(spark, tables_dir), "rows")


def paged(df: DataFrame, size: int) -> DataFrame:
    """Rows with ``position``, ``page`` and ``batch_start`` in ``FOD_ID`` order."""
    return (paging.assign_batches(df, "FOD_ID", size, batch="page")
            .withColumn("batch_start", F.col("page") * F.lit(size)))


def page_plan(df: DataFrame, size: int) -> DataFrame:
    """Pages of a table from its row count: ``page``, ``batch_start``, ``batch_end``, ``row_count``."""
    return paging.plan_pages(rel.row_count(df, "row_count"), size).select(
        "page", "batch_start", "batch_end", "row_count")


# --- landing pages as CSV objects --------------------------------------------

def land_pages(df: DataFrame, size: int, folder: str, columns: Sequence[str]) -> None:
    """Write each page of ``df`` (chosen columns only) as the CSV object ``data_from_{start}.csv`` under ``folder``."""
    rel.select_columns(df, columns)  # refuse unknown names before any work
    pages = paged(df.select(*columns), size).withColumn("object_key", K.page_name(F.col("batch_start")))
    sinks.csv_write_objects(pages.select("object_key", *columns), folder, "object_key")


def start_of(path: str) -> Column:
    """The first position of the page stored at a path."""
    return F.regexp_extract(path, r"data_from_(\d+)\.csv$", 1).cast("long")


def read_landed(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    landed = sources.csv_objects_read(spark, folder, _schema_of(columns))
    return landed.withColumn("batch_start", start_of("object_path")).drop("object_path")


def wildfire_paged_ingest(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN, size: int = 50_000,
                          columns: Sequence[str] = tuple(FIRE_INGEST_COLUMNS), bucket: str | None = None) -> DataFrame:
    """Land the register page by page as CSV under ``simple/{run}/`` and read it back.

    The object of a page is ``simple/{run}/data_from_{start}.csv``; a rerun
    replaces the run's folder, so it neither duplicates nor leaves old pages.
    """
    bucket = bucket or fresh_folder(spark, "bucket")
    ts = run_id(as_utc(run))
    folder = f"{bucket}/simple/{ts}"
    land_pages(fires(spark, tables_dir), size, folder, list(columns))
    landed = read_landed(spark, folder, list(columns))
    return landed.select(K.simple_page_key(ts, F.col("batch_start")).alias("object_key"), "batch_start", *columns)


def csv_inferred_read(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN, size: int = 5_000,
                      bucket: str | None = None) -> DataFrame:
    """Land the register's pages, then read the landed CSV with inferred column types."""
    bucket = bucket or fresh_folder(spark, "bucket")
    folder = f"{bucket}/simple/{run_id(as_utc(run))}"
    land_pages(fires(spark, tables_dir), size, folder, list(FIRE_INGEST_COLUMNS))
    landed = sources.csv_read_inferred(spark, folder)
    return landed.select("*", start_of("_metadata.file_path").cast("int").alias("batch_start"))


# --- counts per year ------------------------------------------------------------

def partial_year_counts(df: DataFrame) -> DataFrame:
    """Per page and year, the number of fires (NULL years left out)."""
    return rel.count_per_group(df, ["page"], "FIRE_YEAR", "fires")


def with_counts_json(partials: DataFrame) -> DataFrame:
    """Attach each page's counts as the JSON object ``{"year": count, ...}``."""
    per_page = (partials.groupBy("page")
                .agg(F.to_json(F.map_from_entries(F.collect_list(
                    F.struct(F.col("FIRE_YEAR").cast("string"), F.col("fires"))))).alias("counts_json")))
    return partials.join(per_page, "page")


def merge_count_maps(maps: DataFrame, column: str = "counts_json") -> DataFrame:
    """Sum JSON year-count maps into year totals and a grand total."""
    entries = maps.select(F.explode(F.from_json(F.col(column), "MAP<STRING, BIGINT>")).alias("year", "fires"))
    counts = entries.select(F.col("year").cast("int").alias("FIRE_YEAR"), "fires")
    return rel.totals_with_grand_total(counts, "FIRE_YEAR", "fires")


def fire_partial_counts(spark: SparkSession, tables_dir: str, size: int = 5_000) -> DataFrame:
    """Fires per page and year, with the page's counts as JSON text."""
    partials = partial_year_counts(paged(fires(spark, tables_dir).select("FOD_ID", "FIRE_YEAR"), size))
    return with_counts_json(partials).select("page", "FIRE_YEAR", "fires", "counts_json")


def merge_year_count_maps(spark: SparkSession, tables_dir: str, size: int = 5_000) -> DataFrame:
    """The per-page JSON count maps summed into year totals and a grand total."""
    maps = fire_partial_counts(spark, tables_dir, size).select("page", "counts_json").distinct()
    return merge_count_maps(maps)


def wildfire_counts_per_year(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN, size: int = 5_000,
                             bucket: str | None = None) -> DataFrame:
    """Land pages under ``{run}/{page}/``, count per page and year, merge the counts."""
    bucket = bucket or fresh_folder(spark, "bucket")
    ts = run_id(as_utc(run))
    folder = f"{bucket}/{ts}"
    pages = paged(fires(spark, tables_dir).select(*FIRE_INGEST_COLUMNS), size)
    named = pages.withColumn("object_key", F.concat_ws("/", "page", K.page_name(F.col("batch_start"))))
    sinks.csv_write_objects(named.select("object_key", *FIRE_INGEST_COLUMNS), folder, "object_key")
    landed = (sources.csv_objects_read(spark, folder, _schema_of(FIRE_INGEST_COLUMNS))
              .withColumn("page", F.regexp_extract("object_path", r"(\d+)/[^/]*$", 1).cast("long")))
    return merge_count_maps(with_counts_json(partial_year_counts(landed)).select("page", "counts_json").distinct())


# --- dataset producer -----------------------------------------------------------

def dataset_file_producer(spark: SparkSession, tables_dir: str, pages: int = 5, size: int = 1_000,
                          bucket: str | None = None, run=DEFAULT_RUN) -> DataFrame:
    """Replace ``test_0.csv`` .. ``test_{pages-1}.csv`` with the first pages, then signal.

    Only the first ``pages * size`` fires are wanted, so they are taken with a
    top-n (a bounded heap per task) before numbering them.
    """
    bucket = bucket or fresh_folder(spark, "datasets")
    wanted = pages * size
    first = fires(spark, tables_dir).orderBy("FOD_ID").limit(wanted)
    # At most pages * size rows remain, so one ordered window over them is bounded.
    from pyspark.sql import Window

    numbered = first.withColumn("_pos", F.row_number().over(Window.orderBy("FOD_ID")) - 1)
    objects = (numbered.withColumn("object_key", K.fixed_key(F.expr(f"_pos div {int(size)}")))
               .drop("_pos"))
    # The folder holds this producer's objects alone, so objects of a longer earlier run go too.
    sinks.csv_write_objects(objects, f"{bucket}/objects", "object_key")
    # The dataset update is signalled only after every object is written.
    spark.createDataFrame([(f"{bucket}/objects", as_utc(run))], "dataset STRING, updated_at TIMESTAMP") \
        .write.mode("append").parquet(f"{bucket}/_updates")
    landed = sources.csv_objects_read(spark, f"{bucket}/objects", SCHEMAS["wildfires"])
    return landed.select(F.regexp_extract("object_path", "[^/]*$", 0).alias("object_key"), *column_names("wildfires"))


# --- projection, positions, pages -----------------------------------------------

def fire_columns_select(spark: SparkSession, tables_dir: str,
                        columns: Sequence[str] | None = tuple(FIRE_INGEST_COLUMNS)) -> DataFrame:
    """The register with a run-time column list, in the order given."""
    return rel.select_columns(fires(spark, tables_dir), list(columns) if columns is not None else None)


def fire_batch_assign(spark: SparkSession, tables_dir: str, size: int = 5_000) -> DataFrame:
    """Each fire's 0-based position in ``FOD_ID`` order and its batch."""
    return paging.assign_batches(fires(spark, tables_dir).select("FOD_ID"), "FOD_ID", size).select(
        "FOD_ID", "position", "batch")


def fire_page(spark: SparkSession, tables_dir: str, start: int = 5_000, limit: int = 5_000,
              columns: Sequence[str] | None = None) -> DataFrame:
    """The fires at positions ``[start, start + limit)`` in ``FOD_ID`` order."""
    df = fires(spark, tables_dir)
    page = paging.page_slice(df, "FOD_ID", start, limit)
    return rel.select_columns(page, list(columns) if columns else None)


def fire_pages_encode(spark: SparkSession, tables_dir: str, size: int = 5_000,
                      columns: Sequence[str] = tuple(FIRE_INGEST_COLUMNS)) -> DataFrame:
    """Each page as one JSON array of records with NULLs kept, as the paged endpoint answers."""
    columns = list(columns)
    rows = paged(rel.select_columns(fires(spark, tables_dir), columns), size)
    bodies = rel.gather_ordered(rows, ["page"], ["position"], F.struct(*columns), "_records")
    return bodies.select("page", (F.col("page") * F.lit(size)).alias("start"),
                         F.size("_records").alias("n"), json_records_encode(F.col("_records")).alias("body"))


def decode_pages(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed rows from JSON array bodies, unwrapping twice-encoded bodies."""
    decoded = pages.select("page", F.inline(json_records_decode(F.col("body"), _schema_of(columns))))
    return decoded.select("page", *columns)


def page_lengths(pages: DataFrame) -> DataFrame:
    """Records per body after unwrapping one string layer; never characters."""
    return pages.select("page", "start", json_array_length(F.col("body")).alias("data_length"))


def page_request_urls(spark: SparkSession, tables_dir: str, base: str = API_BASE, endpoint: str = API_ENDPOINT,
                      size: int = 5_000, columns: Sequence[str] = tuple(FIRE_INGEST_COLUMNS)) -> DataFrame:
    """The request URL of every page: start, limit and a repeated ``columns`` parameter."""
    plan = page_plan(fires(spark, tables_dir), size)
    params = [("start", F.col("batch_start")), ("limit", size)] + [("columns", c) for c in columns]
    return plan.select("page", F.col("batch_start").alias("start"), K.request_url(base, endpoint, params).alias("url"))


def landing_object_keys(spark: SparkSession, tables_dir: str, run=DEFAULT_RUN, size: int = 5_000,
                        job: str = "wildfire_ingest") -> DataFrame:
    """Object keys of each page: run prefix, mapped page, fixed dataset file and publish key."""
    from sluice.functions.time import run_iso

    run = as_utc(run)
    ts = run_id(run)
    plan = page_plan(fires(spark, tables_dir), size)
    start = F.col("batch_start")
    return plan.select("page", start.alias("start"),
                       K.simple_page_key(ts, start).alias("simple_key"),
                       K.mapped_page_key(ts, F.col("page"), start).alias("mapped_key"),
                       K.fixed_key(F.col("page")).alias("fixed_key"),
                       F.lit(K.publish_key(job, run_iso(run))).alias("publish_key"))


# --- places -----------------------------------------------------------------------

def fire_nearest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fire's closest listed city and its distance; NULLs for fires without coordinates."""
    cities = read_table(spark, tables_dir, "world_cities")
    places = fires(spark, tables_dir).select("FOD_ID", F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lng"))
    targets = cities.where(is_place("lat", "lng")).select(F.col("id").alias("target"), "lat", "lng")
    nearest = nearest_places(spark, places.where(is_place("lat", "lng")), targets)
    named = nearest.join(cities.select(F.col("id").alias("target"), "city", "country").hint("merge"), "target")
    return (places.join(named, ["lat", "lng"], "left")
            .select("FOD_ID", F.col("target").alias("city_id"), "city", "country", "distance_km"))


# --- user functions over batches --------------------------------------------------

def fetch_columns(pdf: pd.DataFrame) -> pd.DataFrame:
    """Chain step: keep the ingest columns of the batch."""
    return pdf[["batch", *FIRE_INGEST_COLUMNS]]


def count_years(pdf: pd.DataFrame) -> pd.DataFrame:
    """Chain step: fires per year of the batch, NULL years left out."""
    counts = pdf.dropna(subset=["FIRE_YEAR"]).groupby(["batch", "FIRE_YEAR"]).size().reset_index(name="fires")
    return counts.astype({"batch": "int64", "FIRE_YEAR": "int32", "fires": "int64"})


def map_batches_chain(spark: SparkSession, tables_dir: str, size: int = 5_000,
                      steps: Sequence[Callable[[pd.DataFrame], pd.DataFrame]] = (fetch_columns, count_years),
                      schema: str = "batch BIGINT, FIRE_YEAR INT, fires BIGINT") -> DataFrame:
    """Run a chain of user functions on each batch of fires, any number of rows per batch."""
    from sluice.operators.mapping import map_batches

    batched = paging.assign_batches(fires(spark, tables_dir), "FOD_ID", size).drop("position")
    return map_batches(batched, "batch", list(steps), schema)


# --- expected results as DuckDB SQL (tables registered as views under their names) ---

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM wildfires"

INGEST_SQL = """
SELECT 'simple/20240331T230000/data_from_' || (((row_number() OVER (ORDER BY FOD_ID)) - 1) // 50000 * 50000)
         || '.csv' AS object_key,
       ((row_number() OVER (ORDER BY FOD_ID)) - 1) // 50000 * 50000 AS batch_start,
       FOD_ID, LATITUDE, LONGITUDE, COUNTY, FIRE_YEAR, STAT_CAUSE_CODE, STAT_CAUSE_DESCR
FROM wildfires
"""

YEAR_COUNTS_SQL = """
SELECT FIRE_YEAR, false AS is_total, count(*)::BIGINT AS fires FROM wildfires
WHERE FIRE_YEAR IS NOT NULL GROUP BY FIRE_YEAR
UNION ALL
SELECT NULL, true, count(FIRE_YEAR)::BIGINT FROM wildfires
"""

DATASET_OBJECTS_SQL = """
SELECT 'test_' || ((row_number() OVER (ORDER BY FOD_ID) - 1) // 1000) || '.csv' AS object_key, *
FROM (SELECT * FROM wildfires ORDER BY FOD_ID LIMIT 5000)
"""

COLUMNS_SQL = """
SELECT FOD_ID, LATITUDE, LONGITUDE, COUNTY, FIRE_YEAR, STAT_CAUSE_CODE, STAT_CAUSE_DESCR FROM wildfires
"""

BATCH_ASSIGN_SQL = """
SELECT FOD_ID, row_number() OVER (ORDER BY FOD_ID) - 1 AS position,
       (row_number() OVER (ORDER BY FOD_ID) - 1) // 5000 AS batch
FROM wildfires
"""

PAGE_SQL = "SELECT * FROM wildfires ORDER BY FOD_ID LIMIT 5000 OFFSET 5000"

PAGE_URLS_SQL = """
SELECT i AS page, i * 5000 AS start,
       'http://api.invalid:8000/api/get_for_columns?start=' || (i * 5000) || '&limit=5000'
       || '&columns=FOD_ID&columns=LATITUDE&columns=LONGITUDE&columns=COUNTY&columns=FIRE_YEAR'
       || '&columns=STAT_CAUSE_CODE&columns=STAT_CAUSE_DESCR' AS url
FROM (SELECT count(*) AS n FROM wildfires), range(0, (n + 4999) // 5000) t(i)
"""

OBJECT_KEYS_SQL = """
SELECT i AS page, i * 5000 AS start,
       'simple/20240331T230000/data_from_' || (i * 5000) || '.csv' AS simple_key,
       '20240331T230000/' || i || '/data_from_' || (i * 5000) || '.csv' AS mapped_key,
       'test_' || i || '.csv' AS fixed_key,
       'wildfire_ingest/2024-03-31T23:00:00+00:00.csv' AS publish_key
FROM (SELECT count(*) AS n FROM wildfires), range(0, (n + 4999) // 5000) t(i)
"""

NEAREST_CITY_SQL = """
WITH f AS (SELECT FOD_ID, radians(LATITUDE) AS a, radians(LONGITUDE) AS b FROM wildfires
           WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180),
     c AS (SELECT id, city, country, radians(lat) AS a, radians(lng) AS b FROM world_cities
           WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180),
     d AS (SELECT FOD_ID, id, city, country, 2 * 6371 * asin(least(1, sqrt(
             sin((f.a - c.a) / 2) ** 2 + cos(f.a) * cos(c.a) * sin((f.b - c.b) / 2) ** 2))) AS km
           FROM f, c),
     m AS (SELECT *, min(km) OVER (PARTITION BY FOD_ID) AS least_km FROM d),
     n AS (SELECT FOD_ID, min(id) AS id, arg_min(city, id) AS city, arg_min(country, id) AS country, arg_min(km, id) AS km
           FROM m WHERE km <= least_km + 1e-6 GROUP BY FOD_ID)
SELECT w.FOD_ID, n.id AS city_id, n.city, n.country, n.km AS distance_km FROM wildfires w LEFT JOIN n USING (FOD_ID)
"""
