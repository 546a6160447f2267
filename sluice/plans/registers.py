"""Registers served page by page over HTTP: typed extraction, and the history of every record.

The steps that send requests take a ``fetch`` function, so a live service
(:func:`live_fetch`) and recorded answers (:func:`recorded_fetch`) run through
the same plan: count, plan the pages, fetch them, decode them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.json import json_array_length, json_records_decode, unwrap_once
from sluice.functions.keys import request_url
from sluice.operators.http import HttpClient, fetch_with_retry
from sluice.session import fresh_folder
from sluice.sources.tables import FIRE_INGEST_COLUMNS, read_table

# One extraction reads one register in one run.
EXTRACTION = ["register_id", "run_ts"]
COUNT_ENDPOINT, PAGE_ENDPOINT = "/api/count", "/api/get_for_columns"

# Whole numbers may be served with a fraction of zero, so they are read as numbers and cast afterwards.
SERVED_SCHEMA = ("FOD_ID DECIMAL(38,6), LATITUDE DOUBLE, LONGITUDE DOUBLE, COUNTY STRING, FIRE_YEAR DECIMAL(38,6), "
                 "STAT_CAUSE_CODE DOUBLE, STAT_CAUSE_DESCR STRING")
WHOLE_NUMBERS = {"FOD_ID": "bigint", "FIRE_YEAR": "int"}

# fetch(endpoint, requests) adds the column ``response``: the answer's body, or NULL without a usable answer.
Fetch = Callable[[str, DataFrame], DataFrame]


def live_fetch(base: str, client: HttpClient) -> Fetch:
    """Send the requests to the service at ``base``."""
    def fetch(endpoint: str, requests: DataFrame) -> DataFrame:
        params = [("start", F.col("start")), ("limit", F.col("page_limit"))] if "start" in requests.columns else []
        params += [("columns", name) for name in FIRE_INGEST_COLUMNS] if params else []
        sent = fetch_with_retry(requests.withColumn("url", request_url(base, endpoint, params)), client)
        return sent.select(*requests.columns, F.when(F.col("error").isNull(), F.col("response")).alias("response"))
    return fetch


def recorded_fetch(answers: DataFrame, attempts: int = 3) -> Fetch:
    """Answer the requests from recorded HTTP attempts: the first success within ``attempts`` tries."""
    usable = answers.where(F.col("attempt").between(1, attempts) & F.col("status").between(200, 299))

    def fetch(endpoint: str, requests: DataFrame) -> DataFrame:
        request = [c for c in (*EXTRACTION, "start") if c in requests.columns]
        first = (usable.where(F.col("endpoint") == endpoint).groupBy(*request)
                 .agg(F.min_by("body", F.struct("attempt", "answer_id")).alias("response")))
        return requests.join(first, request, "left")
    return fetch


def extract_registers(spark: SparkSession, extractions: DataFrame, fetch: Fetch, folder: str,
                      known_pages: DataFrame | None = None) -> DataFrame:
    """Read registers page by page and return one typed row per served record.

    ``extractions`` has ``register_id``, ``run_ts`` and ``page_limit``.  Pages
    are planned from each extraction's count; ``known_pages`` (with ``start``)
    are fetched as well, which matters where the count itself got no answer.
    Answers are landed below ``folder`` before they are decoded, so no request
    is sent twice: ``counts``, ``pages``, and the report ``missing_pages`` of
    planned pages that got no usable answer.
    """
    number = F.expr("try_cast(try_cast(trim(body) as decimal(38,6)) as bigint)")
    (fetch(COUNT_ENDPOINT, extractions).withColumn("body", unwrap_once("response"))
     .select(*EXTRACTION, "page_limit", number.alias("row_count")).write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("row_count") - 1, F.col("page_limit").cast("bigint"))
    requests = (counts.where("row_count > 0 and page_limit > 0")
                .select(*EXTRACTION, "page_limit", F.explode(starts).alias("start"), F.lit(True).alias("planned")))
    if known_pages is not None:
        known = known_pages.select(*EXTRACTION, "page_limit", "start", F.lit(False).alias("planned"))
        requests = (requests.unionByName(known).groupBy(*EXTRACTION, "start")
                    .agg(F.max("page_limit").alias("page_limit"), F.bool_or("planned").alias("planned")))
    (fetch(PAGE_ENDPOINT, requests).withColumn("n_records", json_array_length("response"))
     .write.parquet(f"{folder}/pages"))
    pages = spark.read.parquet(f"{folder}/pages")
    (pages.where("planned and n_records is null").select(*EXTRACTION, "start", "page_limit")
     .write.parquet(f"{folder}/missing_pages"))
    records = F.posexplode(json_records_decode("response", SERVED_SCHEMA)).alias("pos", "record")
    return pages.where("n_records > 0").select(*EXTRACTION, "start", records).select(
        *EXTRACTION, "start", "pos", *[_typed(name) for name in FIRE_INGEST_COLUMNS])


def _typed(name: str) -> Column:
    served = F.col(f"record.{name}")
    return (served.try_cast(WHOLE_NUMBERS[name]) if name in WHOLE_NUMBERS else served).alias(name)


def rest_paged_scan(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All records of all register extractions, from the recorded answers in ``page_answers``."""
    answers = read_table(spark, tables_dir, "page_answers")
    pages = answers.where((F.col("endpoint") == PAGE_ENDPOINT) & F.col("start").isNotNull())
    extractions = answers.groupBy(*EXTRACTION).agg(F.max("page_limit").alias("page_limit"))
    return extract_registers(spark, extractions, recorded_fetch(answers), folder or fresh_folder(spark, "register_pages"), pages)


def register_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """What each register held about each fire, from which run until which run.

    Only complete extractions count: those with an answered count and at least
    that many different fires, so a lost page does not make fires vanish.  The
    others are reported in ``incomplete`` below ``folder``.  A row covers
    successive complete extractions that serve a fire with the same values.
    """
    folder = folder or fresh_folder(spark, "register_history")
    values = [c for c in FIRE_INGEST_COLUMNS if c != "FOD_ID"]
    served = (rest_paged_scan(spark, tables_dir, folder).where("FOD_ID is not null").groupBy(*EXTRACTION, "FOD_ID")
              .agg(F.max_by(F.struct(*values), F.struct("start", "pos")).alias("held")))
    served.write.parquet(f"{folder}/fires")
    fires = spark.read.parquet(f"{folder}/fires")

    found = (spark.read.parquet(f"{folder}/counts")
             .join(fires.groupBy(*EXTRACTION).agg(F.count("*").alias("fires")), EXTRACTION, "left")
             .withColumn("fires", F.coalesce("fires", F.lit(0)))
             .withColumn("complete", F.coalesce(F.col("fires") >= F.col("row_count"), F.lit(False))))
    found.where("not complete").select(*EXTRACTION, "row_count", "fires").write.parquet(f"{folder}/incomplete")
    runs = Window.partitionBy("register_id").orderBy("run_ts")
    complete = found.where("complete").select(*EXTRACTION, F.row_number().over(runs).alias("run"),
                                              F.lead("run_ts").over(runs).alias("next_run"))

    by_run = Window.partitionBy("register_id", "FOD_ID").orderBy("run")
    continues = (F.lag("run").over(by_run) == F.col("run") - 1) & F.lag("held").over(by_run).eqNullSafe(F.col("held"))
    return (fires.join(complete, EXTRACTION)
            .withColumn("starts", F.when(continues, 0).otherwise(1))
            .withColumn("stretch", F.sum("starts").over(by_run))
            .groupBy("register_id", "FOD_ID", "stretch")
            .agg(F.min("run_ts").alias("valid_from"), F.max_by("next_run", "run").alias("valid_to"), F.min_by("held", "run").alias("held"))
            .select("register_id", "FOD_ID", "valid_from", "valid_to", "held.*"))
