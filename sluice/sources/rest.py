"""Paged REST extraction as one Spark plan.

The count request, the page plan, the page requests and the decoding of each
page are all DataFrame steps: pages become rows, the rows are spread over
tasks, and each task fetches its pages through :mod:`sluice.operators.http`
with bounded concurrency.  Nothing passes through the driver.  The plan sends
requests when it runs, so land its result (write it) before using it twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import json_records_decode
from sluice.functions.keys import request_url
from sluice.operators.http import HttpClient, fetch_with_retry
from sluice.operators.paging import plan_pages


def _require_ok(fetched: DataFrame, on_error: str) -> DataFrame:
    if on_error == "keep":
        return fetched
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'keep'")
    return fetched.withColumn(
        "response", F.when(F.col("error").isNull(), F.col("response"))
        .otherwise(F.raise_error(F.concat(F.lit("request failed: "), F.col("url"), F.lit(" "), F.col("error")))))


def rest_fetch(requests: DataFrame, schema: str, client: HttpClient, url: str = "url",
               on_error: str = "fail") -> DataFrame:
    """Rows of the JSON array each request returns.

    A failed request fails the job by default (an error body is never parsed as
    data); ``on_error='keep'`` keeps failed requests as rows with their error.
    """
    fetched = _require_ok(fetch_with_retry(requests, client, url=url), on_error)
    records = json_records_decode(F.col("response"), schema)
    keep = [c for c in requests.columns]
    if on_error == "keep":
        return fetched.select(*keep, "status", "error", F.explode_outer(records).alias("_r")).select(
            *keep, "status", "error", "_r.*")
    return fetched.select(*keep, F.inline(records))


def rest_paged_scan(spark: SparkSession, base: str, endpoint: str, schema: str, page_size: int,
                    client: HttpClient, count: int | None = None, count_endpoint: str | None = None,
                    pages: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Fetch ``start``/``limit`` pages of an endpoint and decode them into rows.

    The number of pages comes from ``pages``, from a known ``count`` or from
    the answer of ``count_endpoint`` (fetched inside the plan); count and pages
    therefore always come from the same source.  ``columns`` is sent as a
    repeated query parameter, so the source prunes them.
    """
    if pages is not None:
        plan = spark.range(pages).select(F.col("id").alias("page"),
                                         (F.col("id") * F.lit(page_size)).alias("batch_start"))
    elif count is not None:
        plan = plan_pages(spark.createDataFrame([(int(count),)], "row_count BIGINT"), page_size)
    elif count_endpoint is not None:
        counted = fetch_with_retry(spark.createDataFrame([(base + count_endpoint,)], "url STRING"), client)
        counted = _require_ok(counted, "fail").select(F.trim(F.col("response")).cast("bigint").alias("row_count"))
        plan = plan_pages(counted, page_size)
    else:
        raise ValueError("give pages, count or count_endpoint")
    params = [("start", F.col("batch_start")), ("limit", page_size)] + [("columns", c) for c in (columns or [])]
    requests = plan.select("page", "batch_start", request_url(base, endpoint, params).alias("url"))
    return rest_fetch(requests, schema, client).drop("url")
