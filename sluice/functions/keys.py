"""Object keys and request URLs built as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key layouts of the landed objects: a run's pages, mapped pages, fixed dataset
# files and published per-run results.
SIMPLE_PAGE_KEY = "simple/{ts}/data_from_{start}.csv"
MAPPED_PAGE_KEY = "{ts}/{page}/data_from_{start}.csv"
FIXED_KEY = "test_{page}.csv"
PUBLISH_KEY = "{job}/{iso}.csv"


def page_name(start: Column) -> Column:
    return F.concat(F.lit("data_from_"), start.cast("string"), F.lit(".csv"))


def simple_page_key(ts: str, start: Column) -> Column:
    return F.concat(F.lit(f"simple/{ts}/"), page_name(start))


def mapped_page_key(ts: str, page: Column, start: Column) -> Column:
    return F.concat(F.lit(f"{ts}/"), page.cast("string"), F.lit("/"), page_name(start))


def fixed_key(page: Column) -> Column:
    return F.concat(F.lit("test_"), page.cast("string"), F.lit(".csv"))


def publish_key(job: str, iso: str) -> str:
    return f"{job}/{iso}.csv"


def storage_path(key: str) -> str:
    """File-system path of an object key: ``:`` is stored as ``%3A``.

    Hadoop paths cannot hold a colon in a name (HDFS rejects it and listing
    fails), while keys built from ISO times contain several.
    """
    return key.replace(":", "%3A")


def request_url(base: str, endpoint: str, params: list[tuple[str, Column | str | int]]) -> Column:
    """``base + endpoint + '?' + k=v&...`` with names and values percent-encoded.

    A parameter may appear several times (a list parameter repeats its key).
    Spark's ``url_encode`` writes a space as ``+``; a URL query uses ``%20``.
    """
    pieces: list[Column] = []
    for i, (name, value) in enumerate(params):
        value_col = value if isinstance(value, Column) else F.lit(str(value))
        encoded = F.replace(F.url_encode(value_col.cast("string")), F.lit("+"), F.lit("%20"))
        name_enc = F.replace(F.url_encode(F.lit(name)), F.lit("+"), F.lit("%20"))
        pieces += [F.lit("?" if i == 0 else "&"), name_enc, F.lit("="), encoded]
    return F.concat(F.lit(base + endpoint), *pieces)


def batch_to_params(records: Column | str) -> Column:
    """Request parameters ``(lat, lon)`` for each city record of a batch, in order."""
    records = F.col(records) if isinstance(records, str) else records
    return F.transform(records, lambda c: F.struct(c["lat"].alias("lat"), c["lng"].alias("lon")))
