"""Paged REST extraction through a local transport, and file sources."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlparse

import pytest

from sluice.operators.http import HttpClient, RetryPolicy
from sluice.sources import files as sources
from sluice.sources.rest import rest_fetch, rest_paged_scan


class RecordsService:
    """A local stand-in for a paged endpoint over made-up records."""

    def __init__(self, n: int, fail_pages: tuple[int, ...] = ()):
        self.records = [{"FOD_ID": i, "FIRE_YEAR": 1992 + i % 5, "COUNTY": None if i % 3 else f"C{i}"}
                        for i in range(n)]
        self.fail_pages = fail_pages

    def __call__(self, method, url, body, headers, timeout):
        parsed = urlparse(url)
        if parsed.path.endswith("/count"):
            return 200, str(len(self.records))
        q = parse_qs(parsed.query)
        start, limit = int(q["start"][0]), int(q["limit"][0])
        if start in self.fail_pages:
            return 500, "boom"
        cols = q.get("columns")
        page = self.records[start:start + limit]
        if cols:
            page = [{c: r[c] for c in cols} for r in page]
        return 200, json.dumps(page)


def _client(service):
    return HttpClient(policy=RetryPolicy(attempts=2, delay=0.0), transport=service, concurrency=2)


def test_paged_scan_reads_every_record_once(spark):
    service = RecordsService(23)
    df = rest_paged_scan(spark, "http://svc", "/page", "FOD_ID BIGINT, FIRE_YEAR INT, COUNTY STRING", 5,
                         _client(service), count_endpoint="/count", columns=["FOD_ID", "FIRE_YEAR", "COUNTY"])
    rows = sorted((r["FOD_ID"], r["page"]) for r in df.collect())
    assert [r[0] for r in rows] == list(range(23))
    assert {r[1] for r in rows} == {0, 1, 2, 3, 4}


def test_paged_scan_with_no_rows(spark):
    df = rest_paged_scan(spark, "http://svc", "/page", "FOD_ID BIGINT", 5, _client(RecordsService(0)),
                         count_endpoint="/count")
    assert df.count() == 0


def test_failed_page_fails_or_is_kept(spark):
    service = RecordsService(10, fail_pages=(5,))
    with pytest.raises(Exception):
        rest_paged_scan(spark, "http://svc", "/page", "FOD_ID BIGINT", 5, _client(service), count=10).collect()
    requests = spark.createDataFrame([("http://svc/page?start=0&limit=5",), ("http://svc/page?start=5&limit=5",)],
                                     "url STRING")
    kept = rest_fetch(requests, "FOD_ID BIGINT", _client(service), on_error="keep").collect()
    assert sorted(r["FOD_ID"] for r in kept if r["error"] is None) == [0, 1, 2, 3, 4]
    assert [r["error"] for r in kept if r["error"] is not None] == ["HTTP 500"]


def test_json_parts_round_trip(spark, tmp_path):
    from sluice.sinks.files import json_stage

    # Made-up rows with NULLs and repeats, staged in batches of two.
    rows = [(0, 0, "a", 1.5), (0, 1, None, None), (1, 2, "a", 1.5), (1, 3, "a", 1.5)]
    df = spark.createDataFrame(rows, "batch BIGINT, position BIGINT, name STRING, value DOUBLE")
    json_stage(df, str(tmp_path / "parts"), "batch", "position")
    back = sources.json_parts_scan(spark, str(tmp_path / "parts"), "name STRING, value DOUBLE")
    assert sorted(back.collect(), key=repr) == sorted(df.select("name", "value").collect(), key=repr)
    empty = sources.json_parts_scan(spark, str(tmp_path / "none"), "name STRING, value DOUBLE")
    assert empty.count() == 0 and empty.columns == ["name", "value"]


def test_file_inventory_skips_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")
    (tmp_path / "empty.csv").write_text("")
    listed = sources.file_inventory(spark, str(tmp_path)).collect()
    assert [r["path"].rsplit("/", 1)[1] for r in listed] == ["a.csv"]


def test_unknown_columns_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        sources.csv_read_columns(spark, str(tmp_path), "a STRING, b STRING", ["a", "c"])
