"""Register extraction and history against a plain Python reading of the same answers."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timezone
from urllib.parse import parse_qs, urlparse

import pytest

from sluice.operators.http import HttpClient, RetryPolicy
from sluice.plans import registers as R
from sluice.sources.tables import FIRE_INGEST_COLUMNS, read_table


def _first_answers(spark, tables):
    """Body of the first success within three tries of every request."""
    rows = sorted(read_table(spark, tables, "page_answers").collect(), key=lambda r: (r.attempt, r.answer_id), reverse=True)
    return {(r.register_id, r.run_ts, r.endpoint, r.start): r.body for r in rows if r.attempt in (1, 2, 3) and 200 <= r.status < 300}


def _parse(body):
    try:
        value = json.loads(body)
        return json.loads(value) if isinstance(value, str) else value
    except (TypeError, ValueError):
        return None


def _records(answers):
    whole = lambda value: None if value is None else int(value)
    for (register, run, endpoint, start), body in answers.items():
        page = _parse(body)
        if endpoint == R.PAGE_ENDPOINT and start is not None and isinstance(page, list):
            for pos, record in enumerate(page):
                fields = {c: record.get(c) for c in FIRE_INGEST_COLUMNS}
                yield (register, run, start, pos, *(whole(v) if c in R.WHOLE_NUMBERS else v for c, v in fields.items()))


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_extraction_equals_plain_reading(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = [tuple(r) for r in R.rest_paged_scan(spark, tables).collect()]
    expected = list(_records(_first_answers(spark, tables)))
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_history_equals_plain_reading(spark, request, folder):
    tables = request.getfixturevalue(folder)
    answers, held = _first_answers(spark, tables), defaultdict(dict)
    for register, run, start, pos, fire, *values in sorted(_records(answers), key=lambda r: r[:4]):
        if fire is not None:
            held[register, run][fire] = tuple(values)
    counts = {key[:2]: _parse(body) for key, body in answers.items() if key[2] == R.COUNT_ENDPOINT}
    runs = defaultdict(list)
    for (register, run), count in sorted(counts.items()):
        if isinstance(count, (int, float)) and len(held[register, run]) >= count:
            runs[register].append(run)
    expected = []
    for register, complete in runs.items():
        for fire in set().union(*(held[register, run] for run in complete)):
            before = None
            for run, following in zip(complete, complete[1:] + [None]):
                values = held[register, run].get(fire)
                if values is not None and values == before:
                    expected[-1][3] = following
                elif values is not None:
                    expected.append([register, fire, run, following, *values])
                before = values
    got = [list(r) for r in R.register_history(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_live_service_runs_through_the_same_plan(spark, tmp_path):
    # A made-up service of five fires in pages of two; its last page always fails.
    def service(method, url, body, headers, timeout):
        asked = parse_qs(urlparse(url).query)
        if "start" not in asked:
            return 200, "5"
        start = int(asked["start"][0])
        return (503, "[]") if start == 4 else (200, json.dumps([{"FOD_ID": start + i} for i in range(int(asked["limit"][0]))]))

    extractions = spark.createDataFrame([(1, datetime(2024, 1, 1, tzinfo=timezone.utc), 2)], "register_id long, run_ts timestamp, page_limit int")
    fetch = R.live_fetch("http://service.invalid", HttpClient(policy=RetryPolicy(attempts=2, delay=0), transport=service))
    rows = R.extract_registers(spark, extractions, fetch, f"{tmp_path}/pages").collect()
    assert sorted((r.start, r.pos, r.FOD_ID) for r in rows) == [(0, 0, 0), (0, 1, 1), (2, 0, 2), (2, 1, 3)]
    assert [r.start for r in spark.read.parquet(f"{tmp_path}/pages/missing_pages").collect()] == [4]
