"""Weather and sensor jobs against expected-result SQL, plus HTTP retries through a local transport."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from sluice.operators.http import HttpClient, RetryPolicy, fetch_with_retry
from sluice.plans import sensors as S
from sluice.plans import weather as WE
from sluice.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (WE.weather_collection, WE.WEATHER_COLLECTION_SQL),
    (WE.weather_batch_zip, WE.WEATHER_BATCH_ZIP_SQL),
    (WE.weather_fetch_outcome, WE.FETCH_OUTCOME_SQL),
    (WE.city_columns_read, WE.CITY_COLUMNS_SQL),
    (WE.city_chunks, WE.CITY_CHUNKS_SQL),
    (WE.city_batch_params, WE.CITY_PARAMS_SQL),
    (WE.cities_csv_replace, WE.CITIES_SQL),
    (S.status_classify, S.STATUS_CLASSIFY_SQL),
    (S.status_sensor_wait, S.SENSOR_WAIT_SQL),
    (WE.weather_run_health, WE.RUN_HEALTH_SQL),
])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)


def test_city_csv_keeps_text(spark, tmp_path):
    from sluice.sinks.files import csv_replace
    from sluice.sources.files import read_csv

    # Made-up city rows covering the text a CSV round trip tends to lose.
    rows = [(1, "NA", "", " Oslo ", 'He said "hi", ok'), (2, None, "Zürich", "x\ny", None),
            (3, "01/02/2022", "tab\there", "", "comma, and ''quote''")]
    schema = "id BIGINT, iso2 STRING, admin STRING, city STRING, note STRING"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "cities.csv")
    csv_replace(df, path)
    csv_replace(df, path)
    back = sorted(read_csv(spark, path, schema).collect())
    assert back == sorted(df.collect())


def test_city_sample_is_seeded(spark, tables):
    a = sorted(r["id"] for r in WE.city_sample(spark, tables, n=10, seed=0).collect())
    b = sorted(r["id"] for r in WE.city_sample(spark, tables, n=10, seed=0).collect())
    assert a == b and len(set(a)) == 10


def test_flatten_handles_missing_and_twice_encoded(spark):
    # Made-up answer bodies: complete, twice encoded, empty weather list, no wind.
    full = {"coord": {"lon": 1.5, "lat": 2.5}, "weather": [{"main": "Rain", "description": "light rain"}],
            "main": {"temp": 3.0, "feels_like": 1.0}, "wind": {"speed": 4.0}}
    bodies = [json.dumps(full), json.dumps(json.dumps(full)),
              json.dumps({**full, "weather": []}), json.dumps({k: v for k, v in full.items() if k != "wind"})]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i INT, body STRING")
    rows = {r["i"]: r for r in WE.flatten(df).collect()}
    assert rows[0]["weather"] == rows[1]["weather"] == "Rain" and rows[1]["lng"] == 1.5
    assert rows[2]["weather"] is None and rows[2]["temp"] == 3.0
    assert rows[3]["wind_speed"] is None


def test_fetch_with_retry_outcomes(spark):
    calls = {}

    def transport(method, url, body, headers, timeout):
        calls[url] = calls.get(url, 0) + 1
        if url.endswith("down"):
            return 503, "unavailable"
        if url.endswith("flaky") and calls[url] == 1:
            raise ConnectionError("dropped")
        return 200, "{}"

    client = HttpClient(policy=RetryPolicy(attempts=3, delay=0.0), transport=transport, concurrency=2)
    requests = spark.createDataFrame([("http://x/ok",), ("http://x/flaky",), ("http://x/down",)], "url STRING")
    got = {r["url"]: (r["status"], r["attempts"], r["error"])
           for r in fetch_with_retry(requests.coalesce(1), client).collect()}
    assert got["http://x/ok"] == (200, 1, None)
    assert got["http://x/flaky"] == (200, 2, None)
    assert got["http://x/down"] == (503, 3, "HTTP 503")
    with pytest.raises(ValueError):
        RetryPolicy(attempts=0)
    with pytest.raises(ValueError):
        HttpClient(method="PUT")


def test_requests_are_spread_over_tasks(spark):
    import os

    client = HttpClient(policy=RetryPolicy(attempts=1, delay=0.0), transport=lambda *request: (200, str(os.getpid())))
    requests = spark.range(400).select(F.concat(F.lit("http://x/"), "id").alias("url")).coalesce(1)
    workers = [r["response"] for r in fetch_with_retry(requests, client).collect()]
    assert len(workers) == 400 and len(set(workers)) > 1


def test_lookup_sends_each_request_once(spark):
    from sluice.operators.http import http_lookup

    def transport(method, url, body, headers, timeout):
        # Fails the first call of each request in a task; a second call answers.
        if url is None:
            raise ValueError("no request")
        seen = transport.seen
        seen[url] = seen.get(url, 0) + 1
        if seen[url] == 1:
            raise ConnectionError("dropped")
        return 200, '{"u": "%s"}' % url

    transport.seen = {}
    client = HttpClient(policy=RetryPolicy(attempts=3, delay=0.0), transport=transport, concurrency=2)
    rows = [(i, "hot") for i in range(40)] + [(100, "a"), (101, "b"), (102, None)]
    df = spark.createDataFrame(rows, "id INT, key STRING")
    got = http_lookup(df, F.concat(F.lit("http://x/"), F.col("key")), client).collect()
    assert len(got) == len(rows)
    by_id = {r["id"]: r for r in got}
    # Every row of the repeated request shares one answer, fetched on its second attempt.
    assert all(by_id[i]["attempts"] == 2 and by_id[i]["response"] == '{"u": "http://x/hot"}' for i in range(40))
    assert by_id[101]["status"] == 200 and by_id[101]["attempts"] == 2
    assert by_id[102]["url"] is None and by_id[102]["error"] is not None


def test_sensor_rules(spark):
    # Made-up pokes: run 1 succeeds in time, run 2 only after 600 s, run 3 never.
    rows = [(1, 1, 1, 0.0, 500, None), (2, 1, 2, 10.0, 199, None), (3, 1, 3, 20.0, 208, '{"code": 208, "description": "x"}'),
            (4, 1, 3, 20.0, 208, '{"code": 208, "description": "x"}'),
            (5, 2, 1, 100.0, 404, None), (6, 2, 2, 701.0, 200, '{"code": 200, "description": "OK"}'),
            (7, 3, 1, 5.0, 209, None)]
    polls = spark.createDataFrame(rows, "poll_id BIGINT, run_id BIGINT, poke INT, timestamp DOUBLE, "
                                        "status_code INT, json_response STRING")
    got = {r["run_id"]: (r["succeeded"], r["code"], r["waited_s"]) for r in S.sensor_outcomes(polls).collect()}
    assert got == {1: (True, 208, 20.0), 2: (False, None, None), 3: (False, None, None)}


def made_up_cities(spark, folder, n: int) -> str:
    """A tables folder with ``n`` cities made up for the test; city i has id 10 * i, latitude i and longitude -i."""
    rows = [(10 * i, f"Town {i}", f"Town {i}", float(i), float(-i), "Nowhere", "NA", "NWH", None, "", None) for i in range(n)]
    spark.createDataFrame(rows, SCHEMAS["world_cities"]).repartition(3).write.parquet(f"{folder}/world_cities.parquet")
    return str(folder)


def test_cities_are_chunked_in_id_order(spark, tmp_path):
    chunks = WE.city_chunks(spark, made_up_cities(spark, tmp_path, 12)).orderBy("batch").collect()
    assert [(c.batch, c.n) for c in chunks] == [(0, 5), (1, 5), (2, 2)]
    assert [r.city_ascii for c in chunks for r in c.cities] == [f"Town {i}" for i in range(12)]


def test_no_cities_give_no_chunks(spark, tmp_path):
    assert WE.city_chunks(spark, made_up_cities(spark, tmp_path, 0)).collect() == []


def test_parameters_stand_beside_their_cities(spark, tmp_path):
    batches = WE.city_batch_params(spark, made_up_cities(spark, tmp_path, 7)).orderBy("batch").collect()
    assert [[(p.lat, p.lon) for p in b.params] for b in batches] == [[(i, -i) for i in range(5)], [(5, -5), (6, -6)]]
    assert all([(p.lat, p.lon) for p in b.params] == [(c.lat, c.lng) for c in b.cities] for b in batches)


def test_parameters_for_single_cities(spark, tmp_path):
    batches = WE.city_batch_params(spark, made_up_cities(spark, tmp_path, 3), size=1).orderBy("batch").collect()
    assert [(b.batch, [p.lat for p in b.params]) for b in batches] == [(0, [0]), (1, [1]), (2, [2])]


def test_a_sample_holds_whole_distinct_cities(spark, tmp_path):
    folder = made_up_cities(spark, tmp_path, 40)
    drawn = WE.city_sample(spark, folder, n=25).collect()
    assert len({r.id for r in drawn}) == 25
    assert all(r.city_ascii == f"Town {r.id // 10}" and r.lat == r.id / 10 for r in drawn)


def test_samples_of_none_all_and_too_many_cities(spark, tmp_path):
    folder = made_up_cities(spark, tmp_path, 6)
    assert [WE.city_sample(spark, folder, n=n, seed=0).count() for n in (0, 6)] == [0, 6]
    with pytest.raises(ValueError, match="cannot draw 7 rows from 6"):
        WE.city_sample(spark, folder, n=7, seed=0)


def test_every_sampled_city_gets_its_answer(spark, tmp_path):
    # A made-up answer that repeats the latitude asked for as the temperature.
    def transport(method, url, body, headers, timeout):
        return 200, '{"main": {"temp": %s}}' % url.split("lat=")[1].split("&")[0]

    client = HttpClient(policy=RetryPolicy(attempts=1, delay=0.0), transport=transport, concurrency=2)
    rows = WE.live_weather_lookup(spark, made_up_cities(spark, tmp_path, 30), n=8, client=client).collect()
    assert len({r.city_id for r in rows}) == 8 and all(r.temp == r.city_id / 10 for r in rows)


def test_a_city_without_an_answer_keeps_the_error(spark, tmp_path):
    client = HttpClient(policy=RetryPolicy(attempts=2, delay=0.0), transport=lambda *request: (503, "down"), concurrency=2)
    rows = WE.live_weather_lookup(spark, made_up_cities(spark, tmp_path, 3), n=3, client=client).collect()
    assert [(r.status, r.attempts, r.error, r.temp) for r in rows] == [(503, 2, "HTTP 503", None)] * 3
