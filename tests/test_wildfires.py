"""Fire register jobs against expected-result SQL, plus paging and JSON laws."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sluice.operators import paging
from sluice.plans import wildfires as W
from sluice.sinks.files import csv_write_objects
from sluice.sources.files import file_inventory
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (W.register_row_count, W.ROW_COUNT_SQL),
    (W.wildfire_paged_ingest, W.INGEST_SQL),
    (W.wildfire_counts_per_year, W.YEAR_COUNTS_SQL),
    (W.merge_year_count_maps, W.YEAR_COUNTS_SQL),
    (W.dataset_file_producer, W.DATASET_OBJECTS_SQL),
    (W.fire_columns_select, W.COLUMNS_SQL),
    (W.fire_batch_assign, W.BATCH_ASSIGN_SQL),
    (W.fire_page, W.PAGE_SQL),
    (W.page_request_urls, W.PAGE_URLS_SQL),
    (W.landing_object_keys, W.OBJECT_KEYS_SQL),
])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)


def test_partial_counts_json_equals_rows(spark, tables):
    rows = W.fire_partial_counts(spark, tables).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r["page"], {})[str(r["FIRE_YEAR"])] = r["fires"]
    for r in rows:
        assert json.loads(r["counts_json"]) == by_page[r["page"]]


def test_pages_encode_round_trip(spark, tables):
    pages = W.fire_pages_encode(spark, tables)
    decoded = W.decode_pages(pages, W.FIRE_INGEST_COLUMNS).drop("page")
    source = W.fires(spark, tables).select(*W.FIRE_INGEST_COLUMNS)
    assert decoded.exceptAll(source).count() == 0 and source.exceptAll(decoded).count() == 0
    assert sorted(r["n"] for r in pages.collect()) == sorted(
        r["count"] for r in W.fire_batch_assign(spark, tables).groupBy("batch").count().collect())


def test_twice_encoded_body_and_lengths(spark):
    # Made-up page bodies: one plain, one encoded a second time, one empty, one not an array.
    body = json.dumps([{"FOD_ID": 1, "COUNTY": None}, {"FOD_ID": 2, "COUNTY": "Élan"}])
    pages = spark.createDataFrame([(0, 0, body), (1, 2, json.dumps(body)), (2, 4, "[]"), (3, 6, '{"a": 1}')],
                                  "page BIGINT, start BIGINT, body STRING")
    lengths = {r["page"]: r["data_length"] for r in W.page_lengths(pages).collect()}
    assert lengths == {0: 2, 1: 2, 2: 0, 3: None}
    rows = W.decode_pages(pages.where("page < 2"), ["FOD_ID", "COUNTY"]).collect()
    assert sorted((r["page"], r["FOD_ID"], r["COUNTY"]) for r in rows) == [
        (0, 1, None), (0, 2, "Élan"), (1, 1, None), (1, 2, "Élan")]


def test_positions_cover_every_row_once(spark):
    # Many ranges over few rows: positions must still be 0..n-1 with ties kept apart.
    df = spark.createDataFrame([(k % 37,) for k in range(500)] + [(None,)], "k BIGINT")
    pos = paging.assign_positions(df, "k", rows_per_part=60).collect()
    assert sorted(r["position"] for r in pos) == list(range(501))
    ordered = sorted(pos, key=lambda r: r["position"])
    keys = [r["k"] for r in ordered]
    assert keys[0] is None and keys[1:] == sorted(k for k in keys if k is not None)


def test_page_slice_bounds(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    assert [r["k"] for r in paging.page_slice(df, "k", 990, 20).orderBy("k").collect()] == list(range(990, 1000))
    assert paging.page_slice(df, "k", 1000, 20).count() == 0
    assert paging.page_slice(spark.range(0).withColumnRenamed("id", "k"), "k", 0, 5).count() == 0


def test_plan_pages_by_hand(spark):
    counts = spark.createDataFrame([(380,)], "row_count BIGINT")
    plan = paging.plan_pages(counts, 80).orderBy("page").collect()
    assert [r["batch_start"] for r in plan] == [0, 80, 160, 240, 320] and plan[-1]["batch_end"] == 400
    assert paging.plan_pages(spark.createDataFrame([(0,)], "row_count BIGINT"), 80).count() == 0


def test_sample_exact(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "k")
    a = [r["k"] for r in paging.sample_exact(df, 7, "k", seed=0).collect()]
    b = [r["k"] for r in paging.sample_exact(df.repartition(5), 7, "k", seed=0).collect()]
    assert len(set(a)) == 7 and sorted(a) == sorted(b)
    assert paging.sample_exact(df, 0, "k", seed=1).count() == 0
    with pytest.raises(ValueError):
        paging.sample_exact(df, 51, "k")


def test_chunks_of_five(spark):
    df = spark.range(0, 25).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    chunks = paging.chunk_records(df, "k", 5, ["k", "v"]).orderBy("batch").collect()
    assert [len(c["records"]) for c in chunks] == [5] * 5
    assert [r["k"] for r in chunks[1]["records"]] == [5, 6, 7, 8, 9]


def test_ingest_rerun_replaces_objects(spark, tables, tmp_path):
    bucket = str(tmp_path / "bucket")
    first = W.wildfire_paged_ingest(spark, tables, size=3000, bucket=bucket).count()
    second = W.wildfire_paged_ingest(spark, tables, size=3000, bucket=bucket).count()
    assert first == second == W.fires(spark, tables).count()


def stored_objects(spark, folder: str) -> set[str]:
    return {r.path.split(f"{folder}/")[1] for r in file_inventory(spark, folder).collect()}


def test_pages_are_stored_at_their_keys(spark, tables, tmp_path):
    bucket = str(tmp_path / "bucket")
    for size in (1_000, 3_000):
        rows = W.wildfire_paged_ingest(spark, tables, size=size, bucket=bucket)
        # The second run has fewer pages, and none of the first run's may stay.
        assert stored_objects(spark, bucket) == {r.object_key for r in rows.select("object_key").distinct().collect()}
    W.wildfire_counts_per_year(spark, tables, size=4_000, bucket=f"{bucket}-years")
    keys = W.landing_object_keys(spark, tables, size=4_000).collect()
    assert stored_objects(spark, f"{bucket}-years") == {r.mapped_key for r in keys}
    W.dataset_file_producer(spark, tables, pages=3, bucket=f"{bucket}-fixed")
    assert stored_objects(spark, f"{bucket}-fixed/objects") == {"test_0.csv", "test_1.csv", "test_2.csv"}


def test_a_failed_task_leaves_no_object(spark, tmp_path):
    rows = spark.range(20).selectExpr("concat('o', id % 4) as name", "if(id = 17, raise_error('broken'), id) as value")
    with pytest.raises(Exception, match="broken"):
        csv_write_objects(rows, str(tmp_path / "out"), "name")
    assert not [p for p in (tmp_path / "out").rglob("o*")]


@pytest.mark.parametrize("ordered_rows", [10_000, 1])
def test_samples_grow_by_the_same_order(spark, monkeypatch, ordered_rows):
    monkeypatch.setattr(paging, "DRAW_BITS", 4)
    monkeypatch.setattr(paging, "ORDERED_ROWS", ordered_rows)
    df = spark.range(3_000).selectExpr("id as k", "id % 7 as other")
    drawn = [{r["k"] for r in paging.sample_exact(df, n, "k", seed=0).collect()} for n in (1, 40, 1_500, 3_000)]
    assert [len(d) for d in drawn] == [1, 40, 1_500, 3_000]
    assert all(small < large for small, large in zip(drawn, drawn[1:]))
    # Copies of one row cannot be told apart by a hash; still exactly n come back.
    same = spark.range(200).selectExpr("1 as k")
    assert paging.sample_exact(same, 30, "k", seed=3).count() == 30
    assert paging.sample_exact(df, 5, "k").count() == 5


def test_only_rows_near_a_page_are_put_in_order(spark, monkeypatch):
    monkeypatch.setattr(paging, "KEY_RANGES", 8)
    keys = sorted([i * i - 5_000 for i in range(900)] + [77] * 300 + [-2**40, 2**40])
    df = spark.createDataFrame([(k,) for k in [*keys, None, None]], "k long").repartition(4)
    for start, limit in [(0, 3), (2, 1), (5, 40), (150, 20), (400, 100), (1_195, 50), (1_203, 1), (1_204, 5), (9, 0)]:
        page = paging.page_slice(df, "k", start, limit, position="p", rows_per_part=50).orderBy("p").collect()
        assert [(r.p, r.k) for r in page] == list(enumerate([None, None, *keys]))[start:start + limit]
    near, before = paging._key_range(df, "k", 1_000, 10, 50)
    assert near.count() <= 200 and before == 2 + sum(k < near.agg(F.min("k")).first()[0] for k in keys)
