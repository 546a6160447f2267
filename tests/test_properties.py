"""Property tests: positions, pages and merged counts on generated small tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import paging
from sluice.plans import wildfires as W

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60)


@SETTINGS
@given(values=keys, size=st.integers(3, 70))
def test_positions_are_a_permutation_in_key_order(spark, values, size):
    df = spark.createDataFrame([(v,) for v in values], "k BIGINT")
    rows = sorted(paging.assign_positions(df, "k", rows_per_part=size).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(len(values)))
    ordered = [r["k"] for r in rows]
    nulls = sum(v is None for v in values)
    assert all(v is None for v in ordered[:nulls])
    assert ordered[nulls:] == sorted(v for v in values if v is not None)


@SETTINGS
@given(n=st.integers(0, 40), size=st.integers(1, 9), start=st.integers(0, 45), limit=st.integers(0, 12))
def test_pages_cover_each_row_once(spark, n, size, start, limit):
    df = spark.range(n).select((F.col("id") * 3).alias("k"))
    plan = paging.plan_pages(spark.createDataFrame([(n,)], "row_count BIGINT"), size).collect()
    assert sorted(r["batch_start"] for r in plan) == list(range(0, n, size))
    got = sorted(r["k"] for r in paging.page_slice(df, "k", start, limit).collect())
    assert got == [3 * i for i in range(start, min(n, start + limit))]


@SETTINGS
@given(years=st.lists(st.one_of(st.none(), st.integers(1992, 1996)), max_size=40), size=st.integers(1, 12))
def test_merged_partials_equal_a_direct_count(spark, years, size):
    df = spark.createDataFrame([(i, y) for i, y in enumerate(years)], "FOD_ID BIGINT, FIRE_YEAR INT")
    partials = W.with_counts_json(W.partial_year_counts(W.paged(df, size))).select("page", "counts_json").distinct()
    merged = {(r["FIRE_YEAR"], r["is_total"]): r["fires"] for r in W.merge_count_maps(partials).collect()}
    direct = {}
    for y in years:
        if y is not None:
            direct[(y, False)] = direct.get((y, False), 0) + 1
    direct[(None, True)] = sum(v for v in direct.values())
    assert merged == direct
