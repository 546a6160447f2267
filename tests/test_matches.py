"""Match jobs against expected-result SQL, plus quarantine and paging laws."""

from __future__ import annotations

import pytest

from sluice.plans import matches as M
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (M.match_scores_load, M.MATCHES_TYPED_SQL),
    (M.match_standings, M.STANDINGS_SQL),
    (M.match_page_plan, M.MATCH_PAGE_PLAN_SQL),
    (M.match_scores_paged_copy, M.MATCH_PAGED_COPY_SQL),
    (M.mapped_sum_plus_constant, M.MAPPED_SUM_SQL),
    (M.map_rows_fixed_args, M.GOAL_LINE_SQL),
])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)


def test_quarantine_law_on_odd_rows(spark, odd_tables, tmp_path):
    target = str(tmp_path / "typed")
    typed = M.match_scores_load(spark, odd_tables, target)
    rejected = spark.read.parquet(f"{target}/quarantine")
    assert typed.count() + rejected.count() == M.matches(spark, odd_tables).count()


def test_day_first_dates(spark):
    from sluice.functions.time import parse_day_first

    df = spark.createDataFrame([("01/02/2022",), ("1/2/22",), ("31/02/2022",), (None,)], "d STRING")
    got = [r[0] for r in df.select(parse_day_first("d")).collect()]
    assert str(got[0]) == "2022-02-01 00:00:00" and got[1:] == [None, None, None]


def test_mapped_sum_by_hand(spark):
    from pyspark.sql import functions as F

    from sluice.operators.relational import map_sum

    df = spark.createDataFrame([(i,) for i in range(1, 6)] + [(None,)], "number INT")
    assert map_sum(df, F.col("number") + 42).collect()[0][0] == 225
    assert map_sum(df.where("false"), F.col("number") + 42).collect()[0][0] == 0
