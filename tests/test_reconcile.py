"""Rows in which a copy differs from its source, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from sluice.operators.reconcile import reconcile_rows

SCHEMA = "k long, a string, b string"
SOURCE = [(1, "x", "y"), (1, "x", "y"), (2, None, "z"), (3, "same", "é"), (4, "lost", ""), (None, "no key", None), (5, "twice", "t"), (6, "", "a")]
SINK = [(1, "x", "y"), (2, "z", None), (3, "same", "é"), (None, "no key", "now"), (5, "twice", "t"), (5, "twice", "t"), (6, None, "a"), (7, "new", "n")]


def expected() -> dict:
    source, sink = Counter(SOURCE), Counter(SINK)
    rows = {r: (source[r], sink[r]) for r in source | sink if source[r] != sink[r]}
    signs = {k: {a > b for (x, *_), (a, b) in rows.items() if x == k} for k, *_ in rows}
    return {r: (a, b, "changed" if len(signs[r[0]]) == 2 else "missing" if a > b else "extra") for r, (a, b) in rows.items()}


@pytest.mark.parametrize("buckets", [1, 5, 1 << 16])
def test_every_difference_is_named(spark, buckets):
    source, sink = spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(SINK, SCHEMA)
    found = {tuple(r[:3]): tuple(r[3:]) for r in reconcile_rows(source, sink, "k", buckets).collect()}
    assert found == expected()
    assert sum(a - b for a, b, _ in found.values()) == len(SOURCE) - len(SINK)


def test_equal_tables_give_no_rows(spark):
    source = spark.createDataFrame(SOURCE, SCHEMA)
    assert reconcile_rows(source, spark.createDataFrame(SOURCE[::-1], SCHEMA).repartition(3), "k").count() == 0
    assert reconcile_rows(source.where("false"), source.where("false"), "k").count() == 0
    assert {r.finding for r in reconcile_rows(source, source.where("false"), "k").collect()} == {"missing"}
