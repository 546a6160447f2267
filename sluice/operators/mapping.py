"""User functions applied to every element or to every batch of rows.

These are the extension points for logic that has no Column expression.
Both run as Arrow-batched pandas functions: ``map_rows`` over each partition's
record batches, ``map_batches`` over each batch group (a batch is bounded by
its size, so one group never holds an unbounded share of the data).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame


def map_rows(df: DataFrame, fn: Callable[..., pd.DataFrame], schema: str, **constants) -> DataFrame:
    """Apply ``fn(batch, **constants)`` to every record batch.

    ``fn`` receives a pandas frame of input rows and returns a frame with the
    ``schema`` columns, one result per element.
    """
    bound = partial(fn, **constants)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield bound(batch)

    return df.mapInPandas(run, schema)


def map_batches(df: DataFrame, batch: str, steps: Sequence[Callable[[pd.DataFrame], pd.DataFrame]],
                schema: str) -> DataFrame:
    """Run a chain of functions on each batch group; any number of rows out."""
    steps = list(steps)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return reduce(lambda acc, step: step(acc), steps, pdf)

    return df.groupBy(batch).applyInPandas(run, schema)
