"""Row positions, page plans, page slices, chunks and exact samples.

Positions in a global order are computed without a single-partition window:
rows are dealt over range partitions by the key, numbered inside each one by
the task that sorts it, and shifted by the number of rows in the partitions
before.  A seeded random number breaks ties, so a key value (or NULL) that
holds a large share of the rows is spread over several partitions too.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sluice.session import fresh_folder

# Rows that one task sorts and numbers.
ROWS_PER_PART = 250_000
# Low bits of ``monotonically_increasing_id`` that count rows within a partition.
ROW_BITS = 33
# Bits by which a draw counts rows at a time, and rows it puts in order at the end.
DRAW_BITS = 16
ORDERED_ROWS = 10_000
# Ranges of keys that a page counts at a time.
KEY_RANGES = 1024


def assign_positions(df: DataFrame, key: str, position: str = "position", tiebreak: Sequence[str] = (),
                     rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Add the 0-based position of each row in ``key`` order.

    Rows with equal keys get distinct consecutive positions (in ``tiebreak``
    order, otherwise any order).  NULL keys come first.  The numbered rows are
    written once to the shared folder, so counting, shifting and any retried
    task see the same order.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, "positions")
    parts = max(1, math.ceil(df.count() / rows_per_part))
    order = [F.col(c).asc_nulls_first() for c in (key, *tiebreak)] + [F.col("_tie")]
    numbered = (df.withColumn("_tie", F.rand(11)).repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .drop("_tie").withColumn("_row", F.monotonically_increasing_id()))
    numbered.write.parquet(folder)
    placed = (spark.read.schema(numbered.schema).parquet(folder)
              .withColumn("_part", F.shiftright("_row", ROW_BITS)))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per part.
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (placed.join(offsets, "_part")
            .withColumn(position, F.col("_offset") + F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
            .select(*df.columns, position))


def assign_batches(df: DataFrame, key: str, size: int, batch: str = "batch",
                   position: str = "position", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Position in ``key`` order plus ``batch = position div size``."""
    if size < 1:
        raise ValueError("size must be at least 1")
    return (assign_positions(df, key, position, tiebreak=tiebreak)
            .withColumn(batch, F.expr(f"`{position}` div {int(size)}")))


def plan_pages(counts: DataFrame, size: int, n: str = "row_count") -> DataFrame:
    """Page ranges for a row count: ``ceil(n / size)`` pages.

    ``batch_end`` is exclusive and not clamped to ``n``; a count of 0 gives no
    pages.  ``counts`` holds one row per table to plan.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    pages = F.sequence(F.lit(0).cast("bigint"), (F.ceil(F.col(n) / F.lit(size)) - 1).cast("bigint"))
    return (counts.where(F.col(n) > 0)
            .select("*", F.explode(pages).alias("page"))
            .withColumn("batch_start", F.col("page") * F.lit(size))
            .withColumn("batch_end", F.col("batch_start") + F.lit(size)))


def _key_range(df: DataFrame, key: str, start: int, limit: int, enough: int) -> tuple[DataFrame, int]:
    """The rows whose whole-number keys lie near positions ``[start, start + limit)``, and the number of rows before them.

    Rows are counted by equal key ranges, then again within the ranges that hold
    the page, until about ``enough`` rows are left.  Nothing is put in order.
    """
    k = F.col(key)
    low, high, total, present = df.agg(F.min(k), F.max(k), F.count("*"), F.count(k)).first()
    before = total - present
    if start >= total or not limit:
        return df.where(F.lit(False)), 0
    # Rows without a key come first; keys too far apart for 64 bits are left alone.
    if start < before or high - low >= 2**62:
        return df, 0
    inside = present
    while inside > enough and high > low:
        width = (high - low) // KEY_RANGES + 1
        number = F.expr(f"(cast(`{key}` as bigint) - ({low})) div {width}")
        counts = dict(df.where(k.between(low, high)).groupBy(number).count().collect())
        first = last = None
        passed = before
        for place in sorted(counts):
            if passed <= start:
                first, before = place, passed
            if passed < start + limit:
                last = place
            passed += counts[place]
        inside = sum(n for place, n in counts.items() if first <= place <= last)
        low, high, was = low + first * width, min(high, low + (last + 1) * width - 1), (low, high)
        if was == (low, high):
            break
    return df.where(k.between(low, high)), before


def page_slice(df: DataFrame, key: str, start: int, limit: int, position: str | None = None,
               rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Rows at positions ``[start, start + limit)`` in ``key`` order.

    Whole-number keys are first counted by ranges, so only rows near the page
    are put in order.  Their key column alone tells the first and last key of the
    page; only rows between those two are then read, with the bounds pushed
    into the scan, and numbered.  Rows with equal keys are in no fixed order,
    so with repeated keys pages taken by separate calls are disjoint only when
    the input keeps its order.
    """
    if start < 0 or limit < 0:
        raise ValueError("start and limit must not be negative")
    skipped = 0
    if isinstance(df.schema[key].dataType, IntegralType):
        df, skipped = _key_range(df, key, start, limit, max(rows_per_part, 2 * limit))
    keys = assign_positions(df.select(key), key, "_pos", rows_per_part=rows_per_part)
    inside = (F.col("_pos") >= start - skipped) & (F.col("_pos") < start - skipped + limit)
    ends = keys.where(inside).agg(F.count("*").alias("n"), F.min(F.struct("_pos", key)).alias("first"),
                                  F.max(F.struct("_pos", key)).alias("last")).first()
    if not ends["n"]:
        empty = df.where(F.lit(False))
        return empty if position is None else empty.withColumn(position, F.lit(0).cast("bigint"))
    low, high = ends["first"][key], ends["last"][key]
    before = keys.where(F.col(key).eqNullSafe(F.lit(low))).agg(F.min("_pos")).first()[0]
    if high is None:
        wanted = F.col(key).isNull()
    else:
        wanted = (F.col(key) <= F.lit(high)) & (F.lit(True) if low is None else F.col(key) >= F.lit(low))
        wanted = wanted | F.col(key).isNull() if low is None else wanted
    numbered = assign_positions(df.where(wanted), key, "_pos", rows_per_part=rows_per_part)
    page = numbered.withColumn("_pos", F.col("_pos") + F.lit(before)).where(inside)
    return page.withColumn(position, F.col("_pos") + skipped).drop("_pos") if position else page.drop("_pos")


def sample_exact(df: DataFrame, n: int, key: str, seed: int | None = None) -> DataFrame:
    """Exactly ``n`` distinct rows without replacement.

    A hash of the seed and the ``key`` orders the rows, so with a seed (0 is a valid one) the
    draw does not depend on partitioning.  Asking for more rows than exist fails.

    The draw is a filter: rows are counted by the leading bits of their hash to
    find the value below which ``n`` rows lie.  Only the few rows that share
    the last value's bits are put in order, so no task holds the whole sample.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    seed = random.getrandbits(62) if seed is None else seed
    drawn = df.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key).cast("string")))
    rows, left, shift = drawn, n, 64
    while True:
        shift -= DRAW_BITS
        leading = F.shiftright("_draw", shift)
        # At most 2 ** DRAW_BITS counts.
        counts = sorted(tuple(r) for r in rows.groupBy(leading).count().collect())
        if shift == 64 - DRAW_BITS and n > (available := sum(count for _, count in counts)):
            raise ValueError(f"cannot draw {n} rows from {available}")
        if not n:
            return df.limit(0)
        for last, count in counts:
            if count >= left:
                break
            left -= count
        if count == left:
            return drawn.where(leading <= last).drop("_draw")
        rows = drawn.where(leading == last)
        if count <= ORDERED_ROWS or not shift:
            return drawn.where(leading < last).unionByName(rows.orderBy("_draw", key).limit(left)).drop("_draw")


def chunk_records(df: DataFrame, key: str, size: int, record_columns: Sequence[str],
                  batch: str = "batch", name: str = "records") -> DataFrame:
    """Pack rows into arrays of at most ``size`` records in ``key`` order."""
    batched = assign_batches(df, key, size, batch=batch)
    record = F.struct(*[F.col(f"`{c}`") for c in record_columns])
    return (batched.groupBy(batch)
            .agg(F.array_sort(F.collect_list(F.struct(F.col("position").alias("_p"), record.alias("_r"))))
                 .alias("_items"))
            .select(batch, F.transform("_items", lambda s: s["_r"]).alias(name)))
