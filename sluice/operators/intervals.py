"""Schedule intervals applied to event tables.

A schedule's runs become interval labels on rows: tumbling intervals, trailing
windows before each tick, hourly intervals with an afternoon gap, intervals of
manual triggers, and the intervals a schedule still owes (catch-up).  All are
half-open and in UTC, and all are Column expressions or joins; no task is
launched per interval.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.time import as_utc, truncate, utc_hour

# Hours the afternoon timetable leaves out: its gap is coded as 12 to 17, and
# its steps skip exactly the starts 13, 14, 15 and 16.
BLACKOUT_GAP = (12, 17)


def _seconds(every: timedelta | int) -> int:
    return int(every.total_seconds()) if isinstance(every, timedelta) else int(every)


def interval_start(ts: Column, every: timedelta | int) -> Column:
    """Start of the tumbling interval of length ``every`` holding ``ts`` (aligned to the epoch)."""
    return truncate(ts, _seconds(every))


def interval_aggregate(df: DataFrame, ts: str, every: timedelta | int, aggs: list[Column]) -> DataFrame:
    """Aggregate rows per tumbling interval; ``logical_date`` is the start."""
    step = _seconds(every)
    start = interval_start(F.col(ts), step)
    out = (df.where(F.col(ts).isNotNull())
           .groupBy(start.alias("logical_date"))
           .agg(*aggs)
           .withColumn("interval_end", F.col("logical_date") + F.make_dt_interval(secs=F.lit(step))))
    names = [c for c in out.columns if c not in ("logical_date", "interval_end")]
    return out.select("logical_date", "interval_end", *names)


def trailing_interval(df: DataFrame, ts: str, every: timedelta | int, lookback: timedelta | int,
                      aggs: list[Column]) -> DataFrame:
    """Aggregate, for each tick ``t`` (a multiple of ``every``), the rows in ``[t - lookback, t)``."""
    step, back = _seconds(every), _seconds(lookback)
    if back > step or back < 0:
        raise ValueError("lookback must lie between 0 and every")
    micros = F.unix_micros(F.col(ts))
    tick = micros - F.pmod(micros, F.lit(step * 1_000_000)) + F.lit(step * 1_000_000)
    labelled = (df.where(F.col(ts).isNotNull())
                .withColumn("_tick", tick)
                .where(micros >= F.col("_tick") - F.lit(back * 1_000_000)))
    out = (labelled.groupBy("_tick").agg(*aggs)
           .withColumn("logical_date", F.timestamp_micros(F.col("_tick") - F.lit(back * 1_000_000)))
           .withColumn("interval_end", F.timestamp_micros("_tick"))
           .drop("_tick"))
    names = [c for c in out.columns if c not in ("logical_date", "interval_end")]
    return out.select("logical_date", "interval_end", *names)


def in_blackout(ts: Column, gap: tuple[int, int] = BLACKOUT_GAP) -> Column:
    """True for hours strictly inside the gap (13 to 16 for the coded 12 to 17)."""
    hour = utc_hour(ts)
    return (hour > F.lit(gap[0])) & (hour < F.lit(gap[1]))


def blackout_intervals(df: DataFrame, ts: str, aggs: list[Column], start=None, end=None,
                       gap: tuple[int, int] = BLACKOUT_GAP) -> DataFrame:
    """Hourly intervals with an afternoon gap, bounded by ``start`` and ``end``."""
    rows = df.where(F.col(ts).isNotNull())
    hour = truncate(F.col(ts), 3600)
    if start is not None:
        rows = rows.where(hour >= F.lit(as_utc(start)))
    if end is not None:
        rows = rows.where(hour < F.lit(as_utc(end)))
    rows = rows.where(~in_blackout(F.col(ts), gap))
    out = (rows.groupBy(hour.alias("logical_date")).agg(*aggs)
           .withColumn("interval_end", F.col("logical_date") + F.expr("INTERVAL 1 HOUR")))
    names = [c for c in out.columns if c not in ("logical_date", "interval_end")]
    return out.select("logical_date", "interval_end", *names)


def adhoc_interval_start(trigger: Column, gap: tuple[int, int] = BLACKOUT_GAP) -> Column:
    """Start of the interval of a manual trigger.

    In the gap hours 12 to 17 the interval starts at 12 o'clock plus the
    trigger's minutes and seconds; otherwise it is the hour ending at the trigger.
    """
    hour = utc_hour(trigger)
    in_gap = hour.between(gap[0], gap[1])
    back = F.when(in_gap, hour - F.lit(gap[0])).otherwise(F.lit(1))
    return trigger - F.make_dt_interval(hours=back)


def expected_intervals(spark: SparkSession, start, end, every: timedelta, lookback: timedelta | None = None,
                       include_start: bool = True, hours_filter: Column | None = None) -> DataFrame:
    """The intervals a schedule owes between ``start`` and ``end``.

    Without ``lookback``: ``[t, t + every)`` for ticks ``start <= t < end``.
    With ``lookback``: ``[t - lookback, t)`` for ticks ``start < t <= end``.
    The table is generated with ``sequence`` from the schedule's bounds, so its
    size depends on the schedule, not on any data.
    """
    s, e = as_utc(start), as_utc(end)
    step = F.make_dt_interval(secs=F.lit(int(every.total_seconds())))
    if lookback is None:
        last = e - every
        ticks = spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(last), step)).alias("t"))
        out = ticks.select(F.col("t").alias("data_interval_start"),
                           (F.col("t") + step).alias("data_interval_end"))
    else:
        first = s + every
        back = F.make_dt_interval(secs=F.lit(int(lookback.total_seconds())))
        ticks = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(e), step)).alias("t"))
        out = ticks.select((F.col("t") - back).alias("data_interval_start"),
                           F.col("t").alias("data_interval_end"))
    if hours_filter is not None:
        out = out.where(hours_filter)
    return out


def missing_intervals(expected: DataFrame, done: DataFrame) -> DataFrame:
    """Expected intervals without a finished run, via an anti join."""
    return expected.join(done, ["data_interval_start", "data_interval_end"], "left_anti")


def ready_intervals(updates: DataFrame, group: Column, source: str, required: list[str],
                    start: str, end: str, updated: str) -> DataFrame:
    """Groups in which every required source has an update, with their span."""
    counted = updates.where(F.col(source).isin(required))
    return (counted.groupBy(group.alias("hour"))
            .agg(F.count_distinct(source).alias("producers"),
                 F.min(start).alias("first_run"), F.max(end).alias("last_run"),
                 F.max(updated).alias("last_update"))
            .where(F.col("producers") == F.lit(len(set(required)))))
