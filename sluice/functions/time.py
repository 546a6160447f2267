"""Time conversions and run labels as Column expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(value: str | datetime) -> datetime:
    """A run time as an aware UTC datetime; text is read as ISO-8601, UTC if no offset."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def run_id(run: str | datetime) -> str:
    """Compact run id, ``yyyyMMddTHHmmss``; it keeps colons out of paths."""
    return as_utc(run).strftime("%Y%m%dT%H%M%S")


def run_iso(run: str | datetime) -> str:
    """ISO text with offset, ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    return as_utc(run).strftime("%Y-%m-%dT%H:%M:%S+00:00")


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds (whole or fractional) to a UTC instant, to the microsecond."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.round(c.cast("double") * F.lit(1_000_000)).cast("bigint"))


def parse_day_first(c: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a TIMESTAMP_NTZ at midnight; NULL when the text has
    another shape (``1/2/22``) or is no calendar date (``31/02/2022``)."""
    c = F.col(c) if isinstance(c, str) else c
    well_formed = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    parsed = F.try_to_date(c, "dd/MM/yyyy").cast("timestamp_ntz")
    return F.when(well_formed, parsed)


DAY_MICROS = 86_400_000_000


def utc_hour(c: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.pmod(F.unix_micros(c), F.lit(DAY_MICROS)) / F.lit(3_600_000_000)).cast("int")


def truncate(c: Column | str, seconds: int) -> Column:
    """Start of the interval of ``seconds`` holding an instant, aligned to the epoch."""
    c = F.col(c) if isinstance(c, str) else c
    step = int(seconds) * 1_000_000
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def format_run_time(c: Column | str, style: str) -> Column:
    """Render a timestamp in UTC as ``iso`` (with +00:00), ``nodash`` or ``plain`` text.

    A fraction of a second is shown as ``.ffffff`` in ``iso`` and ``plain`` and
    dropped in ``nodash``.  The text is assembled from epoch microseconds (the
    calendar date through a DATE, which has no zone), so it does not depend on
    the session time zone, daylight saving gaps included.
    """
    c = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(c)
    rem = F.pmod(micros, F.lit(DAY_MICROS))
    day = F.date_from_unix_date(((micros - rem) / F.lit(DAY_MICROS)).cast("int"))
    seconds = (rem / F.lit(1_000_000)).cast("bigint")
    fraction_us = F.pmod(micros, F.lit(1_000_000))
    date_part = F.format_string("%04d-%02d-%02d", F.year(day), F.month(day), F.dayofmonth(day))
    time_part = F.format_string("%02d:%02d:%02d", (seconds / 3600).cast("int"),
                                (F.pmod(seconds, F.lit(3600)) / 60).cast("int"), F.pmod(seconds, F.lit(60)))
    fraction = F.when(fraction_us != 0, F.format_string(".%06d", fraction_us)).otherwise(F.lit(""))
    if style == "nodash":
        return F.concat(F.replace(date_part, F.lit("-"), F.lit("")), F.lit("T"),
                        F.replace(time_part, F.lit(":"), F.lit("")))
    if style == "iso":
        return F.concat(date_part, F.lit("T"), time_part, fraction, F.lit("+00:00"))
    if style == "plain":
        return F.concat(date_part, F.lit(" "), time_part, fraction)
    raise ValueError(f"unknown style {style!r}; use iso, nodash or plain")
