"""Calendar expressions: grain buckets, slot times, local dates and eras."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from workmetrics import policy


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date | str) -> Column:
    return F.lit(d).cast("date")


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def bucket_start(d: str | Column, grain: str) -> Column:
    """Start of the calendar bucket holding a date; weeks start on Monday."""
    c = _col(d)
    if grain == "day":
        return c
    if grain in ("week", "month", "quarter", "year"):
        return F.trunc(c, grain)
    if grain == "semester":
        return F.make_date(F.year(c), F.when(F.month(c) <= 6, 1).otherwise(7), F.lit(1))
    raise ValueError(f"unknown grain {grain}")


def grain_buckets(d: str | Column, grains: tuple[str, ...] = policy.GRAINS) -> Column:
    """Array of (grain, bucket) structs, one per grain, for a later ``inline``."""
    return F.array(
        *[
            F.struct(F.lit(g).alias("date_granularity"), bucket_start(d, g).alias("date_reference"))
            for g in grains
        ]
    )


def bucket_last_month(date_reference: str | Column, grain: str | Column) -> Column:
    """The month a bucket's dated policy follows: a week its Monday, longer buckets their last month."""
    d = _col(date_reference)
    g = _col(grain)
    return (
        F.when(g.isin("day", "week", "month"), F.trunc(d, "month"))
        .when(g == "quarter", F.add_months(d, 2))
        .when(g == "semester", F.add_months(d, 5))
        .when(g == "year", F.add_months(d, 11))
    )


def bucket_end(date_reference: str | Column, grain: str | Column) -> Column:
    """Last day of a bucket."""
    d = _col(date_reference)
    g = _col(grain)
    return (
        F.when(g == "day", d)
        .when(g == "week", F.date_add(d, 6))
        .when(g == "month", F.date_sub(F.add_months(d, 1), 1))
        .when(g == "quarter", F.date_sub(F.add_months(d, 3), 1))
        .when(g == "semester", F.date_sub(F.add_months(d, 6), 1))
        .when(g == "year", F.date_sub(F.add_months(d, 12), 1))
    )


def local_date_of_unix(unix: str | Column, minus_seconds: int = 0) -> Column:
    """Calendar date of a wall-clock epoch-seconds value (integer arithmetic only)."""
    return F.date_from_unix_date(F.floor((_col(unix) - F.lit(minus_seconds)) / F.lit(86400)).cast("int"))


def time_of_day_text(unix: str | Column) -> Column:
    """HH:mm:ss of a wall-clock epoch-seconds value."""
    secs = F.pmod(_col(unix), F.lit(86400))
    parts = (secs / 3600, (secs % 3600) / 60, secs % 60)
    hours, minutes, seconds = (F.lpad(part.cast("int").cast("string"), 2, "0") for part in parts)
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def minute_of_day(unix: str | Column) -> Column:
    """Minute of the day of a wall-clock epoch-seconds value."""
    return (F.pmod(_col(unix), F.lit(86400)) / 60).cast("int")


def night_shift_date(
    date: str | Column,
    local_unix: str | Column,
    shift: str | Column,
    from_date: dt.date = policy.CUTOVER,
    boundary_hours: int = policy.NIGHT_SHIFT_BOUNDARY_HOURS,
) -> Column:
    """Business date of night-shift work: the date of (local time - boundary).

    Applies only when both the calendar date and the moved date are on or after
    ``from_date``, so dates never roll back across the policy change.
    """
    moved = local_date_of_unix(local_unix, boundary_hours * 3600)
    d = _col(date)
    cut = lit_date(from_date)
    return F.when(
        (F.lower(F.trim(_col(shift))) == "night") & (d >= cut) & (moved >= cut), moved
    ).otherwise(d)
