"""Run dates, report periods and time arithmetic.

A job runs on a run date ``T``; the report day is ``D = T - 1``.  Every period is
half open, ``[start, end)``, and bounds are passed to Spark as literals so that
Catalyst can fold them and push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Accept ``yyyy-MM-dd`` text, a date or a datetime and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def ts_lit(day: dt.date | dt.datetime) -> Column:
    """Midnight of ``day`` (or the given wall time) as a zone-less timestamp literal.

    The literal is built from text so that it never passes through the session
    time zone.
    """
    value = day if isinstance(day, dt.datetime) else midnight(day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def report_day(run_date: dt.date) -> dt.date:
    """``D = T - 1``, the day a daily report describes."""
    return run_date - dt.timedelta(days=1)


# Text of a wall-clock time as the logs write it: yyyy-MM-dd HH:mm:ss.
WALL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_wall_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; null when it does not match.

    Parsed from its digits with ``try_make_timestamp_ntz`` so that invalid dates give
    null under ANSI mode and no time zone is involved.
    """
    t = F.col(text) if isinstance(text, str) else text

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    return F.when(
        t.rlike(WALL_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def in_period(col: Column | str, start: dt.date, end: dt.date) -> Column:
    """``start 00:00 <= col < end 00:00``; null times are never in a period."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def launched(logins: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Launches with ``login_time`` in ``[start, end)``; of launches stored by ``login_date`` only these dates are read."""
    rows = logins.where(in_period("login_time", start, end))
    if "login_date" in logins.columns:
        rows = rows.where((F.col("login_date") >= F.lit(start)) & (F.col("login_date") < F.lit(end)))
    return rows


def last_days(run_date: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """``[T - days, T)``."""
    return run_date - dt.timedelta(days=days), run_date


def previous_month(run_date: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the month before ``T``'s month, and the first of ``T``'s month."""
    first = run_date.replace(day=1)
    prev_last = first - dt.timedelta(days=1)
    return prev_last.replace(day=1), first


def is_monday(day: dt.date) -> bool:
    return day.weekday() == 0


def is_first_of_month(day: dt.date) -> bool:
    return day.day == 1


MICROS_PER_DAY = 86_400_000_000


def wall_micros(t: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less wall time, computed from its fields.

    Built from the date and the time of day, so no session time zone is involved
    (differences of zone-aware timestamps shift by an hour across daylight-saving
    changes; wall-clock differences do not).
    """
    c = F.col(t) if isinstance(t, str) else t
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * MICROS_PER_DAY + clock + seconds


def _two_digits(v: Column) -> Column:
    return F.lpad(v.cast("string"), 2, "0")


def wall_text(t: Column | str, pattern: str) -> Column:
    """``HH``, ``HH:mm`` or ``yyyy-MM-dd HH`` text of a zone-less time, built from its fields.

    ``date_format`` would pass the value through the session time zone, which
    moves wall times that fall in a daylight-saving gap.
    """
    c = F.col(t) if isinstance(t, str) else t
    hour = _two_digits(F.hour(c))
    if pattern == "HH":
        return hour
    if pattern == "HH:mm":
        return F.concat(hour, F.lit(":"), _two_digits(F.minute(c)))
    if pattern == "yyyy-MM-dd HH":
        return F.concat(F.to_date(c).cast("string"), F.lit(" "), hour)
    raise ValueError(f"unsupported pattern {pattern}")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``, truncated toward zero; null if either is null."""
    diff = wall_micros(end) - wall_micros(start)
    whole = F.floor(F.abs(diff) / 1_000_000).cast("long")
    return F.when(diff < 0, -whole).otherwise(whole)


def capped_seconds(start: Column | str, end: Column | str, cap: int | None) -> Column:
    """Session or view seconds with the reports' cap rule.

    A duration at or over ``cap``, or one that cannot be computed, counts as 0.
    Negative durations are kept, so that sums carry them as the reports do.
    """
    secs = seconds_between(start, end)
    if cap is None:
        return F.coalesce(secs, F.lit(0))
    return F.when(secs.isNull() | (secs >= F.lit(cap)), F.lit(0)).otherwise(secs)


def period_label(start: dt.date, last: dt.date) -> str:
    """``yyyy-MM-dd~yyyy-MM-dd`` as written into the multi-day active-user reports."""
    return f"{start.isoformat()}~{last.isoformat()}"
