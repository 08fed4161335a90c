"""Lifecycle segments and per-user usage totals.

Segments are computed from the distinct user-day activity table
(``user_active_days``), which is at most one row per user and day however
many launches a user makes.  One aggregate per user turns them into a bitmap of
active days, which answers all four segments and can be moved on day by day; the
flagged users are then counted per home region.  A user's
regions are the distinct ``(province_id, city_id, area_id)`` of their
``user_reports`` rows with an area id; a user with several regions counts in
each.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import capped_seconds, in_period, report_day, ts_lit

REGION = ["province_id", "city_id", "area_id"]
SEGMENTS = ("continuous", "loyal", "returning", "lost")


def user_active_days(logins: DataFrame) -> DataFrame:
    """One row per ``(user_id, activity_date)`` with its launch count; null login times are dropped."""
    return (
        logins.where(F.col("login_time").isNotNull())
        .groupBy("user_id", F.to_date("login_time").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("launch_count"))
    )


def user_regions(user_reports: DataFrame) -> DataFrame:
    return user_reports.where(F.col("area_id").isNotNull()).select("user_id", *REGION).distinct()


# Days of activity the segments look at: twelve weeks before the run date, six in each of two bitmaps.
SEGMENT_HORIZON_DAYS = 84
_HALF = SEGMENT_HORIZON_DAYS // 2
_HALF_BITS = (1 << _HALF) - 1


def activity_bits(active_days: DataFrame, run_date: dt.date) -> DataFrame:
    """``(user_id, recent, older)`` for each user active in ``[T-84, T)``.

    Bit ``n`` of ``recent`` stands for the day ``T-1-n``, bit ``n`` of ``older`` for ``T-43-n``.
    """
    age = F.datediff(F.lit(run_date), "activity_date") - 1

    def half(first: int):
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), age - first)
        return F.bit_or(F.when((age >= first) & (age < first + _HALF), bit).otherwise(F.lit(0)))

    return (
        active_days.where((age >= 0) & (age < SEGMENT_HORIZON_DAYS))
        .groupBy("user_id")
        .agg(half(0).alias("recent"), half(_HALF).alias("older"))
    )


def user_days_of_files(logins: DataFrame) -> DataFrame:
    """Days on which users were active, as each log file tells."""
    days = logins.select("log_date", "user_id", F.to_date("login_time").alias("activity_date"))
    return days.where(F.col("activity_date").isNotNull()).distinct()


def advance_bits(previous: DataFrame, added: DataFrame) -> DataFrame:
    """The bitmaps of run date ``T`` from those of ``T-1`` and the ``added`` ones; users idle for twelve weeks go."""
    moved = previous.select(
        "user_id",
        F.shiftleft("recent", 1).bitwiseAND(F.lit(_HALF_BITS)).alias("recent"),
        F.shiftleft("older", 1).bitwiseAND(F.lit(_HALF_BITS)).bitwiseOR(F.shiftright("recent", _HALF - 1)).alias("older"),
    )
    return (
        moved.unionByName(added)
        .groupBy("user_id")
        .agg(F.bit_or("recent").alias("recent"), F.bit_or("older").alias("older"))
        .where((F.col("recent") != 0) | (F.col("older") != 0))
    )


def week_bits(week: int) -> Column:
    """The seven bits of a week, counted back from the run date: week 0 is ``[T-7, T)``."""
    half, place = divmod(week, _HALF // 7)
    return F.shiftright(("recent", "older")[half], 7 * place).bitwiseAND(F.lit(127))


def segment_flags(bits: DataFrame) -> DataFrame:
    """Per user active in ``[T-84, T)``: the four segment flags, read off the activity bitmaps.

    continuous: active on each of the 14 days ``T-14 .. T-1``.
    loyal: a launch in each of the 12 seven-day blocks from ``T-84``.
    returning: active in ``[T-7, T)`` and not in ``[T-14, T-7)``.
    lost: active in ``[T-21, T-14)`` and not in ``[T-14, T)``.
    """
    active = [week_bits(week) != 0 for week in range(SEGMENT_HORIZON_DAYS // 7)]
    return bits.select(
        "user_id",
        ((week_bits(0) == 127) & (week_bits(1) == 127)).alias("continuous"),
        reduce(Column.__and__, active).alias("loyal"),
        (active[0] & ~active[1]).alias("returning"),
        (active[2] & ~active[1] & ~active[0]).alias("lost"),
    )


def _recent_bits(logins: DataFrame, run_date: dt.date) -> DataFrame:
    # bound the launches by time first, so the scan reads only the twelve weeks it needs
    recent = logins.where(
        in_period("login_time", run_date - dt.timedelta(days=SEGMENT_HORIZON_DAYS), run_date)
    )
    return activity_bits(user_active_days(recent), run_date)


def _segment_counts(bits: DataFrame, user_reports: DataFrame) -> DataFrame:
    flags = segment_flags(bits)
    flagged = flags.where(F.col("continuous") | F.col("loyal") | F.col("returning") | F.col("lost"))
    return (
        flagged.join(user_regions(user_reports), "user_id", "inner")
        .groupBy(*REGION)
        .agg(*[F.count_if(F.col(s)).alias(f"{s}_count") for s in SEGMENTS])
    )


def lifecycle_from_bits(bits: DataFrame, user_reports: DataFrame, run_date: dt.date) -> DataFrame:
    """``lifecycle_report`` from the activity bitmaps of ``T``."""
    d = report_day(run_date)
    return _segment_counts(bits, user_reports).select(
        *REGION, *[f"{s}_count" for s in SEGMENTS], F.lit(d).alias("report_date")
    )


def lifecycle_report(logins: DataFrame, user_reports: DataFrame, run_date: dt.date) -> DataFrame:
    """The four segment counts side by side for every region with a user in any segment."""
    return lifecycle_from_bits(_recent_bits(logins, run_date), user_reports, run_date)


def segment_users(logins: DataFrame, user_reports: DataFrame, run_date: dt.date, segment: str) -> DataFrame:
    d = report_day(run_date)
    return (
        _segment_counts(_recent_bits(logins, run_date), user_reports)
        .where(F.col(f"{segment}_count") > 0)
        .select(*REGION, F.col(f"{segment}_count").alias("user_count"), F.lit(d).alias("report_date"))
    )


def continuously_active_users(logins, user_reports, run_date):
    return segment_users(logins, user_reports, run_date, "continuous")


def loyal_users(logins, user_reports, run_date):
    return segment_users(logins, user_reports, run_date, "loyal")


def returning_users(logins, user_reports, run_date):
    return segment_users(logins, user_reports, run_date, "returning")


def recently_lost_users(logins, user_reports, run_date):
    return segment_users(logins, user_reports, run_date, "lost")


# --- per-user usage ---------------------------------------------------------

USAGE_COLUMNS = ["user_id", "login_count", "use_time", "user_code", "account", "register_time", "report_date"]
DAILY_USAGE_CAP = 3600
BACKFILL_USAGE_CAP = 1800
FULL_ID_LENGTH = 36


def usage_over(
    sessions: DataFrame,
    users: DataFrame,
    start: dt.date,
    end: dt.date,
    cap: int,
    id_length: int | None = None,
) -> DataFrame:
    """Sessions and capped seconds per known user with ``login_time`` in ``[start, end)``."""
    rows = sessions.where(
        (F.col("login_time") >= ts_lit(start))
        & (F.col("login_time") < ts_lit(end))
        & (F.col("logout_time") < ts_lit(end))
    )
    if id_length is not None:
        rows = rows.where(F.length("user_id") == id_length)
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("login_count"),
        F.sum(capped_seconds("login_time", "logout_time", cap)).cast("long").alias("use_time"),
    )
    return _with_accounts(per_user, users, end)


def _with_accounts(per_user: DataFrame, users: DataFrame, end: dt.date) -> DataFrame:
    return per_user.join(users.select("user_id", "user_code", "account", "register_time"), "user_id", "inner").select(
        "user_id",
        "login_count",
        "use_time",
        "user_code",
        "account",
        "register_time",
        F.lit(end - dt.timedelta(days=1)).alias("report_date"),
    )


def user_usage_daily(sessions: DataFrame, users: DataFrame, run_date: dt.date, cap: int = DAILY_USAGE_CAP) -> DataFrame:
    return usage_over(sessions, users, report_day(run_date), run_date, cap)


def user_usage_backfill(
    sessions: DataFrame, users: DataFrame, start: dt.date, end: dt.date, cap: int = BACKFILL_USAGE_CAP
) -> DataFrame:
    return usage_over(sessions, users, start, end, cap, id_length=FULL_ID_LENGTH)


def merge_usage_totals(history: DataFrame, daily: DataFrame, run_date: dt.date) -> DataFrame:
    """Upsert one day into the running totals, keyed by user.

    Matched users add the day's counts, keep their stored attributes and take
    the new report date; others pass through.  Only full-length ids are kept.
    """
    d = report_day(run_date)
    h = history.where(F.length("user_id") == FULL_ID_LENGTH).alias("h")
    n = daily.where(F.length("user_id") == FULL_ID_LENGTH).alias("n")
    both = F.col("h.user_id").isNotNull() & F.col("n.user_id").isNotNull()

    def pick(c: str):
        return F.when(F.col("h.user_id").isNotNull(), F.col(f"h.{c}")).otherwise(F.col(f"n.{c}")).alias(c)

    def add(c: str):
        return (F.coalesce(F.col(f"h.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))).cast("long").alias(c)

    return h.join(n, F.col("h.user_id") == F.col("n.user_id"), "full_outer").select(
        F.coalesce(F.col("h.user_id"), F.col("n.user_id")).alias("user_id"),
        add("login_count"),
        add("use_time"),
        pick("user_code"),
        pick("account"),
        pick("register_time"),
        F.when(both, F.lit(d)).otherwise(pick("report_date")).alias("report_date"),
    )


# First day of the app's kept session logs; the running totals start here.
USAGE_START = dt.date(2025, 8, 4)


def user_usage_totals(
    sessions: DataFrame, users: DataFrame, run_date: dt.date, start: dt.date = USAGE_START
) -> DataFrame:
    """The totals for ``T``: the backfill over ``[start, T-1)`` merged with day ``D``."""
    history = user_usage_backfill(sessions, users, start, report_day(run_date))
    return merge_usage_totals(history, user_usage_daily(sessions, users, run_date), run_date)


def session_days(sessions: DataFrame) -> DataFrame:
    """Sessions and capped seconds per log file, user, login day and settled day.

    A session is settled on the later of its login and logout days: reports count it once that day is over.
    The seconds are given under the cap of a report day and under that of history.
    """
    login, logout = F.to_date("login_time"), F.to_date("logout_time")
    caps = {"daily_time": DAILY_USAGE_CAP, "history_time": BACKFILL_USAGE_CAP}
    return (
        sessions.where(F.length("user_id") == FULL_ID_LENGTH)
        .where(login.isNotNull() & logout.isNotNull())
        .groupBy("log_date", "user_id", login.alias("login_day"), F.greatest(login, logout).alias("settled_day"))
        .agg(
            F.count(F.lit(1)).alias("login_count"),
            *[F.sum(capped_seconds("login_time", "logout_time", cap)).alias(name) for name, cap in caps.items()],
        )
    )


def _summed_usage(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id").agg(
        F.sum("login_count").cast("long").alias("login_count"), F.sum("use_time").cast("long").alias("use_time")
    )


def usage_history(days: DataFrame, previous: DataFrame | None = None, start: dt.date = USAGE_START) -> DataFrame:
    """Sessions and seconds per user from ``start`` on: those of ``days``, added to the ``previous`` history."""
    added = days.where(F.col("login_day") >= F.lit(start)).select(
        "user_id", "login_count", F.col("history_time").alias("use_time")
    )
    return _summed_usage(added if previous is None else previous.unionByName(added))


def usage_totals(history: DataFrame, day: DataFrame, users: DataFrame, run_date: dt.date) -> DataFrame:
    """``user_usage_totals`` from the history of the days before ``D`` and the session days settled on ``D``."""
    d = report_day(run_date)
    today = _summed_usage(
        day.where(F.col("login_day") == F.lit(d)).select("user_id", "login_count", F.col("daily_time").alias("use_time"))
    )
    return merge_usage_totals(_with_accounts(history, users, d), _with_accounts(today, users, run_date), run_date)
