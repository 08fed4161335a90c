"""Audience and engagement reports over launch logs and sessions.

``uv`` is the number of distinct ``user_id`` values as stored (white space and the
empty id are values) and ``pv`` the number of rows, repeats included.  Every
distinct count here is an exact ``countDistinct``; Spark plans it as a partial
aggregate on ``(group, user)`` followed by a count, so a hot user collapses to
one row per group before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import (
    capped_seconds,
    in_period,
    is_first_of_month,
    is_monday,
    last_days,
    launched,
    period_label,
    previous_month,
    ts_lit,
    wall_text,
)
from campuslens.functions.places import place_ok

GEO = ["province", "city", "area"]


def _empty_unless(df: DataFrame, condition: bool) -> DataFrame:
    """Keep the plan and schema but produce no rows when a calendar gate is closed."""
    return df if condition else df.where(F.lit(False))


def active_users(logins: DataFrame, start: dt.date | None, end: dt.date | None, strict: bool) -> DataFrame:
    """``uv`` and ``pv`` per place over ``[start, end)`` (all time when both are None)."""
    rows = logins
    if start is not None:
        rows = launched(rows, start, end)
    return (
        rows.where(place_ok(strict))
        .groupBy(*GEO)
        .agg(F.countDistinct("user_id").alias("uv"), F.count(F.lit(1)).alias("pv"))
    )


def daily_active_users(logins: DataFrame, run_date: dt.date) -> DataFrame:
    d = run_date - dt.timedelta(days=1)
    return active_users(logins, d, run_date, strict=True).select(
        *GEO, "uv", "pv", F.lit("DAU").alias("count_type"), F.lit(d).alias("report_date")
    )


def active_users_by_day(logins: DataFrame) -> DataFrame:
    """``daily_active_users`` of every day in ``logins``, which carries a ``login_date``."""
    return (
        logins.where(place_ok(True))
        .groupBy(F.col("login_date").alias("report_date"), *GEO)
        .agg(F.countDistinct("user_id").alias("uv"), F.count(F.lit(1)).alias("pv"))
        .select(*GEO, "uv", "pv", F.lit("DAU").alias("count_type"), "report_date")
    )


def _multi_day(logins: DataFrame, run_date: dt.date, start: dt.date, label: str, count_type: str, strict: bool) -> DataFrame:
    d = run_date - dt.timedelta(days=1)
    return active_users(logins, start, run_date, strict=strict).select(
        *GEO,
        "uv",
        "pv",
        F.lit(label).alias("active_date"),
        F.lit(count_type).alias("count_type"),
        F.lit(d).alias("report_date"),
    )


def active_users_7d(logins: DataFrame, run_date: dt.date) -> DataFrame:
    start, _ = last_days(run_date, 7)
    return _multi_day(logins, run_date, start, period_label(start, run_date - dt.timedelta(days=1)), "SevenDAU", True)


def active_users_30d(logins: DataFrame, run_date: dt.date) -> DataFrame:
    start, _ = last_days(run_date, 30)
    return _multi_day(logins, run_date, start, period_label(start, run_date - dt.timedelta(days=1)), "ThirtyDAU", True)


def weekly_active_users(logins: DataFrame, run_date: dt.date) -> DataFrame:
    """Only on Mondays: the week just ended, with basic place cleaning."""
    start, _ = last_days(run_date, 7)
    out = _multi_day(logins, run_date, start, period_label(start, run_date - dt.timedelta(days=1)), "WAU", False)
    return _empty_unless(out, is_monday(run_date))


def monthly_active_users(logins: DataFrame, run_date: dt.date) -> DataFrame:
    """Only on the 1st: ``[first of previous month, T)`` with basic place cleaning."""
    start, _ = previous_month(run_date)
    out = _multi_day(logins, run_date, start, start.strftime("%Y-%m"), "MAU", False)
    return _empty_unless(out, is_first_of_month(run_date))


def restated_active_users(logins: DataFrame) -> DataFrame:
    """Days and places whose ``daily_active_users`` changed after launches arrived in later log files.

    A day's report is published from the files dated up to it; the figures of both states are given.
    """
    day = F.to_date("login_time")
    per_user = (
        logins.where(place_ok(True) & F.col("login_time").isNotNull())
        .groupBy(day.alias("activity_date"), *GEO, "user_id")
        .agg(F.count_if(F.col("log_date") <= day).alias("published"), F.count(F.lit(1)).alias("launches"))
    )
    known = F.col("user_id").isNotNull()
    return (
        per_user.groupBy("activity_date", *GEO)
        .agg(
            F.count_if(known & (F.col("published") > 0)).alias("published_uv"),
            F.sum("published").cast("long").alias("published_pv"),
            F.count_if(known).alias("uv"),
            F.sum("launches").cast("long").alias("pv"),
        )
        .where(F.col("pv") > F.col("published_pv"))
    )


def users_by_region(logins: DataFrame) -> DataFrame:
    """All-time ``uv`` and ``pv`` per strictly cleaned place; no time filter."""
    return active_users(logins, None, None, strict=True).select(*GEO, "uv", "pv")


def approx_active_users_30d(logins: DataFrame, run_date: dt.date, rsd: float = 0.01) -> DataFrame:
    """As ``active_users_30d`` with a HyperLogLog++ estimate of ``uv``.

    The sketch is merged map side, so the shuffle carries one fixed-size register
    array per place and task instead of one row per distinct user.
    """
    start, _ = last_days(run_date, 30)
    return (
        launched(logins, start, run_date)
        .where(place_ok(True))
        .groupBy(*GEO)
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate"),
            F.count(F.lit(1)).alias("pv"),
        )
    )


def hourly_active_users(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return hourly_active_users_by_day(launched(logins, run_date - dt.timedelta(days=1), run_date))


def hourly_active_users_by_day(logins: DataFrame) -> DataFrame:
    """``hourly_active_users`` of every day in ``logins``."""
    return (
        logins.groupBy(wall_text("login_time", "HH").alias("time_section"), F.to_date("login_time").alias("report_date"))
        .agg(F.countDistinct("user_id").alias("uv"), F.count(F.lit(1)).alias("pv"))
        .select("time_section", "uv", "pv", "report_date")
    )


# Log2 of the registers of a stored sketch: a standard error of 0.8 %, at most 16 KB a place and day.
SKETCH_SIZE = 14
HORIZONS = (1, 7, 30, 90)


def audience_parts(logins: DataFrame) -> DataFrame:
    """What each log file tells about a day and place: a sketch of its users and the number of launches.

    Users are hashed first, since a sketch would pass over the empty id.
    """
    user = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return (
        logins.where(place_ok(True) & F.col("login_time").isNotNull())
        .groupBy("log_date", F.to_date("login_time").alias("activity_date"), *GEO)
        .agg(F.hll_sketch_agg(user, SKETCH_SIZE).alias("users"), F.count(F.lit(1)).alias("pv"))
    )


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(F.hll_union_agg("users").alias("users"), F.sum("pv").cast("long").alias("pv"))


def audience_summaries(parts: DataFrame) -> DataFrame:
    """One summary per day and place, whichever log files told about it."""
    return _merged(parts, "activity_date", *GEO)


def active_users_by_horizon(summaries: DataFrame, run_date: dt.date, horizons=HORIZONS) -> DataFrame:
    """Estimated users and exact launches per place over the last days, for each number of ``days``."""
    day = F.col("activity_date")
    recent = summaries.where((day >= F.lit(run_date - dt.timedelta(days=max(horizons)))) & (day < F.lit(run_date)))
    age = F.datediff(F.lit(run_date), day)
    spans = F.filter(F.array(*[F.lit(n) for n in horizons]), lambda n: n >= age)
    return _merged(recent.withColumn("days", F.explode(spans)), "days", *GEO).select(
        "days",
        *GEO,
        F.hll_sketch_estimate("users").cast("double").alias("uv_estimate"),
        "pv",
        F.lit(run_date - dt.timedelta(days=1)).alias("report_date"),
    )


def active_users_by_role(user_reports: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows of ``user_reports`` dated ``D`` per region and role (rows, not users)."""
    d = run_date - dt.timedelta(days=1)
    return (
        user_reports.where(F.col("report_date") == F.lit(d))
        .groupBy("province_id", "city_id", "area_id", "user_type")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .select("province_id", "city_id", "area_id", "user_type", "user_count", F.lit(d).alias("report_date"))
    )


def app_opens(logins: DataFrame, run_date: dt.date) -> DataFrame:
    """Launches for the day, the week (Mondays) and the previous month (the 1st) in one pass."""
    d = run_date - dt.timedelta(days=1)
    week_start, _ = last_days(run_date, 7)
    month_start, _ = previous_month(run_date)
    periods: list[tuple[str, dt.date]] = [("d", d)]
    if is_monday(run_date):
        periods.append(("w", week_start))
    if is_first_of_month(run_date):
        periods.append(("m", month_start))
    earliest = min(p[1] for p in periods)
    counts = launched(logins, earliest, run_date).agg(
        *[F.count_if(F.col("login_time") >= ts_lit(start)).alias(name) for name, start in periods]
    )
    stacked = F.array(*[F.struct(F.lit(name).alias("period"), F.col(name).alias("open_count")) for name, _ in periods])
    return counts.select(F.inline(stacked)).select("period", "open_count", F.lit(d).alias("report_date"))


def login_frequency_histogram(logins: DataFrame, run_date: dt.date) -> DataFrame:
    d = run_date - dt.timedelta(days=1)
    per_user = launched(logins, d, run_date).groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count"))
    return (
        per_user.groupBy("login_count")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .select("login_count", "user_count", F.lit(d).alias("report_date"))
    )


def user_active_days(logins: DataFrame) -> DataFrame:
    """One row per ``(user_id, activity_date)`` with the launch count; the shared activity table."""
    return (
        logins.where(F.col("login_time").isNotNull())
        .groupBy("user_id", F.to_date("login_time").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("launch_count"))
    )


PLACE_KEY = ["user_id", "province", "city", "area", "street", "lng", "lat"]


def user_places(logins: DataFrame, run_date: dt.date) -> DataFrame:
    d = run_date - dt.timedelta(days=1)
    return (
        launched(logins, d, run_date)
        .where(place_ok(False))
        .groupBy(*PLACE_KEY)
        .agg(F.count(F.lit(1)).alias("login_count"))
        .select(*PLACE_KEY, "login_count", F.lit(d).alias("report_date"))
    )


def user_place_hours(logins: DataFrame, run_date: dt.date) -> DataFrame:
    d = run_date - dt.timedelta(days=1)
    return (
        launched(logins, d, run_date)
        .where(place_ok(False))
        .groupBy(*PLACE_KEY, wall_text("login_time", "yyyy-MM-dd HH").alias("time_section"))
        .agg(F.count(F.lit(1)).alias("login_count"))
        .select(*PLACE_KEY, "time_section", "login_count", F.lit(d).alias("report_date"))
    )


# Ad slots of the app: report name and the marker that an ad tap writes into
# the function name of the page view.
DEFAULT_AD_SLOTS = (("home_banner", "banner_ad_top"), ("class_banner", "banner_ad_mid"))


def ad_clicks_by_minute(views: DataFrame, run_date: dt.date, slots=DEFAULT_AD_SLOTS) -> DataFrame:
    """Taps and tapping users per ad slot and minute of ``D``.

    The slot list is a small parameter, so a view is matched to slots by an array
    of ``contains`` tests in the projection rather than by a join.
    """
    d = run_date - dt.timedelta(days=1)
    matched = F.filter(
        F.array(*[F.when(F.col("function_name").contains(marker), F.lit(name)) for name, marker in slots]),
        lambda x: x.isNotNull(),
    )
    return (
        views.where(in_period("enter_time", d, run_date))
        .select("user_id", "enter_time", F.explode(matched).alias("ad_name"))
        .groupBy("ad_name", wall_text("enter_time", "HH:mm").alias("click_time_section"))
        .agg(F.count("user_id").alias("click_number"), F.countDistinct("user_id").alias("user_number"))
        .select("ad_name", "click_time_section", "click_number", "user_number", F.lit(d).alias("report_date"))
    )


def weekly_login_days(logins: DataFrame, users: DataFrame, run_date: dt.date) -> DataFrame:
    """Distinct launch dates per known user over ``[T-7, T)``.

    The login side is reduced to one row per user before the join, so a very
    active account costs no more than any other at the join.
    """
    start, _ = last_days(run_date, 7)
    days = (
        launched(logins, start, run_date)
        .groupBy("user_id")
        .agg(F.countDistinct(F.to_date("login_time")).alias("login_days"))
    )
    return days.join(users.select("user_id", "user_name", "user_type", "user_code"), "user_id", "inner").select(
        "user_id",
        "user_name",
        "user_type",
        "user_code",
        "login_days",
        F.lit(start).alias("report_start_date"),
        F.lit(run_date - dt.timedelta(days=1)).alias("report_end_date"),
    )


def stay_time_histogram(sessions: DataFrame, run_date: dt.date) -> DataFrame:
    """Users per exact total of logged ``use_time`` on ``D``; no cap, negatives kept."""
    d = run_date - dt.timedelta(days=1)
    totals = (
        sessions.where(in_period("login_time", d, run_date))
        .where(F.col("use_time").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("use_time").alias("use_time_total"))
    )
    return (
        totals.groupBy("use_time_total")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .select("use_time_total", "user_count", F.lit(d).alias("report_date"))
    )


# Bucket edges in seconds suggested for the stay-time report, and the default
# per-session cap; the edges normally come from a configuration row.
DEFAULT_STAY_EDGES = (0, 3, 10, 30, 90, 180, 600, 1800)
DEFAULT_STAY_CAP = 1200


def stay_time_labels(edges, suffix: str = "") -> list[str]:
    """Labels of the eight buckets: seconds for 1-4, whole minutes for 5-8."""
    e = list(edges)
    labels = []
    for i in range(8):
        if i < 4:
            labels.append(f"{e[i]}~{e[i + 1]}秒")
        elif i < 7:
            labels.append(f"{e[i] // 60}~{e[i + 1] // 60}分钟")
        else:
            labels.append(f"{e[i] // 60}分钟{suffix}")
    return labels


def parse_stay_config(text: str) -> tuple[list[int], str]:
    """A configuration row: eight comma-separated edges and an optional ninth suffix field."""
    parts = [p.strip() for p in text.split(",")]
    edges = [int(p) for p in parts[:8]]
    suffix = parts[8] if len(parts) > 8 else ""
    return edges, suffix


def stay_time_buckets(
    sessions: DataFrame,
    run_date: dt.date,
    edges=DEFAULT_STAY_EDGES,
    cap: int = DEFAULT_STAY_CAP,
    suffix: str = "",
    max_id_len: int = 40,
) -> DataFrame:
    d = run_date - dt.timedelta(days=1)
    e = [int(x) for x in edges]
    if len(e) != 8 or e != sorted(e):
        raise ValueError("stay-time buckets need eight ascending edges")
    totals = (
        sessions.where(F.col("user_id").isNotNull() & (F.length("user_id") <= max_id_len))
        .where(in_period("login_time", d, run_date))
        .where(F.col("logout_time").isNotNull() & (F.col("logout_time") < ts_lit(run_date)))
        .groupBy("user_id")
        .agg(F.sum(capped_seconds("login_time", "logout_time", cap)).alias("total"))
    )
    bucket: Column = F.lit(None).cast("int")
    for i in range(7, -1, -1):
        bucket = F.when(F.col("total") >= F.lit(e[i]), F.lit(i + 1)).otherwise(bucket) if i == 7 else F.when(
            (F.col("total") >= F.lit(e[i])) & (F.col("total") < F.lit(e[i + 1])), F.lit(i + 1)
        ).otherwise(bucket)
    labels = stay_time_labels(e, suffix)
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("bucket"))
    return (
        totals.select(bucket.alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .select("bucket", label_of.alias("stay_time"), "user_count", F.lit(d).alias("report_date"))
    )
