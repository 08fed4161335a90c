"""Page and feature-module usage, and module retention of new users.

``page_map`` is the app's fixed page catalogue (page name -> module and
navigation depth).  It is joined by exact page name; Spark broadcasts it when
its file statistics are under ``spark.sql.autoBroadcastJoinThreshold`` and uses a
shuffle join otherwise, so its size is checked by the planner rather than
assumed.  Aggregations over views run before the join to ``app_users`` so that
the user table meets one row per user and module, not one per view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import (
    capped_seconds,
    in_period,
    last_days,
    report_day,
    seconds_between,
    ts_lit,
    wall_text,
)

MODULE_CAP_SECONDS = 1800
RETENTION_OFFSETS = (1, 3, 7, 14, 30)


def _modules(page_map: DataFrame) -> DataFrame:
    """Pages with a module; pages whose module is null are left out."""
    return page_map.where(F.col("module_name").isNotNull()).select("page_name", "module_name")


def _day_views(views: DataFrame, run_date: dt.date) -> DataFrame:
    return views.where(in_period("enter_time", report_day(run_date), run_date))


def page_views_daily(views: DataFrame, run_date: dt.date) -> DataFrame:
    return page_views_by_day(_day_views(views, run_date))


def page_views_by_day(views: DataFrame) -> DataFrame:
    """``page_views_daily`` of every day in ``views``."""
    return (
        views.where(F.col("page_name").isNotNull() & (F.col("page_name") != ""))
        .groupBy("page_name", F.to_date("enter_time").alias("report_date"))
        .agg(F.count(F.lit(1)).alias("view_count"))
        .select("page_name", "view_count", "report_date")
    )


def module_usage_daily(views: DataFrame, page_map: DataFrame, run_date: dt.date) -> DataFrame:
    """Per module, the sum of its pages' ``uv`` and ``pv``: a user of two pages counts twice."""
    return module_usage_by_day(_day_views(views, run_date), page_map)


def module_usage_by_day(views: DataFrame, page_map: DataFrame) -> DataFrame:
    """``module_usage_daily`` of every day in ``views``."""
    per_page = views.groupBy("page_name", F.to_date("enter_time").alias("report_date")).agg(
        F.countDistinct("user_id").alias("uv"), F.count("user_id").alias("pv")
    )
    return (
        per_page.join(page_map.select("page_name", "module_name"), "page_name", "left")
        .groupBy("module_name", "report_date")
        .agg(F.sum("uv").cast("long").alias("user_count"), F.sum("pv").cast("long").alias("use_count"))
        .select("module_name", "user_count", "use_count", "report_date")
    )


def module_usage_hourly(views: DataFrame, page_map: DataFrame, run_date: dt.date) -> DataFrame:
    d = report_day(run_date)
    return (
        _day_views(views, run_date)
        .join(page_map.select("page_name", "module_name"), "page_name", "left")
        .groupBy("module_name", wall_text("enter_time", "HH").alias("time_section"))
        .agg(F.countDistinct("user_id").alias("user_number"), F.count("user_id").alias("use_number"))
        .select("module_name", "time_section", "user_number", "use_number", F.lit(d).alias("report_date"))
    )


def user_module_daily(
    views: DataFrame, page_map: DataFrame, users: DataFrame, run_date: dt.date, cap: int = MODULE_CAP_SECONDS
) -> DataFrame:
    """Distinct pages and capped seconds per known user and module on ``D``."""
    d = report_day(run_date)
    per_user = (
        _day_views(views, run_date)
        .where(F.col("leave_time") < ts_lit(run_date))
        .join(_modules(page_map), "page_name", "inner")
        .groupBy("user_id", "module_name")
        .agg(
            F.countDistinct("page_name").alias("page_count"),
            F.sum(capped_seconds("enter_time", "leave_time", cap)).cast("long").alias("use_time"),
        )
        .where(F.col("use_time") >= 0)
    )
    return per_user.join(users.select("user_id", "user_name", "user_type"), "user_id", "inner").select(
        "user_id", "user_name", "user_type", "module_name", "page_count", "use_time", F.lit(d).alias("report_date")
    )


def user_module_daily_uncapped(views: DataFrame, page_map: DataFrame, users: DataFrame, run_date: dt.date) -> DataFrame:
    """Views with a leave time and their raw seconds per known user and module on ``D``."""
    d = report_day(run_date)
    per_user = (
        _day_views(views, run_date)
        .where(F.col("leave_time").isNotNull())
        .join(_modules(page_map), "page_name", "inner")
        .groupBy("user_id", "module_name")
        .agg(
            F.count(F.lit(1)).alias("view_count"),
            F.sum(seconds_between("enter_time", "leave_time")).cast("long").alias("use_time"),
        )
    )
    return per_user.join(users.select("user_id", "user_name", "user_type", "user_code"), "user_id", "inner").select(
        "user_id",
        "user_name",
        "user_type",
        "user_code",
        "module_name",
        "view_count",
        "use_time",
        F.lit(d).alias("report_date"),
    )


def latest_user_regions(user_reports: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct ``(user, region, role)`` from each user's latest report dated on or before ``as_of``."""
    rows = user_reports.where(F.col("report_date") <= F.lit(as_of))
    latest = rows.groupBy("user_id").agg(F.max("report_date").alias("report_date"))
    return (
        rows.join(latest, ["user_id", "report_date"], "left_semi")
        .select("user_id", "province_id", "city_id", "area_id", "user_type")
        .distinct()
    )


def region_module_daily(user_modules: DataFrame, user_reports: DataFrame, run_date: dt.date) -> DataFrame:
    """Roll the per-user module rows up to region, role and module."""
    d = report_day(run_date)
    regions = latest_user_regions(user_reports, d)
    return (
        user_modules.select("user_id", "module_name", "use_time")
        .join(regions, "user_id", "inner")
        .groupBy("province_id", "city_id", "area_id", "user_type", "module_name")
        .agg(F.countDistinct("user_id").alias("user_count"), F.sum("use_time").cast("long").alias("use_time"))
        .select(
            "province_id",
            "city_id",
            "area_id",
            "user_type",
            "module_name",
            "user_count",
            "use_time",
            F.lit(d).alias("report_date"),
        )
    )


def user_module_weekly(views: DataFrame, page_map: DataFrame, users: DataFrame, run_date: dt.date) -> DataFrame:
    start, _ = last_days(run_date, 7)
    secs = seconds_between("enter_time", "leave_time")
    per_user = (
        views.where(in_period("enter_time", start, run_date))
        .where(secs >= 0)
        .join(_modules(page_map), "page_name", "inner")
        .groupBy("user_id", "module_name")
        .agg(F.count(F.lit(1)).alias("view_count"), F.sum(secs).cast("long").alias("use_time"))
    )
    return per_user.join(
        users.select("user_id", "user_name", "user_type", "user_code", "phone"), "user_id", "inner"
    ).select(
        "user_id",
        "user_name",
        "user_type",
        "user_code",
        "phone",
        "module_name",
        "view_count",
        "use_time",
        F.lit(start).alias("report_start_date"),
        F.lit(report_day(run_date)).alias("report_end_date"),
    )


def module_new_users(views: DataFrame, page_map: DataFrame, users: DataFrame, run_date: dt.date) -> DataFrame:
    d = report_day(run_date)
    new_users = users.where(in_period("register_time", d, run_date)).select("user_id")
    return (
        _day_views(views, run_date)
        .join(new_users, "user_id", "left_semi")
        .join(_modules(page_map), "page_name", "inner")
        .groupBy("module_name")
        .agg(F.countDistinct("user_id").alias("new_user_count"))
        .select("module_name", "new_user_count", F.lit(d).alias("report_date"))
    )


def module_use_days(views: DataFrame, page_map: DataFrame, run_date: dt.date) -> DataFrame:
    """Distinct ``(user, module, day)`` with a view before ``T``; the activity table of retention."""
    return (
        views.where(F.col("enter_time") < ts_lit(run_date))
        .where(F.col("user_id").isNotNull())
        .join(_modules(page_map), "page_name", "inner")
        .select("user_id", "module_name", F.to_date("enter_time").alias("use_date"))
        .distinct()
    )


def module_days(views: DataFrame, page_map: DataFrame) -> DataFrame:
    """Distinct ``(log file, user, module, day)``: what a log file adds to retention."""
    return (
        views.where(F.col("user_id").isNotNull() & F.col("enter_time").isNotNull())
        .join(_modules(page_map), "page_name", "inner")
        .select("log_date", "user_id", "module_name", F.to_date("enter_time").alias("use_date"))
        .distinct()
    )


def module_retention(
    views: DataFrame, page_map: DataFrame, users: DataFrame, run_date: dt.date, offsets=RETENTION_OFFSETS
) -> DataFrame:
    """Retention of all views before ``T``."""
    return retention_from_days(module_use_days(views, page_map, run_date), users, run_date, offsets)


def retention_from_days(
    use_days: DataFrame, users: DataFrame, run_date: dt.date, offsets=RETENTION_OFFSETS
) -> DataFrame:
    """Retention from ``use_days``, which holds each ``(user, module, day)`` before ``T`` once."""
    return retention_from_cells(retention_cells(use_days, users, offsets), run_date, offsets)


def retention_cells(use_days: DataFrame, users: DataFrame, offsets=RETENTION_OFFSETS) -> DataFrame:
    """Cohort members per registration day, module and day of use, for days 0, 1, 3, 7, 14 and 30 of a cohort.

    A cell needs the activity of its own day only, so the days that a log file touched can be counted again alone.
    """
    cohorts = users.where(F.col("register_time").isNotNull()).select(
        "user_id", F.to_date("register_time").alias("cohort_date")
    )
    # (user, module, day) rows are distinct and a user has one cohort day, so a plain count is the distinct count.
    return (
        use_days.join(cohorts, "user_id", "inner")
        .where(F.datediff("use_date", "cohort_date").isin([0, *offsets]))
        .groupBy("cohort_date", "module_name", "use_date")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def retention_from_cells(cells: DataFrame, run_date: dt.date, offsets=RETENTION_OFFSETS) -> DataFrame:
    """One row per cohort and module in use on its first day.

    A cell whose day is not yet over (``c + n >= T``) is null; otherwise a count.
    """
    offset = F.datediff("use_date", "cohort_date")
    counts = (
        cells.where(F.col("use_date") < F.lit(run_date))
        .groupBy("cohort_date", "module_name")
        .agg(*[F.sum(F.when(offset == n, F.col("members"))).alias(f"c{n}") for n in [0, *offsets]])
    )
    later = [
        F.when(F.date_add("cohort_date", n) < F.lit(run_date), F.coalesce(f"c{n}", F.lit(0))).cast("long").alias(f"day{n}")
        for n in offsets
    ]
    return counts.where(F.col("c0") > 0).select(
        "cohort_date", "module_name", F.col("c0").cast("long").alias("day0"), *later
    )
