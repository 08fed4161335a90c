"""One targeting profile per account, from its launches, page views and interest tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import in_period, last_days, launched, report_day, ts_lit


def most_frequent(rows: DataFrame, value: str, into: str) -> DataFrame:
    """Each user's most frequent ``value``; of equally frequent ones the smallest."""
    counts = rows.where(F.col(value).isNotNull()).groupBy("user_id", value).agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("n"), F.col(value).alias("value")))
    return counts.groupBy("user_id").agg(first.alias("first")).select("user_id", F.col("first.value").alias(into))


def user_profile(
    users: DataFrame,
    logins: DataFrame,
    views: DataFrame,
    page_map: DataFrame,
    user_tags: DataFrame,
    run_date: dt.date,
    days: int = 30,
) -> DataFrame:
    """Last launch, active days, favourite module and strongest interest of every account, idle ones included.

    Activity counts over the last ``days`` days, the last launch and the interests over all time before ``T``.
    Every table is reduced to a row per user before it meets the accounts.
    """
    start, end = last_days(run_date, days)
    # Distinct days leave a busy account one row a day.
    active = (
        launched(logins, start, end)
        .select("user_id", F.to_date("login_time").alias("day"))
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("active_days"))
    )
    last = logins.where(F.col("login_time") < ts_lit(run_date)).groupBy("user_id").agg(F.max("login_time").alias("last_login"))
    per_page = views.where(in_period("enter_time", start, end)).select("user_id", "page_name")
    modules = per_page.join(page_map.select("page_name", "module_name"), "page_name", "inner")
    tags = user_tags.where(F.col("update_time") < ts_lit(run_date))
    found = users.select("user_id", "user_type")
    for part in (last, active, most_frequent(modules, "module_name", "top_module"), most_frequent(tags, "tag", "top_tag")):
        found = found.join(part, "user_id", "left")
    return found.select(
        "user_id",
        "user_type",
        "last_login",
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        "top_module",
        "top_tag",
        F.lit(report_day(run_date)).alias("report_date"),
    )
