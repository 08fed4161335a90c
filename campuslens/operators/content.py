"""Content and API activity reports: rewarded app actions and class camera viewing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import in_period, report_day

# A user with more likes than this on a day is a heavy liker; none of their
# likes count as effective.
LIKE_LIMIT = 50
NOTICE_PATH = "/api/v2/classes/createnotice"


def api_action_monitor(calls: DataFrame, run_date: dt.date, like_limit: int = LIKE_LIMIT) -> DataFrame:
    """One row of effective and total counts on ``D`` for five rewarded actions.

    ``calls`` are parsed API calls (one per record).  Per-user like counts are
    taken first; a single global aggregate then produces every column, so the
    day's calls are scanned once.
    """
    d = report_day(run_date)
    seg = F.split(F.col("path"), "/")
    last = F.element_at(seg, -1)
    second_last = F.when(F.size(seg) >= 2, F.element_at(seg, -2))
    day = calls.where(in_period("call_time", d, run_date)).select(
        "user_id",
        (last == "pointdetail").alias("checkin"),
        (last == "createhomework").alias("homework"),
        (F.col("path") == NOTICE_PATH).alias("notice"),
        (last == "events").alias("post"),
        F.coalesce(second_last == "events", F.lit(False)).alias("like"),
    )
    per_user = day.groupBy("user_id").agg(
        *[F.count_if(a).alias(a) for a in ("checkin", "homework", "notice", "post", "like")]
    )
    out = per_user.agg(
        *[
            col
            for a in ("checkin", "homework", "notice", "post")
            for col in (F.count_if(F.col(a) > 0).alias(f"{a}_users"), F.coalesce(F.sum(a), F.lit(0)).cast("long").alias(f"{a}_calls"))
        ],
        F.coalesce(F.sum(F.when(F.col("like") <= like_limit, F.col("like"))), F.lit(0)).cast("long").alias("like_effective"),
        F.coalesce(F.sum("like"), F.lit(0)).cast("long").alias("like_calls"),
    )
    return out.select("*", F.lit(d).alias("report_date"))


def class_watch_time(live_views: DataFrame, run_date: dt.date) -> DataFrame:
    """Logged viewing seconds and viewings per class in the report day's log file, exact repeats removed."""
    d = report_day(run_date)
    return (
        live_views.where(F.col("log_date") == F.lit(d))
        .distinct()
        .groupBy("class_id")
        .agg(F.sum("use_time").cast("long").alias("total_time"), F.count(F.lit(1)).alias("view_count"))
        .select("class_id", "total_time", "view_count", F.lit(d).alias("report_date"))
    )
