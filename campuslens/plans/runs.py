"""Scheduled runs: each writes a group of reports for run date ``T`` in one session.

A run takes the table folder and an output folder.  Dated reports go to
``<out>/<report>/report_date=<D>`` and replace that day on a rerun; all-time
reports replace their table; running totals are written as dated versions, built
from what each log file brought (see ``campuslens.sources.sinks``).
Each run returns one row per report it wrote: ``(report, rows, path)``.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.dates import in_period, report_day, ts_lit
from campuslens.operators import alltime, audience, content, devices, lifecycle, matching, modules, navigation, recommend
from campuslens.plans import reports
from campuslens.sources import ingest, sinks
from campuslens.sources.tables import Tables, resolve_run_date


def _write(spark: SparkSession, out: str, T: dt.date, reports: dict[str, DataFrame]) -> DataFrame:
    written = []
    for name, df in reports.items():
        path = f"{out}/{name}"
        if "report_date" in df.columns:
            path = sinks.replace_day(df, path, "report_date", report_day(T), [])
            df = df.drop("report_date")
        else:
            sinks.replace_report(df, path)
        written.append((name, path, df.schema))
    return _summary(spark, written)


def _summary(spark: SparkSession, written: list[tuple]) -> DataFrame:
    """One row per report, with the rows that this run wrote and where (an empty report has 0 rows)."""
    parts = [
        spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        )
        for name, path, schema in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class _Facts:
    """What each log file adds to a total, kept by the file's day and below it by the calendar day it tells about.

    A run summarises only day ``D``'s files, which replaces what they brought before.  When the total has no
    version to go on from, the files of all earlier days are summarised too, which also mends missed days.
    """

    def __init__(self, logs: DataFrame, summarise, path: str, day: str, T: dt.date, start_over: bool):
        self.day, self.last = day, report_day(T)
        facts = summarise(alltime.log_files_of(logs, None if start_over else self.last, T))
        if start_over:
            sinks.write_partitions(facts, path, ["log_date", day])
        else:
            sinks.replace_day(facts, path, "log_date", self.last, [day])
        self.all = alltime.log_files_of(logs.sparkSession.read.schema(facts.schema).parquet(path), None, T)
        self.of_last_file = self.all.where(F.col("log_date") == F.lit(self.last))

    def touched(self) -> list[dt.date]:
        """Day ``D`` and the earlier days of which its log file told something."""
        days = self.of_last_file.where(F.col(self.day) < F.lit(self.last)).select(self.day).distinct().collect()
        return sorted({self.last, *(row[0] for row in days)})

    def of_days(self, days: list[dt.date]) -> DataFrame:
        """All files' facts about some days; only the folders of these are read."""
        return self.all.where(F.col(self.day).isin(days))


def _setup(spark, root, out, run_date, name):
    t = Tables(spark, root)
    T = resolve_run_date(spark, root, run_date)
    return t, T, out or sinks.new_work_dir(spark, name)


def daily_user_report_run(
    spark: SparkSession, root: str, run_date=None, out: str | None = None, launches: str | None = None
) -> DataFrame:
    """Audience, launch-frequency, stay-time, ad-click, device and hourly module reports.

    With the folder ``launches`` that ``ingest_run`` fills, a report opens only the launch dates it is about.
    """
    t, T, out = _setup(spark, root, out, run_date, "daily_user_report_run")
    logins, views = spark.read.parquet(launches) if launches else t.login_logs, t.page_views
    return _write(
        spark,
        out,
        T,
        {
            "daily_active_users": audience.daily_active_users(logins, T),
            "active_users_7d": audience.active_users_7d(logins, T),
            "active_users_30d": audience.active_users_30d(logins, T),
            "weekly_active_users": audience.weekly_active_users(logins, T),
            "monthly_active_users": audience.monthly_active_users(logins, T),
            "users_by_region": audience.users_by_region(logins),
            "hourly_active_users": audience.hourly_active_users(logins, T),
            "login_frequency_histogram": audience.login_frequency_histogram(logins, T),
            "stay_time_histogram": audience.stay_time_histogram(t.app_sessions, T),
            "ad_clicks_by_minute": audience.ad_clicks_by_minute(views, T),
            "device_model_mix": devices.device_model_mix(logins),
            "screen_mix": devices.screen_mix(logins),
            "module_usage_hourly": modules.module_usage_hourly(views, t.page_map, T),
        },
    )


def daily_device_report_run(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    t, T, out = _setup(spark, root, out, run_date, "daily_device_report_run")
    return _write(
        spark,
        out,
        T,
        {
            "network_mix_daily": devices.network_mix_daily(t.login_logs, T),
            "app_version_mix_daily": devices.app_version_mix_daily(t.login_logs, T),
            "os_version_mix_daily": devices.os_version_mix_daily(t.login_logs, T),
            "module_usage_daily": modules.module_usage_daily(t.page_views, t.page_map, T),
        },
    )


def device_totals_run(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """The five device running totals over the log files before ``T``.

    Each day adds to the previous totals what its log files changed, late rows included: only the calendar days
    that they touched are counted again.  Rerunning the day rewrites the same ``T`` version.
    """
    t, T, store = _setup(spark, root, store, run_date, "device_totals")
    written = []
    for kind in devices.TOTALS:
        root_k = f"{store}/{kind}_totals"
        previous = sinks.read_snapshot(spark, root_k, report_day(T))
        summarise = partial(devices.user_days, kind)
        facts = _Facts(t.login_logs, summarise, f"{store}/{kind}_user_days", "day", T, previous is None)
        if previous is None:
            totals = devices.totals_from_user_days(kind, facts.all, T)
        else:
            added = devices.added_totals(kind, facts.of_days(facts.touched()), T)
            totals = devices.advance_totals(kind, previous, added)
        written.append((f"{kind}_totals", sinks.write_snapshot(totals, root_k, T), totals.schema))
    return _summary(spark, written)


def daily_usage_run(
    spark: SparkSession, root: str, run_date=None, store: str | None = None, stay_config: str | None = None
) -> DataFrame:
    """Per-user usage of the day, the usage totals and the stay-time buckets.

    The text file ``stay_config`` holds one row with the edges of the buckets and the suffix of the last one's label.

    The totals go on from the stored history of the days before ``D``, to which late sessions are added.  Sessions
    settled on ``D`` count under the day's cap now and join the history for the next run.
    """
    t, T, store = _setup(spark, root, store, run_date, "daily_usage_run")
    d = report_day(T)
    edges, suffix = audience.DEFAULT_STAY_EDGES, ""
    if stay_config:
        edges, suffix = audience.parse_stay_config(spark.read.text(stay_config).first()["value"])
    history_root = f"{store}/usage_history"
    previous = sinks.read_snapshot(spark, history_root, d)
    facts = _Facts(
        t.app_sessions, lifecycle.session_days, f"{store}/session_days", "settled_day", T, previous is None
    )
    before = F.col("settled_day") < F.lit(d)
    history = lifecycle.usage_history((facts.all if previous is None else facts.of_last_file).where(before), previous)
    day = facts.of_days([d])
    totals = lifecycle.usage_totals(history, day, t.app_users, T)
    totals_path = sinks.write_snapshot(totals, f"{store}/user_usage_totals", T)
    sinks.write_snapshot(lifecycle.usage_history(day, history), history_root, T)
    summary = _write(
        spark,
        store,
        T,
        {
            "user_usage_daily": lifecycle.user_usage_daily(t.app_sessions, t.app_users, T),
            "stay_time_buckets": audience.stay_time_buckets(t.app_sessions, T, edges, suffix=suffix),
        },
    )
    return summary.unionByName(_summary(spark, [("user_usage_totals", totals_path, totals.schema)]))


def weekly_report_run(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    t, T, out = _setup(spark, root, out, run_date, "weekly_report_run")
    logins, regions = t.login_logs, t.user_reports
    return _write(
        spark,
        out,
        T,
        {
            "user_module_weekly": modules.user_module_weekly(t.page_views, t.page_map, t.app_users, T),
            "weekly_login_days": audience.weekly_login_days(logins, t.app_users, T),
            "continuously_active_users": lifecycle.continuously_active_users(logins, regions, T),
            "loyal_users": lifecycle.loyal_users(logins, regions, T),
            "returning_users": lifecycle.returning_users(logins, regions, T),
            "recently_lost_users": lifecycle.recently_lost_users(logins, regions, T),
            "lifecycle_report": lifecycle.lifecycle_report(logins, regions, T),
        },
    )


def content_report_run(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    t, T, out = _setup(spark, root, out, run_date, "content_report_run")
    calls = ingest.parse_api_log(t.api_log)[0]
    return _write(
        spark,
        out,
        T,
        {
            "api_action_monitor": content.api_action_monitor(calls, T),
            "page_views_daily": modules.page_views_daily(t.page_views, T),
            "app_opens": audience.app_opens(t.login_logs, T),
            "user_paths_daily": navigation.user_paths_daily(t.page_views, t.page_map, t.app_users, T),
            "path_report": navigation.path_report(t.page_views, t.page_map, T),
        },
    )


def exit_rate_run(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    t, T, out = _setup(spark, root, out, run_date, "exit_rate_run")
    return _write(
        spark,
        out,
        T,
        {
            "page_exit_rate": navigation.page_exit_rate(t.page_views, T),
            "home_exit_rate": navigation.home_exit_rate(t.page_views, T),
        },
    )


def module_retention_run(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """New users per module for ``D`` and the retention table over the log files before ``T``.

    Cells of the table are counted again only for the days of use that ``D``'s log files touched, so a late view
    still reaches its cell; the others are taken from the previous version.
    """
    t, T, store = _setup(spark, root, store, run_date, "module_retention_run")
    cells_root = f"{store}/retention_cells"
    previous = sinks.read_snapshot(spark, cells_root, report_day(T))
    facts = _Facts(
        t.page_views, lambda v: modules.module_days(v, t.page_map), f"{store}/module_days", "use_date", T, previous is None
    )
    days = facts.touched()
    used = facts.all if previous is None else facts.of_days(days)
    cells = modules.retention_cells(used.select("user_id", "module_name", "use_date").distinct(), t.app_users)
    if previous is not None:
        cells = previous.where(~F.col("use_date").isin(days)).unionByName(cells)
    stored = spark.read.schema(cells.schema).parquet(sinks.write_snapshot(cells, cells_root, T))
    table = modules.retention_from_cells(stored, T)
    path = sinks.write_snapshot(table, f"{store}/module_retention", T)
    new_users = modules.module_new_users(t.page_views, t.page_map, t.app_users, T)
    summary = _write(spark, store, T, {"module_new_users": new_users})
    return summary.unionByName(_summary(spark, [("module_retention", path, table.schema)]))


def all_time_mix_run(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """The all-time regional, device-model and screen reports over log files dated before ``T``.

    Each report keeps a state of distinct ``(key, user)`` pairs as dated
    versions; day ``D``'s log file is merged into the ``T - 1`` version, and
    without one the state is seeded once from all earlier files.
    """
    t, T, store = _setup(spark, root, store, run_date, "all_time_mix_run")
    d = report_day(T)
    written = []
    for kind in alltime.MIXES:
        state_root = f"{store}/{kind}_pairs"
        previous = sinks.read_snapshot(spark, state_root, d)
        if previous is None:
            previous = alltime.user_pairs(kind, alltime.log_files_of(t.login_logs, None, d))
        pairs_path = sinks.write_snapshot(
            alltime.advance_pairs(kind, previous, alltime.log_files_of(t.login_logs, d, T)), state_root, T
        )
        report = alltime.mix_from_pairs(kind, spark.read.parquet(pairs_path))
        sinks.replace_report(report, f"{store}/{kind}")
        written.append((kind, f"{store}/{kind}", report.schema))
    return _summary(spark, written)


def lifecycle_run(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """The lifecycle report of ``D`` from a stored bitmap of active days per user.

    The bitmaps of the day before move on by one day and take up what ``D``'s log file tells, late launches
    included; no older launches are read.
    """
    t, T, store = _setup(spark, root, store, run_date, "lifecycle_run")
    bits_root = f"{store}/activity_bits"
    previous = sinks.read_snapshot(spark, bits_root, report_day(T))
    facts = _Facts(
        t.login_logs, lifecycle.user_days_of_files, f"{store}/active_days", "activity_date", T, previous is None
    )
    if previous is None:
        bits = lifecycle.activity_bits(facts.all, T)
    else:
        # launches dated ahead of their log file wait among the facts until their day has come
        added = facts.of_days([report_day(T)]).unionByName(facts.of_last_file)
        bits = lifecycle.advance_bits(previous, lifecycle.activity_bits(added, T))
    bits = spark.read.schema(bits.schema).parquet(sinks.write_snapshot(bits, bits_root, T))
    return _write(spark, store, T, {"lifecycle_report": lifecycle.lifecycle_from_bits(bits, t.user_reports, T)})


def audience_horizon_run(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """Estimated active users per place over the last 1, 7, 30 and 90 days, from one stored summary per day and place.

    A run summarises the log files from ``D`` on and renews the summaries of the days that they tell about.  Without
    the report of the day before, all files are summarised, which also mends missed days.
    """
    t, T, store = _setup(spark, root, store, run_date, "audience_horizon_run")
    parts_path, days_path, report_root = (f"{store}/{name}" for name in ("audience_parts", "audience_days", "audience_horizons"))
    start_over = sinks.read_snapshot(spark, report_root, report_day(T)) is None
    recent = F.lit(True) if start_over else F.col("log_date").isNull() | (F.col("log_date") >= F.lit(report_day(T)))
    parts = audience.audience_parts(t.login_logs.where(recent))
    sinks.write_partitions(parts, parts_path, ["log_date", "activity_date"])
    stored = spark.read.schema(parts.schema).parquet(parts_path)
    if not start_over:
        touched = [row[0] for row in stored.where(recent).select("activity_date").distinct().collect()]
        stored = stored.where(F.col("activity_date").isin(touched))
    days = audience.audience_summaries(stored)
    sinks.write_partitions(days, days_path, ["activity_date"])
    report = audience.active_users_by_horizon(spark.read.schema(days.schema).parquet(days_path), T)
    return spark.read.schema(report.schema).parquet(sinks.write_snapshot(report, report_root, T))


def report_history_run(
    spark: SparkSession, root: str, run_date=None, out: str | None = None, start: dt.date = lifecycle.USAGE_START
) -> DataFrame:
    """Store seven daily reports for every day from ``start`` to ``D``, as the daily runs would have.

    Each report is computed for all days at once.  Only the days of the range are replaced, also those without rows.
    """
    t, T, out = _setup(spark, root, out, run_date, "report_history_run")
    logins = t.login_logs.where(in_period("login_time", start, T))
    views = t.page_views.where(in_period("enter_time", start, T))
    history = {
        "daily_active_users": (audience.active_users_by_day(logins.withColumn("login_date", F.to_date("login_time"))), "pv"),
        "hourly_active_users": (audience.hourly_active_users_by_day(logins), "pv"),
        "network_mix_daily": (devices.network_mix_by_day(logins), "pv"),
        "app_version_mix_daily": (devices.app_version_mix_by_day(logins), "pv"),
        "os_version_mix_daily": (devices.os_version_mix_by_day(logins), "pv"),
        "page_views_daily": (modules.page_views_by_day(views), "view_count"),
        "module_usage_daily": (modules.module_usage_by_day(views, t.page_map), "use_count"),
    }
    days = spark.range((T - start).days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("report_date"))
    counted = []
    for name, (report, uses) in history.items():
        path = f"{out}/{name}"
        sinks.replace_days(report, path, "report_date", start, T)
        stored = spark.read.schema(report.schema).parquet(path).groupBy("report_date").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(uses).alias("use_total")
        )
        counted.append(
            days.join(stored, "report_date", "left").select(
                F.lit(name).alias("report"),
                "report_date",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "use_total")],
            )
        )
    return reduce(DataFrame.unionByName, counted)


def ingest_run(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Store what day ``D``'s log files brought: accepted launches, views, sessions, viewings and user-day activity.

    Every accepted row of the files is kept, late ones and those of faulty clocks too, in the folder of
    the files' day (``log_date``) and below it by the row's own date.  Rejected rows go to
    ``quarantine/<table>`` with their reason.  A rerun replaces exactly what the files brought.  User-day
    activity is partial: add up the launches of a user and date over the log dates.
    """
    t, T, out = _setup(spark, root, out, run_date, "ingest_run")
    d = report_day(T)
    written = []

    def store(name, df, parts):
        folder = sinks.replace_day(df, f"{out}/{name}", "log_date", d, parts)
        kept = df.drop("log_date")
        written.append((name, folder, kept.schema))

    def store_table(name, table, ingest_fn, parts):
        accepted, rejected = ingest_fn(table.where(F.col("log_date") == F.lit(d)))
        store(name, accepted, parts)
        store(f"quarantine/{name}", rejected, [])

    store_table("logins", t.login_logs, ingest.ingest_logins, ["login_date"])
    store_table("page_views", t.page_views, ingest.ingest_page_views, ["view_date", "platform"])
    store_table("sessions", t.app_sessions, ingest.ingest_sessions, ["session_date"])
    store_table("live_views", t.live_views, ingest.ingest_live_views, ["view_date"])
    active = lifecycle.user_active_days(t.login_logs.where(F.col("log_date") == F.lit(d)))
    store("user_active_days", active, ["activity_date"])
    return _summary(spark, written)


def restate_active_users_run(
    spark: SparkSession, root: str, run_date=None, out: str | None = None, launches: str | None = None
) -> DataFrame:
    """Correct the stored ``daily_active_users`` of earlier days of which ``D``'s log file brought launches.

    Only these days are counted again, from the folder ``launches`` that ``ingest_run`` fills (by default the
    launches of the table folder); the report's other days stay as they are.
    """
    t, T, out = _setup(spark, root, out, run_date, "restate_active_users_run")
    d = F.lit(report_day(T))
    stored = spark.read.parquet(launches) if launches else ingest.ingest_logins(t.login_logs)[0]
    known = stored.where(F.col("log_date") <= d)
    late = known.where((F.col("log_date") == d) & (F.col("login_date") < d)).select("login_date").distinct()
    days = [row[0] for row in late.collect()]
    launched = known.where(F.col("login_date").isin(days))
    report = audience.active_users_by_day(launched)
    path = f"{out}/daily_active_users"
    sinks.write_partitions(report, path, ["report_date"])
    return report.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("daily_active_users").alias("report"), "rows", F.lit(path).alias("path")
    )


def _store_reports(spark: SparkSession, root: str, T: dt.date, out: str, names: list[str]) -> DataFrame:
    """Write reports of ``campuslens.plans.reports`` for day ``D``; one row each with the number of its rows."""
    return _for_day(_write(spark, out, T, {name: getattr(reports, name)(spark, root, T) for name in names}), T)


def _for_day(summary: DataFrame, T: dt.date) -> DataFrame:
    return summary.select("report", F.lit(report_day(T)).alias("report_date"), F.col("rows").alias("row_count"))


def daily_detail_run(
    spark: SparkSession, root: str, run_date=None, out: str | None = None, database: str = "default"
) -> DataFrame:
    """Page conversion, module use per user and region, user places, class watch time and roles of day ``D``.

    The regional figures are rolled up from the stored rows per user.  User places and their hours can also be
    queried as the warehouse tables ``user_places`` and ``user_place_hours`` of ``database``.
    """
    t, T, out = _setup(spark, root, out, run_date, "daily_detail_run")
    d = report_day(T)
    names = ["page_conversion_report", "user_module_daily", "user_places", "user_place_hours", "class_watch_time"]
    frames = {name: getattr(reports, name)(spark, root, T) for name in [*names, "active_users_by_role"]}
    frames["page_conversion_report"] = frames["page_conversion_report"].withColumn("report_date", F.lit(d))
    summary = _write(spark, out, T, frames)
    for name in ("user_places", "user_place_hours"):
        sinks.publish_day(spark, f"{database}.{name}", frames[name].schema, "report_date", d, f"{out}/{name}/report_date={d}")
    per_user = frames["user_module_daily"].drop("report_date").schema
    stored = spark.read.schema(per_user).parquet(f"{out}/user_module_daily/report_date={d}")
    regional = modules.region_module_daily(stored, t.user_reports, T)
    return _for_day(summary.unionByName(_write(spark, out, T, {"region_module_daily": regional})), T)


def school_report_run(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """The school reports of day ``D``; base tags are replaced as a whole.

    Schools by type, classes per school and questions per user are stored too, without a row in the result.
    """
    _, T, out = _setup(spark, root, out, run_date, "school_report_run")
    _store_reports(spark, root, T, out, ["schools_by_type", "classes_per_school", "user_question_counts"])
    names = ["class_membership", "school_card_usage", "product_sales_by_region", "service_adoption"]
    names += ["question_answer_daily", "school_active_users", "user_base_tags"]
    return _store_reports(spark, root, T, out, names)


def user_profile_run(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Replace the table of targeting profiles."""
    _, T, out = _setup(spark, root, out, run_date, "user_profile_run")
    profiles = reports.user_profile(spark, root, T)
    path = sinks.write_snapshot(profiles, f"{out}/user_profile", T)
    return _summary(spark, [("user_profile", path, profiles.schema)])


def _recommend_day(t: Tables, kind: recommend.ItemKind, T: dt.date, store: str) -> DataFrame:
    """Store interests, audience and new item rows of day ``D``; returns the item rows.

    With the rows of the day before in the store, only ``D``'s events are matched, against the stored interests and
    items of earlier days.  Otherwise all days so far are built.
    """
    spark, d = t.spark, report_day(T)
    calls, catalogue = ingest.parse_api_log(t.api_log)[0], t.table(f"{kind.name}s")
    interests = (recommend.article_interests if kind is recommend.ARTICLE else recommend.topic_interests)(calls, catalogue)
    interests = interests.where(F.col("event_time") < ts_lit(T))
    paths = {name: f"{store}/{kind.name}_{name}" for name in ("interests", "audience", "items")}
    profile, published = t.user_tags.select("user_id", "tag", "tag_kind", "update_time"), None
    start_over = not sinks.path_exists(spark, f"{paths['items']}/event_date={d - dt.timedelta(days=1)}")
    day = F.to_date("event_time").alias("event_date")

    def stored(name: str, like: DataFrame) -> DataFrame:
        return spark.read.schema(like.schema).parquet(paths[name])

    earlier = F.col("event_date") < F.lit(d)
    if not start_over:
        interests = interests.where(F.col("event_time") >= ts_lit(d))
        known = stored("interests", interests.select("*", day)).where(earlier)
        profile = profile.unionByName(
            known.select("user_id", "tag", F.lit(kind.name).alias("tag_kind"), F.col("event_time").alias("update_time"))
        )
        # An item counts as published from the day before on, so older rows can't matter.
        schema = f"{kind.id_col} bigint, item_time timestamp_ntz, event_date date"
        published = spark.read.schema(schema).parquet(paths["items"]).where(
            F.col("event_date") == F.lit(d - dt.timedelta(days=1))
        )
    tags = interests.select("user_id", "tag").distinct()
    profile = profile.join(tags, ["user_id", "tag"], "left_semi")
    found = matching.stored(recommend.candidate_ranges(interests, profile, catalogue, t.item_reads, kind))
    published_now = recommend.publish_ranges(found, kind, published)[0].withColumn("event_date", F.to_date("item_time"))
    scratch = sinks.new_work_dir(spark, "recommended_items")
    published_now.write.parquet(scratch)
    items = spark.read.schema(published_now.schema).parquet(scratch)
    audience = recommend.dated_audience(found, kind)
    if start_over:
        # by far the most rows, which are written where they arise
        sinks.replace_day(audience.where(F.lit(False)), paths["audience"], "event_date", d, [])
        sinks.write_partitions_unsorted(audience, paths["audience"], ["event_date"])
    else:
        before = stored("audience", audience).where(earlier)
        audience = audience.join(before, [kind.id_col, "user_id"], "left_anti")
        sinks.replace_day(audience, paths["audience"], "event_date", d, [])
    for name, rows in {"interests": interests.select("*", day), "items": items}.items():
        if start_over:
            sinks.write_partitions(rows.where(earlier), paths[name], ["event_date"])
        sinks.replace_day(rows.where(F.col("event_date") == F.lit(d)), paths[name], "event_date", d, [])
    return stored("items", items).where(F.col("event_date") == F.lit(d))


def recommendation_run(spark: SparkSession, root: str, run_date=None, store: str | None = None) -> DataFrame:
    """The article and topic recommender for day ``D``: stores interests, audiences and newly published items.

    An event belongs to the day of its call.  Running a day again replaces what it stored; calls that were
    delivered after their day's run are taken up when that day is run again.
    """
    t, T, store = _setup(spark, root, store, run_date, "recommendation_run")
    published = [
        _recommend_day(t, kind, T, store).select(
            F.lit(kind.name).alias("item_kind"),
            F.col(kind.id_col).alias("item_id"),
            "userset_id",
            (F.col("recommend_type") if kind is recommend.ARTICLE else F.lit(None).cast("int")).alias("recommend_type"),
            "opt_type",
            "item_time",
        )
        for kind in (recommend.ARTICLE, recommend.TOPIC)
    ]
    return published[0].unionByName(published[1])


def api_log_run(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Parse the API log into typed calls by call date, with malformed records and their offsets quarantined."""
    t, T, out = _setup(spark, root, out, run_date, "api_log_run")
    calls, rejected = ingest.parse_api_log(t.api_log)
    written = []
    calls_path, rejects_path = f"{out}/api_calls", f"{out}/quarantine/api_log"
    typed = calls.withColumn("call_date", F.to_date("call_time"))
    sinks.write_partitions(typed, calls_path, ["call_date"])
    written.append(("api_calls", calls_path, typed.schema))
    sinks.replace_report(rejected, rejects_path)
    written.append(("quarantine/api_log", rejects_path, rejected.schema))
    return _summary(spark, written)
