"""Properties of the reports: plan shape, independence from partitioning, laws between outputs."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from campuslens.plans import reports
from campuslens.sources import ingest

from .conftest import data_dir

RUN_DATE = dt.date(2025, 12, 1)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
PLAN_CHECKED = [
    "daily_active_users",
    "user_module_daily",
    "module_retention",
    "page_conversion_report",
    "page_exit_rate",
    "path_report",
    "lifecycle_report",
    "user_usage_totals",
    "api_action_monitor",
    "article_candidates_new_tag",
    "publish_article_recommendations",
    "topic_candidates_known_tag",
]


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    df = getattr(reports, name)(spark, data_dir("sf0.01"), RUN_DATE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
    # every window over event rows is partitioned: without a partition list the
    # window spec starts with its first sort key
    unpartitioned = re.findall(r"windowspecdefinition\([^,()]+ (?:ASC|DESC)", plan)
    assert not unpartitioned


def test_filters_reach_the_scan(spark):
    df = reports.daily_active_users(spark, data_dir("sf0.01"), RUN_DATE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(login_time), GreaterThanOrEqual(login_time" in plan
    assert "ReadSchema: struct<user_id:string,login_time:timestamp_ntz,province:string,city:string,area:string>" in plan


@pytest.mark.parametrize("name", ["page_conversion_report", "path_report", "module_retention", "publish_topic_recommendations"])
def test_result_does_not_depend_on_partitioning(spark, name):
    def rows(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return sorted(map(tuple, getattr(reports, name)(spark, data_dir("odd"), RUN_DATE).collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")

    assert rows(1) == rows(13)


def test_ingest_splits_every_row_once(spark):
    views = spark.read.parquet(os.path.join(data_dir("odd"), "page_views.parquet"))
    accepted, rejected = ingest.ingest_page_views(views, 40)
    assert accepted.count() + rejected.count() == views.count()
    api = spark.read.parquet(os.path.join(data_dir("odd"), "api_log.parquet"))
    calls, bad = ingest.parse_api_log(api)
    assert calls.count() + bad.count() == api.select("offset").distinct().count()


def test_transitions_total_views_minus_users(spark):
    root = data_dir("odd")
    edges = reports.page_transitions(spark, root, RUN_DATE, days=30)
    views = spark.read.parquet(os.path.join(root, "page_views.parquet")).where(
        (F.col("enter_time") >= F.lit("2025-11-01").cast("timestamp_ntz"))
        & (F.col("enter_time") < F.lit("2025-12-01").cast("timestamp_ntz"))
        & F.col("user_id").isNotNull()
        & F.col("page_name").isNotNull()
    )
    total = edges.agg(F.sum("pv")).first()[0]
    assert total == views.count() - views.select("user_id").distinct().count()


def test_user_place_hours_sum_to_user_places(spark):
    root = data_dir("odd")
    keys = ["user_id", "province", "city", "area", "street", "lng", "lat"]
    hours = reports.user_place_hours(spark, root, RUN_DATE).groupBy(*keys).agg(F.sum("login_count").alias("n"))
    places = reports.user_places(spark, root, RUN_DATE).select(*keys, F.col("login_count").alias("n"))
    assert hours.exceptAll(places).count() == 0 and places.exceptAll(hours).count() == 0


def test_approximate_users_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = reports.approx_active_users_30d(spark, root, RUN_DATE)
    exact = reports.active_users_30d(spark, root, RUN_DATE)
    joined = approx.join(exact, ["province", "city", "area"], "full_outer").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.uv_estimate - r.uv) <= 0.05 * r.uv


def test_sinks_replace_a_rerun_day_and_keep_snapshot_versions(spark, tmp_path):
    from campuslens.sources import sinks

    schema = "k string, v bigint, report_date date"
    path = str(tmp_path / "report")
    for day, value in ((1, 1), (2, 2), (2, 2)):
        date = dt.date(2024, 1, day)
        rows = spark.createDataFrame([("a", value, date)], schema)
        folder = sinks.replace_day(rows, path, "report_date", date, [])
        sinks.publish_day(spark, "published_report", rows.schema, "report_date", date, folder)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 2]
    assert sorted((r.v, r.report_date.day) for r in spark.table("published_report").collect()) == [(1, 1), (2, 2)]
    day1 = spark.createDataFrame([("a", 1, dt.date(2024, 1, 1))], schema)
    store = str(tmp_path / "totals")
    sinks.write_snapshot(day1.drop("report_date"), store, dt.date(2024, 1, 1))
    previous = sinks.read_snapshot(spark, store, dt.date(2024, 1, 1))
    sinks.write_snapshot(previous.withColumn("v", F.col("v") + 10), store, dt.date(2024, 1, 2))
    assert sinks.read_snapshot(spark, store, dt.date(2024, 1, 1)).first().v == 1
    assert sinks.read_snapshot(spark, store, dt.date(2024, 1, 2)).first().v == 11
    changed = sinks.update_by_key(day1, spark.createDataFrame([("a", 5), ("zz", 9)], "k string, v bigint"), ["k"])
    assert [(r.k, r.v) for r in changed.collect()] == [("a", 5)]


def test_dated_log_scan_prunes_by_log_date(spark):
    from campuslens.sources.tables import scan_dated_logs

    rows = scan_dated_logs(spark, data_dir("sf0.01"), "page_views", RUN_DATE, 7, "ios")
    bounds = rows.agg(F.min("log_date"), F.max("log_date"), F.countDistinct("platform")).first()
    assert bounds[0] >= dt.date(2025, 11, 24) and bounds[1] <= dt.date(2025, 11, 30) and bounds[2] == 1


@pytest.mark.parametrize("kind", ["users_by_region", "device_model_mix", "screen_mix"])
def test_all_time_pairs_advanced_by_file_equal_one_shot(spark, kind):
    from campuslens.operators import alltime, audience, devices

    logins = spark.read.parquet(os.path.join(data_dir("odd"), "login_logs.parquet"))
    start = dt.date(2025, 11, 25)
    pairs = alltime.user_pairs(kind, alltime.log_files_of(logins, None, start))
    day = start
    while day < RUN_DATE:
        nxt = day + dt.timedelta(days=1)
        pairs = alltime.advance_pairs(kind, pairs, alltime.log_files_of(logins, day, nxt))
        day = nxt
    got = alltime.mix_from_pairs(kind, pairs)
    before = logins.where(F.col("log_date") < F.lit(RUN_DATE))
    one_shot = {
        "users_by_region": audience.users_by_region,
        "device_model_mix": devices.device_model_mix,
        "screen_mix": devices.screen_mix,
    }[kind](before)
    assert got.exceptAll(one_shot).count() == 0 and one_shot.exceptAll(got).count() == 0


def test_ingest_run_keeps_every_accepted_row_of_the_log_files(spark, tmp_path):
    from campuslens.plans import runs

    root = data_dir("odd")
    out = str(tmp_path / "ingest")
    days = [dt.date(2025, 11, 29), dt.date(2025, 11, 30), dt.date(2025, 12, 1), dt.date(2025, 12, 2)]
    for T in days:
        runs.ingest_run(spark, root, T, out).collect()
    again = {r["report"]: r["rows"] for r in runs.ingest_run(spark, root, days[-1], out).collect()}
    first, last = days[0] - dt.timedelta(days=1), days[-1] - dt.timedelta(days=1)
    views = spark.read.parquet(os.path.join(root, "page_views.parquet"))
    views = views.where(F.col("log_date").between(F.lit(first), F.lit(last)))
    bad = F.col("user_id").isNull() | F.col("page_name").isNull() | F.col("enter_time").isNull()
    stored = spark.read.parquet(f"{out}/page_views")
    # Late rows and rows of faulty clocks are stored under their own dates.
    assert stored.where("view_date <> log_date").count() > 0
    assert stored.count() == views.where(~bad).count()
    assert spark.read.parquet(f"{out}/quarantine/page_views").count() == views.where(bad).count()
    assert again["page_views"] == stored.where(F.col("log_date") == F.lit(last)).count()


def test_a_day_left_without_rows_is_emptied(spark, tmp_path):
    from campuslens.sources import sinks

    rows = spark.createDataFrame([(1, "a")], "n int, kind string")
    path = str(tmp_path / "days")
    for frame in (rows, rows.where("n > 1")):
        folder = sinks.replace_day(frame, path, "day", dt.date(2025, 1, 1), ["kind"])
    assert spark.read.schema(rows.schema).parquet(folder).count() == 0


def test_topic_messages_of_different_partitions_stay_apart(spark):
    from campuslens.sources import ingest
    from campuslens.streaming.jobs import topic_records

    now = dt.datetime(2025, 1, 1)
    sent = [(5, 0, now, b"x"), (5, 1, now, b"y"), (5, 1, now, b"y")]
    records = topic_records(spark.createDataFrame(sent, "offset long, partition int, timestamp timestamp, value binary"))
    assert ingest.parse_api_log(records)[1].count() == 2


def test_null_lines_are_rejected(spark):
    from campuslens.sources.lines import parse_view_lines

    good, rejected = parse_view_lines(spark.createDataFrame([(None,), ("a,b",)], "value string"))
    assert good.count() == 0 and rejected.count() == 2


@pytest.fixture(scope="module")
def growing_folders(spark, tmp_path_factory):
    """For each run date a folder that holds only the log files that exist by then."""
    folders = {}
    for T in (RUN_DATE - dt.timedelta(days=n) for n in (3, 2, 1, 0)):
        folders[T] = str(tmp_path_factory.mktemp(f"until-{T}"))
        for name in ("login_logs", "page_views", "app_sessions", "app_users", "page_map"):
            table = spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
            kept = table.where(F.col("log_date") < F.lit(T)) if "log_date" in table.columns else table
            kept.coalesce(1).write.parquet(f"{folders[T]}/{name}.parquet")
    return folders


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("run, tables", [
    ("device_totals_run", ["app_version_totals", "device_model_totals", "network_totals", "os_version_totals", "screen_totals"]),
    ("module_retention_run", ["module_retention"]),
    ("daily_usage_run", ["user_usage_totals"]),
])
def test_stored_tables_equal_one_shot_reports_of_the_files_so_far(spark, growing_folders, tmp_path, run, tables):
    from campuslens.plans import runs
    from campuslens.sources import sinks

    store = str(tmp_path / "store")
    for T, root in growing_folders.items():
        getattr(runs, run)(spark, root, T, store).collect()
    getattr(runs, run)(spark, root, T, store).collect()  # a rerun changes nothing
    for name in tables:
        assert same_rows(sinks.read_snapshot(spark, f"{store}/{name}", T), getattr(reports, name)(spark, root, T))


def test_a_run_reports_its_own_rows_and_empties_a_day_without_any(spark, growing_folders, tmp_path):
    from campuslens.plans import runs

    out = str(tmp_path / "exits")
    for T, root in growing_folders.items():
        rows = {r["report"]: r["rows"] for r in runs.exit_rate_run(spark, root, T, out).collect()}
        assert rows["page_exit_rate"] == reports.page_exit_rate(spark, root, T).count()
    # The same day again from a folder whose views are gone.
    empty = str(tmp_path / "empty")
    views = spark.read.parquet(f"{root}/page_views.parquet")
    views.where("false").write.parquet(f"{empty}/page_views.parquet")
    assert {r["report"]: r["rows"] for r in runs.exit_rate_run(spark, empty, T, out).collect()}["page_exit_rate"] == 0
    day = F.col("report_date") == F.lit(T - dt.timedelta(days=1))
    assert spark.read.parquet(f"{out}/page_exit_rate").where(day).count() == 0


def test_command_line_writes_a_report(spark, tmp_path):
    from campuslens.plans.__main__ import main

    out = str(tmp_path / "exit")
    assert main(["page_exit_rate", "--tables", data_dir("sf0.01"), "--run-date", "2025-12-01", "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = reports.page_exit_rate(spark, data_dir("sf0.01"), RUN_DATE)
    assert written.count() == expected.count() > 0


@pytest.mark.parametrize("run, facts, day, table", [
    ("device_totals_run", "network_user_days", "day", "network_totals"),
    ("module_retention_run", "module_days", "use_date", "module_retention"),
    ("daily_usage_run", "session_days", "settled_day", "user_usage_totals"),
])
def test_a_run_reads_only_the_days_that_its_log_file_touched(spark, growing_folders, tmp_path, run, facts, day, table):
    from campuslens.plans import runs
    from campuslens.sources import sinks

    store = tmp_path / "store"
    *earlier, (T, root) = growing_folders.items()
    for before, folder in earlier:
        getattr(runs, run)(spark, folder, before, str(store)).collect()
    log = {"module_days": "page_views", "session_days": "app_sessions"}.get(facts, "login_logs")
    rows = spark.read.parquet(f"{root}/{log}.parquet").where(F.col("log_date") == F.lit(T - dt.timedelta(days=1)))
    touched = {str(r[0]) for c in ("login_time", "logout_time", "enter_time") if c in rows.columns
               for r in rows.select(F.to_date(c)).distinct().collect()} | {str(T - dt.timedelta(days=1))}
    # What earlier files told about other days is made unreadable, so a run that opens it fails.
    spoilt = [f for f in (store / facts).glob(f"log_date=*/{day}=*/*.parquet") if f.parent.name.split("=")[1] not in touched]
    assert spoilt
    for file in spoilt:
        file.write_bytes(b"unreadable")
    getattr(runs, run)(spark, root, T, str(store)).collect()
    assert same_rows(sinks.read_snapshot(spark, f"{store}/{table}", T), getattr(reports, table)(spark, root, T))
