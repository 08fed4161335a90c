"""Scheduled runs: each stores what its reports return, once, also when a day is run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campuslens.operators import audience, forecast, lifecycle
from campuslens.operators.recommend import ARTICLE, TOPIC
from campuslens.plans import reports, runs
from campuslens.sources import sinks

from .compare import spark_rows
from .conftest import data_dir

T = dt.date(2025, 12, 1)
D = T - dt.timedelta(days=1)


@pytest.mark.parametrize("run", ["daily_detail_run", "school_report_run"])
def test_every_report_of_a_day_is_stored_once(spark, tmp_path, run):
    root, out = data_dir("odd"), str(tmp_path)
    first = sorted(map(tuple, getattr(runs, run)(spark, root, T, out).collect()))
    assert first == sorted((name, D, getattr(reports, name)(spark, root, T).count()) for name, _, _ in first)
    assert len(first) == 7
    getattr(runs, run)(spark, root, D, out).collect()
    assert sorted(map(tuple, getattr(runs, run)(spark, root, T, out).collect())) == first
    if run == "daily_detail_run":
        places = spark.table("user_places").where(F.col("report_date") == F.lit(D))
        assert places.count() == dict((name, n) for name, _, n in first)["user_places"]


def test_recommending_day_by_day_equals_publishing_at_once(spark, tmp_path):
    root, store = data_dir("odd"), str(tmp_path)
    days = [T - dt.timedelta(days=n) for n in (1, 0)]
    rows = []
    for day in days:
        rows += runs.recommendation_run(spark, root, day, store).collect()
    again = runs.recommendation_run(spark, root, T, store).collect()
    assert sorted(again, key=str) == sorted((r for r in rows if r.item_time.date() == D), key=str)
    for kind in (ARTICLE, TOPIC):
        whole = getattr(reports, f"publish_{kind.name}_recommendations")(spark, root).where(F.col("item_time") < F.lit(T))
        recent = whole.where(F.to_date("item_time") >= F.lit(days[0] - dt.timedelta(days=1)))
        expected = sorted((r[kind.id_col], r.item_time) for r in recent.collect())
        assert expected and sorted((r.item_id, r.item_time) for r in rows if r.item_kind == kind.name) == expected
        assert spark.read.parquet(f"{store}/{kind.name}_items").count() == whole.count()
        audience = spark.read.parquet(f"{store}/{kind.name}_audience")
        assert audience.count() == audience.select(kind.id_col, "user_id").distinct().count()


def _log_files_up_to(spark, folder, last):
    """A table folder in which the launch log ends with the file of ``last``."""
    logins = spark.read.parquet(f"{data_dir('odd')}/login_logs.parquet")
    logins.where(F.col("log_date") <= F.lit(last)).write.mode("overwrite").parquet(f"{folder}/login_logs.parquet")
    spark.read.parquet(f"{data_dir('odd')}/user_reports.parquet").write.mode("overwrite").parquet(f"{folder}/user_reports.parquet")


def test_activity_bitmaps_move_on_day_by_day(spark, tmp_path):
    store = str(tmp_path / "store")
    for n in (3, 2, 1, 0, 0):
        day = T - dt.timedelta(days=n)
        root = str(tmp_path / f"tables{n}")
        _log_files_up_to(spark, root, day - dt.timedelta(days=1))
        runs.lifecycle_run(spark, root, day, store).collect()
        stored = spark.read.parquet(f"{store}/lifecycle_report/report_date={day - dt.timedelta(days=1)}")
        expected = reports.lifecycle_report(spark, root, day).drop("report_date")
        assert expected.count() and spark_rows(stored) == spark_rows(expected)
    bits = spark.read.parquet(f"{store}/activity_bits/snapshot_date={T}")
    days = lifecycle.user_active_days(spark.read.parquet(f"{root}/login_logs.parquet"))
    assert spark_rows(bits) == spark_rows(lifecycle.activity_bits(days, T))


def test_audience_summaries_answer_every_span(spark, tmp_path):
    store = str(tmp_path / "store")
    for n in (2, 1, 0, 0):
        day = T - dt.timedelta(days=n)
        root = str(tmp_path / f"tables{n}")
        _log_files_up_to(spark, root, day)
        rows = runs.audience_horizon_run(spark, root, day, store).collect()
    logins = spark.read.parquet(f"{root}/login_logs.parquet")
    for days in (1, 7, 30, 90):
        exact = audience.active_users(logins, T - dt.timedelta(days=days), T, strict=True).collect()
        got = {(r.province, r.city, r.area): r for r in rows if r.days == days}
        assert exact and len(got) == len(exact)
        for r in exact:
            found = got[r.province, r.city, r.area]
            assert found.pv == r.pv and abs(found.uv_estimate - r.uv) <= 0.05 * r.uv


def test_the_empty_id_is_a_user_of_the_estimate(spark):
    columns = "user_id string, login_time timestamp_ntz, province string, city string, area string, log_date date"
    rows = [(user, dt.datetime(2025, 11, 30, 8), "P", "C", "A", D) for user in ("", " ", "u", "u", None)]
    parts = audience.audience_parts(spark.createDataFrame(rows, columns))
    row = audience.active_users_by_horizon(audience.audience_summaries(parts), T).where("days = 7").first()
    assert (round(row.uv_estimate), row.pv) == (3, 5)


def test_history_equals_the_daily_reports(spark, tmp_path):
    root, whole, split = data_dir("odd"), str(tmp_path / "whole"), str(tmp_path / "split")
    start, middle = T - dt.timedelta(days=4), T - dt.timedelta(days=2)
    # a stored day outside the range stays, one inside the range without rows any more goes
    old = spark.createDataFrame([("HomePage", 1)], "page_name string, view_count long")
    for day in (start - dt.timedelta(days=1), start):
        old.write.parquet(f"{split}/page_views_daily/report_date={day}")
    first = spark_rows(runs.report_history_run(spark, root, T, whole, start))
    parts = spark_rows(runs.report_history_run(spark, root, middle, split, start))
    parts += spark_rows(runs.report_history_run(spark, root, T, split, middle))
    assert sorted(parts) == first and len(first) == 7 * 4
    assert spark_rows(runs.report_history_run(spark, root, T, split, start)) == first
    for name in {row[0] for row in first}:
        stored = spark.read.parquet(f"{split}/{name}")
        for n in range(4):
            daily = getattr(reports, name)(spark, root, T - dt.timedelta(days=n))
            assert spark_rows(stored.select(daily.columns).where(F.col("report_date") == F.lit(D - dt.timedelta(days=n)))) == spark_rows(daily)
    kept = spark.read.parquet(f"{split}/page_views_daily").where(F.col("report_date") < F.lit(start))
    assert kept.count() == 1


def test_emptied_days_are_replaced(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = [(1, D), (2, T)]
    sinks.replace_days(spark.createDataFrame(rows, "n long, report_date date"), path, "report_date", D, T + dt.timedelta(days=1))
    sinks.replace_days(spark.createDataFrame([], "n long, report_date date"), path, "report_date", D, T)
    assert [tuple(r) for r in spark.read.schema("n long, report_date date").parquet(path).collect()] == [(2, T)]


def test_forecast_ranks_returning_users_first_and_ignores_later_launches(spark):
    day = dt.date(2025, 11, 24)
    logins = spark.read.parquet(f"{data_dir('sf0.01')}/login_logs.parquet")
    chances = {r.user_id: r.return_probability for r in forecast.return_forecast(logins, day).collect()}
    earlier = logins.where(F.col("login_time") < F.lit(str(day)).cast("timestamp_ntz"))
    again = {r.user_id: r.return_probability for r in forecast.return_forecast(earlier, day).collect()}
    assert again == pytest.approx(chances)
    came = {r.user_id for r in audience.launched(logins, day, day + dt.timedelta(days=7)).select("user_id").distinct().collect()}
    back, gone = ([p for user, p in chances.items() if (user in came) == returned] for returned in (True, False))
    won = sum((b > g) + (b == g) / 2 for b in back for g in gone)
    assert won / (len(back) * len(gone)) >= 0.75
    assert abs(sum(chances.values()) / len(chances) - len(back) / len(chances)) <= 0.15


def test_forecast_without_launches_or_history(spark):
    none = spark.createDataFrame([], "user_id string, login_time timestamp_ntz")
    assert forecast.return_forecast(none, T).collect() == []
    one = spark.createDataFrame([("u", dt.datetime(2025, 11, 30, 8))], none.schema)
    assert 0 <= forecast.return_forecast(one, T).first().return_probability <= 1


def test_stay_time_edges_come_from_the_configuration_row(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("0, 5, 20, 60, 120, 240, 600, 1200, +\n")
    root, store = data_dir("odd"), str(tmp_path / "store")
    runs.daily_usage_run(spark, root, T, store, str(tmp_path / "edges.txt")).collect()
    stored = spark.read.parquet(f"{store}/stay_time_buckets/report_date={D}")
    edges = (0, 5, 20, 60, 120, 240, 600, 1200)
    expected = audience.stay_time_buckets(spark.read.parquet(f"{root}/app_sessions.parquet"), T, edges, suffix="+")
    assert spark_rows(stored) == spark_rows(expected.drop("report_date"))
    assert "0~5秒" in str(stored.collect())
