"""Launches stored log file by log file, and the reports that read them by date."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from campuslens.operators import audience
from campuslens.plans import reports, runs
from campuslens.sources.ingest import ingest_logins

from .conftest import data_dir

LAST = dt.date(2025, 12, 2)
DAYS = [LAST - dt.timedelta(days=n) for n in (3, 2, 1, 0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The log files of the last days, with the tables that an ingest run reads."""
    path = str(tmp_path_factory.mktemp("tables"))
    for name in ("login_logs", "page_views", "app_sessions", "live_views"):
        table = spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
        recent = table.where(F.col("log_date") >= F.lit(DAYS[0] - dt.timedelta(days=1)))
        recent.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def store(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("store"))
    for T in [*DAYS, DAYS[1]]:  # one day is stored twice
        runs.ingest_run(spark, folder, T, out).collect()
    return out


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_storing_files_one_by_one_equals_storing_them_at_once(spark, folder, store):
    accepted, rejected = ingest_logins(spark.read.parquet(f"{folder}/login_logs.parquet"))
    assert same_rows(spark.read.parquet(f"{store}/logins").select(accepted.columns), accepted)
    quarantined = spark.read.parquet(f"{store}/quarantine/logins")
    assert same_rows(quarantined.select(rejected.columns), rejected) and quarantined.count() > 0


def test_a_report_opens_only_the_dates_it_needs(spark, folder, store):
    report = audience.daily_active_users(spark.read.parquet(f"{store}/logins"), DAYS[-2])
    plan = report._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)[1]
    assert "login_date" in filters and "2025-11-30" in filters
    assert same_rows(report, reports.daily_active_users(spark, folder, DAYS[-2]))


def test_late_launches_correct_stored_reports(spark, folder, store, tmp_path):
    logins = spark.read.parquet(f"{store}/logins")
    out = str(tmp_path)
    for T in DAYS:
        d = F.lit(T - dt.timedelta(days=1))
        published = audience.daily_active_users(logins.where(F.col("log_date") <= d), T)
        published.write.partitionBy("report_date").mode("append").parquet(f"{out}/daily_active_users")
    before = spark.read.parquet(f"{out}/daily_active_users").collect()
    for T in DAYS:
        runs.restate_active_users_run(spark, folder, T, out, f"{store}/logins").collect()
    spark.catalog.refreshByPath(f"{out}/daily_active_users")
    stored = spark.read.parquet(f"{out}/daily_active_users")
    assert stored.collect() != before
    published_days = [T - dt.timedelta(days=1) for T in DAYS]
    whole = audience.active_users_by_day(logins).where(F.col("report_date").isin(published_days))
    assert same_rows(stored.where(F.col("report_date").isin(published_days)).select(whole.columns), whole)
