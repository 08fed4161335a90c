"""Report jobs over a table folder.

Each job takes a Spark session and the folder holding the app's tables
(``<folder>/<table>.parquet``) and returns the report as a lazy DataFrame; the
caller picks the sink (see ``campuslens.sources.sinks``).  ``run_date`` is the
run date ``T``; when omitted it is resolved by
``campuslens.sources.tables.resolve_run_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campuslens.functions.dates import report_day
from campuslens.operators import audience, business, content, devices, forecast, lifecycle, modules, navigation, profiles, recommend
from campuslens.sources import ingest
from campuslens.sources.schools import SchoolTables
from campuslens.sources.tables import Tables, resolve_run_date


def _ctx(spark: SparkSession, root: str, run_date) -> tuple[Tables, dt.date]:
    return Tables(spark, root), resolve_run_date(spark, root, run_date)


# --- audience -----------------------------------------------------------------


def daily_active_users(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.daily_active_users(t.login_logs, T)


def daily_active_users_restated(spark, root, run_date=None):
    return audience.restated_active_users(Tables(spark, root).login_logs)


def active_users_7d(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.active_users_7d(t.login_logs, T)


def active_users_30d(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.active_users_30d(t.login_logs, T)


def weekly_active_users(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.weekly_active_users(t.login_logs, T)


def monthly_active_users(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.monthly_active_users(t.login_logs, T)


def users_by_region(spark, root, run_date=None):
    return audience.users_by_region(Tables(spark, root).login_logs)


def approx_active_users_30d(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.approx_active_users_30d(t.login_logs, T)


def hourly_active_users(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.hourly_active_users(t.login_logs, T)


def active_users_by_role(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.active_users_by_role(t.user_reports, T)


def app_opens(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.app_opens(t.login_logs, T)


def login_frequency_histogram(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.login_frequency_histogram(t.login_logs, T)


def user_places(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.user_places(t.login_logs, T)


def user_place_hours(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.user_place_hours(t.login_logs, T)


def ad_clicks_by_minute(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.ad_clicks_by_minute(t.page_views, T)


def weekly_login_days(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.weekly_login_days(t.login_logs, t.app_users, T)


def stay_time_histogram(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.stay_time_histogram(t.app_sessions, T)


def stay_time_buckets(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return audience.stay_time_buckets(t.app_sessions, T)


def user_active_days(spark, root, run_date=None):
    return lifecycle.user_active_days(Tables(spark, root).login_logs)


# --- devices ------------------------------------------------------------------


def network_mix_daily(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return devices.network_mix_daily(t.login_logs, T)


def app_version_mix_daily(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return devices.app_version_mix_daily(t.login_logs, T)


def os_version_mix_daily(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return devices.os_version_mix_daily(t.login_logs, T)


def device_model_mix(spark, root, run_date=None):
    return devices.device_model_mix(Tables(spark, root).login_logs)


def screen_mix(spark, root, run_date=None):
    return devices.screen_mix(Tables(spark, root).login_logs)


def app_version_totals(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return devices.app_version_totals(t.login_logs, T)


def device_model_totals(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return devices.device_model_totals(t.login_logs, T)


def network_totals(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return devices.network_totals(t.login_logs, T)


def os_version_totals(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return devices.os_version_totals(t.login_logs, T)


def screen_totals(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return devices.screen_totals(t.login_logs, T)


# --- pages and modules --------------------------------------------------------


def page_views_daily(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return modules.page_views_daily(t.page_views, T)


def module_usage_daily(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return modules.module_usage_daily(t.page_views, t.page_map, T)


def module_usage_hourly(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return modules.module_usage_hourly(t.page_views, t.page_map, T)


def user_module_daily(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return modules.user_module_daily(t.page_views, t.page_map, t.app_users, T)


def user_module_daily_uncapped(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return modules.user_module_daily_uncapped(t.page_views, t.page_map, t.app_users, T)


def region_module_daily(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    per_user = modules.user_module_daily(t.page_views, t.page_map, t.app_users, T)
    return modules.region_module_daily(per_user, t.user_reports, T)


def user_module_weekly(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return modules.user_module_weekly(t.page_views, t.page_map, t.app_users, T)


def module_new_users(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return modules.module_new_users(t.page_views, t.page_map, t.app_users, T)


def module_retention(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return modules.module_retention(t.page_views, t.page_map, t.app_users, T)


# --- navigation ---------------------------------------------------------------


def page_transitions(spark, root, run_date=None, days=1, platform=None, dedupe=False):
    t, T = _ctx(spark, root, run_date)
    return navigation.page_transitions(t.page_views, T, days, platform, dedupe)


def page_conversion_android(spark, root, run_date=None, days=1):
    t, T = _ctx(spark, root, run_date)
    return navigation.page_conversion_android(t.page_views, T, days)


def page_conversion_ios(spark, root, run_date=None, days=1):
    t, T = _ctx(spark, root, run_date)
    return navigation.page_conversion_ios(t.page_views, T, days)


def page_conversion_report(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return navigation.page_conversion_report(t.page_views, T)


def page_exit_rate(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return navigation.page_exit_rate(t.page_views, T)


def home_exit_rate(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return navigation.home_exit_rate(t.page_views, T)


def navigation_paths(spark, root, run_date=None, days=1):
    t, T = _ctx(spark, root, run_date)
    return navigation.navigation_paths(t.page_views, t.page_map, T, days)


def user_paths_daily(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return navigation.user_paths_daily(t.page_views, t.page_map, t.app_users, T)


def path_totals(spark, root, run_date=None, days=1):
    t, T = _ctx(spark, root, run_date)
    return navigation.path_totals(t.page_views, t.page_map, T, days)


def page_visits(spark, root, run_date=None):
    return navigation.page_visits(Tables(spark, root).page_views)


def path_report(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return navigation.path_report(t.page_views, t.page_map, T)


# --- lifecycle and usage ------------------------------------------------------


def continuously_active_users(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return lifecycle.continuously_active_users(t.login_logs, t.user_reports, T)


def loyal_users(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return lifecycle.loyal_users(t.login_logs, t.user_reports, T)


def returning_users(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return lifecycle.returning_users(t.login_logs, t.user_reports, T)


def recently_lost_users(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return lifecycle.recently_lost_users(t.login_logs, t.user_reports, T)


def lifecycle_report(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return lifecycle.lifecycle_report(t.login_logs, t.user_reports, T)


# The forecast is made for this day unless another is given: a week of later launches is there to judge it by.
FORECAST_DATE = dt.date(2025, 11, 24)


def return_forecast(spark, root, run_date=None):
    return forecast.return_forecast(Tables(spark, root).login_logs, resolve_run_date(spark, root, run_date or FORECAST_DATE))


def user_usage_daily(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return lifecycle.user_usage_daily(t.app_sessions, t.app_users, T)


def user_usage_backfill(spark, root, run_date=None, start=lifecycle.USAGE_START, end=None):
    """Seed of the usage totals over ``[start, end)``; ``end`` defaults to the report day ``T - 1``."""
    t, T = _ctx(spark, root, run_date)
    return lifecycle.user_usage_backfill(t.app_sessions, t.app_users, start, end or report_day(T))


def user_usage_totals(spark, root, run_date=None, start=lifecycle.USAGE_START):
    t, T = _ctx(spark, root, run_date)
    return lifecycle.user_usage_totals(t.app_sessions, t.app_users, T, start)


# --- ingest and API log -------------------------------------------------------


def ingest_page_views(spark, root, run_date=None, max_id_len=None):
    return ingest.ingest_page_views(Tables(spark, root).page_views, max_id_len)[0]


def ingest_sessions(spark, root, run_date=None, max_id_len=None):
    return ingest.ingest_sessions(Tables(spark, root).app_sessions, max_id_len)[0]


def ingest_logins(spark, root, run_date=None):
    return ingest.ingest_logins(Tables(spark, root).login_logs)[0]


def ingest_live_views(spark, root, run_date=None):
    return ingest.ingest_live_views(Tables(spark, root).live_views)[0]


def parse_api_log(spark, root, run_date=None):
    return ingest.parse_api_log(Tables(spark, root).api_log)[0]


def api_action_monitor(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return content.api_action_monitor(ingest.parse_api_log(t.api_log)[0], T)


def class_watch_time(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return content.class_watch_time(t.live_views, T)


# --- recommendations ----------------------------------------------------------


def _calls(t: Tables) -> DataFrame:
    return ingest.parse_api_log(t.api_log)[0]


def article_interests(spark, root, run_date=None):
    t = Tables(spark, root)
    return recommend.article_interests(_calls(t), t.articles)


def topic_interests(spark, root, run_date=None):
    t = Tables(spark, root)
    return recommend.topic_interests(_calls(t), t.topics)


def _article_candidates(t: Tables, known: bool):
    interests = recommend.article_interests(_calls(t), t.articles)
    return recommend.candidates(interests, t.user_tags, t.articles, t.item_reads, recommend.ARTICLE, known)


def _topic_candidates(t: Tables, known: bool):
    interests = recommend.topic_interests(_calls(t), t.topics)
    return recommend.candidates(interests, t.user_tags, t.topics, t.item_reads, recommend.TOPIC, known)


def _article_ranges(t: Tables):
    interests = recommend.article_interests(_calls(t), t.articles)
    return recommend.candidate_ranges(interests, t.user_tags, t.articles, t.item_reads, recommend.ARTICLE)


def _topic_ranges(t: Tables):
    interests = recommend.topic_interests(_calls(t), t.topics)
    return recommend.candidate_ranges(interests, t.user_tags, t.topics, t.item_reads, recommend.TOPIC)


def article_candidates_new_tag(spark, root, run_date=None):
    return recommend.distinct_candidates(_article_candidates(Tables(spark, root), False), recommend.ARTICLE)


def article_candidates_known_tag(spark, root, run_date=None):
    return recommend.distinct_candidates(_article_candidates(Tables(spark, root), True), recommend.ARTICLE)


def topic_candidates_new_tag(spark, root, run_date=None):
    return recommend.distinct_candidates(_topic_candidates(Tables(spark, root), False), recommend.TOPIC)


def topic_candidates_known_tag(spark, root, run_date=None):
    return recommend.distinct_candidates(_topic_candidates(Tables(spark, root), True), recommend.TOPIC)


def publish_article_recommendations(spark, root, run_date=None):
    t = Tables(spark, root)
    return recommend.publish_ranges(_article_ranges(t), recommend.ARTICLE)[0]


def publish_topic_recommendations(spark, root, run_date=None):
    t = Tables(spark, root)
    return recommend.publish_ranges(_topic_ranges(t), recommend.TOPIC)[0]


def article_audience(spark, root, run_date=None):
    """The distinct ``(article_id, user_id)`` audience of every article recommendation."""
    t = Tables(spark, root)
    return recommend.publish_ranges(_article_ranges(t), recommend.ARTICLE)[1]


def topic_audience(spark, root, run_date=None):
    t = Tables(spark, root)
    return recommend.publish_ranges(_topic_ranges(t), recommend.TOPIC)[1]


def recommendation_uptake(spark, root, run_date=None):
    """Per tag, the recommendations made and those opened afterwards, for articles and topics."""
    t = Tables(spark, root)
    calls = _calls(t)
    article, topic = (
        recommend.uptake_of_ranges(found, recommend.item_openings(calls, catalogue, kind), kind)
        for found, catalogue, kind in (
            (_article_ranges(t), t.articles, recommend.ARTICLE),
            (_topic_ranges(t), t.topics, recommend.TOPIC),
        )
    )
    return article.unionByName(topic)


def related_articles(spark, root, run_date=None):
    t = Tables(spark, root)
    openings = recommend.item_openings(_calls(t), t.articles, recommend.ARTICLE)
    return recommend.related_articles(openings, t.articles, t.item_reads)


def user_profile(spark, root, run_date=None):
    t, T = _ctx(spark, root, run_date)
    return profiles.user_profile(t.app_users, t.login_logs, t.page_views, t.page_map, t.user_tags, T)


# --- schools --------------------------------------------------------------------


def _schools(spark: SparkSession, root: str, run_date) -> tuple[SchoolTables, dt.date]:
    return SchoolTables(spark, root), resolve_run_date(spark, root, run_date)


def class_membership(spark, root, run_date=None):
    s, T = _schools(spark, root, run_date)
    return business.class_membership(s.classes, s.teachers, s.students, s.parents, s.app_users, T)


def school_active_users(spark, root, run_date=None):
    s, T = _schools(spark, root, run_date)
    return business.school_active_users(s.schools, s.teachers, s.students, s.parents, s.login_logs, T)


def school_card_usage(spark, root, run_date=None):
    s, T = _schools(spark, root, run_date)
    return business.school_card_usage(s.schools, s.cards, s.card_swipes, T)


def product_sales_by_region(spark, root, run_date=None):
    s, T = _schools(spark, root, run_date)
    return business.product_sales_by_region(s.payments, s.face_cards, s.cards, s.schools, T)


def schools_by_type(spark, root, run_date=None):
    s, T = _schools(spark, root, run_date)
    return business.schools_by_type(s.schools, T)


def classes_per_school(spark, root, run_date=None):
    s, T = _schools(spark, root, run_date)
    return business.classes_per_school(s.classes, T)


def service_adoption(spark, root, run_date=None):
    s, T = _schools(spark, root, run_date)
    return business.service_adoption(s.payments, s.face_cards, s.cards, s.schools, s.face_swipes, s.students, T)


def question_answer_daily(spark, root, run_date=None):
    s, T = _schools(spark, root, run_date)
    return business.question_answer_daily(s.questions, s.answers, T)


def user_question_counts(spark, root, run_date=None):
    s, T = _schools(spark, root, run_date)
    return business.user_question_counts(s.questions, s.app_users, T)


def user_base_tags(spark, root, run_date=None):
    s = SchoolTables(spark, root)
    return business.user_base_tags(s.user_reports, s.teachers, s.parents, s.students, s.classes, s.schools)


def user_base_tags_combined(spark, root, run_date=None):
    s = SchoolTables(spark, root)
    return business.user_base_tags_combined(s.user_reports, s.teachers, s.parents, s.students, s.classes, s.schools)
