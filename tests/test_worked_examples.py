"""Small hand-built inputs (made up for the test) with known answers, including odd rows (nulls, repeats, ties)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from campuslens.operators import audience, devices, lifecycle, modules, navigation, recommend
from campuslens.operators.content import api_action_monitor
from campuslens.sources.ingest import parse_api_log

T = dt.date(2024, 1, 29)


def ts(text):
    return dt.datetime.fromisoformat(text)


VIEW_SCHEMA = "user_id string, page_name string, function_name string, enter_time timestamp_ntz, leave_time timestamp_ntz, platform string"


def views(spark, rows):
    return spark.createDataFrame(rows, VIEW_SCHEMA)


def test_device_string_parts(spark):
    df = spark.createDataFrame([("iOS 10.2.1 iPhone 6s Plus 1.1.8",), ("Android",), ("",), (None,)], "device_type string")
    from campuslens.functions.devices import app_version_of, model_of, os_of, os_version_of

    got = df.select(os_of(), os_version_of(), model_of(), app_version_of()).collect()
    assert tuple(got[0]) == ("iOS", "10.2.1", "iPhone 6s", "1.1.8")
    assert tuple(got[1]) == ("Android", "Android", "Android", "Android")
    assert tuple(got[2]) == ("", "", "", "")
    assert tuple(got[3]) == (None, None, None, None)


def test_strict_and_basic_place_cleaning(spark):
    rows = [(f"u{i}", ts("2024-01-28 08:00:00"), p, "C1", "A1") for i, p in enumerate(["P1", "null", "", "31.2", None])]
    logins = spark.createDataFrame(rows, "user_id string, login_time timestamp_ntz, province string, city string, area string")
    strict = {r.province for r in audience.daily_active_users(logins, T).collect()}
    basic = {r.province for r in audience.active_users(logins, dt.date(2024, 1, 28), T, strict=False).collect()}
    assert strict == {"P1"}
    assert basic == {"P1", "31.2"}


def test_capped_usage_sums_negatives(spark):
    sessions = spark.createDataFrame(
        [
            ("u1", ts("2024-01-28 08:00:00"), ts("2024-01-28 08:00:30")),
            ("u1", ts("2024-01-28 09:00:00"), ts("2024-01-28 09:19:59")),
            ("u1", ts("2024-01-28 10:00:00"), ts("2024-01-28 10:20:00")),
            ("u1", ts("2024-01-28 11:00:05"), ts("2024-01-28 11:00:00")),
            ("u1", ts("2024-01-28 12:00:00"), None),
        ],
        "user_id string, login_time timestamp_ntz, logout_time timestamp_ntz",
    )
    users = spark.createDataFrame([("u1", "c1", "a1", None)], "user_id string, user_code string, account string, register_time timestamp_ntz")
    day = lifecycle.user_usage_daily(sessions, users, T).collect()[0]
    assert (day.login_count, day.use_time) == (4, 30 + 1199 + 1200 - 5)
    buckets = audience.stay_time_buckets(sessions.withColumn("use_time", F.lit(None).cast("long")), T).collect()
    assert [(b.bucket, b.stay_time) for b in buckets] == [(7, "10~30分钟")]


def test_network_totals_keep_idle_and_new_keys(spark):
    first, second = dt.date(2024, 1, 27), dt.date(2024, 1, 28)
    logins = spark.createDataFrame(
        [("a", ts("2024-01-27 08:00:00"), "wifi", first), ("b", ts("2024-01-27 08:00:00"), "3g", first),
         # a faulty clock: the launch counts once its day is over
         ("x", ts("2024-01-29 08:00:00"), "5g", first),
         ("a", ts("2024-01-28 08:00:00"), "wifi", second), ("b", ts("2024-01-28 09:00:00"), "wifi", second),
         ("a", ts("2024-01-28 10:00:00"), "wifi", second), ("c", ts("2024-01-28 11:00:00"), "4g", second),
         # late launches of the day before: one of a user already counted, one of a new user
         ("a", ts("2024-01-27 23:00:00"), "wifi", second), ("d", ts("2024-01-27 23:00:00"), "wifi", second),
         ("d", ts("2024-01-28 11:00:00"), "null", second), ("e", ts("2024-01-28 11:00:00"), None, second)],
        "user_id string, login_time timestamp_ntz, device_network string, log_date date",
    )
    days = devices.user_days("network", logins)
    expected = {"wifi": 4, "3g": 1, "4g": 1}
    for total in (devices.totals_from_user_days("network", days, T), devices.network_totals(logins, T)):
        assert {r.device_network: r.user_days for r in total.collect()} == expected
    later = devices.totals_from_user_days("network", days, T + dt.timedelta(days=1))
    assert {r.device_network: r.user_days for r in later.collect()} == {**expected, "5g": 1}


def test_module_counts(spark):
    v = views(spark, [
        ("u1", "p1", "f", ts("2024-01-28 08:00:00"), ts("2024-01-28 08:00:10"), "android"),
        ("u1", "p1", "f", ts("2024-01-28 08:01:00"), ts("2024-01-28 08:01:10"), "android"),
        ("u1", "p2", "f", ts("2024-01-28 08:02:00"), ts("2024-01-28 08:02:10"), "android"),
        (None, "p2", "f", ts("2024-01-28 08:03:00"), ts("2024-01-28 08:03:10"), "android"),
    ])
    page_map = spark.createDataFrame([("p1", "X", 1), ("p2", "X", 2)], "page_name string, module_name string, layer int")
    users = spark.createDataFrame([("u1", "n", 1, "c", "ph", ts("2024-01-01 00:00:00"))],
                                  "user_id string, user_name string, user_type int, user_code string, phone string, register_time timestamp_ntz")
    m2 = modules.module_usage_daily(v, page_map, T).collect()[0]
    assert (m2.user_count, m2.use_count) == (2, 3)
    m4 = modules.user_module_daily(v, page_map, users, T).collect()[0]
    assert (m4.page_count, m4.use_time) == (2, 30)
    m5 = modules.user_module_daily_uncapped(v, page_map, users, T).collect()[0]
    assert m5.view_count == 3


def test_module_retention_counts_later_days_without_day_zero(spark):
    users = spark.createDataFrame(
        [("u1", ts("2024-01-20 09:00:00")), ("u2", ts("2024-01-20 10:00:00"))], "user_id string, register_time timestamp_ntz"
    )
    v = views(spark, [
        ("u1", "px", "f", ts("2024-01-20 12:00:00"), None, "ios"),
        ("u1", "px", "f", ts("2024-01-21 12:00:00"), None, "ios"),
        ("u2", "px", "f", ts("2024-01-21 13:00:00"), None, "ios"),
        ("u2", "py", "f", ts("2024-01-21 14:00:00"), None, "ios"),
    ])
    page_map = spark.createDataFrame([("px", "X", 1), ("py", "Y", 1)], "page_name string, module_name string, layer int")
    rows = modules.module_retention(v, page_map, users, T).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.module_name, r.day0, r.day1, r.day3, r.day7, r.day14, r.day30) == ("X", 1, 2, 0, 0, None, None)


def _sequence_views(spark):
    t0 = dt.datetime(2024, 1, 28, 8, 0, 0)
    rows = []
    for user, pages in [("u1", "ABC"), ("u2", "ABBC"), ("u3", "CAB")]:
        for i, p in enumerate(pages):
            rows.append((user, p, "f", t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i, seconds=30), "android"))
    return views(spark, rows)


def test_transitions_and_conversion(spark):
    v = _sequence_views(spark)
    edges = {(r.from_page, r.to_page): r.pv for r in navigation.page_transitions(v, T).collect()}
    assert edges == {("A", "B"): 3, ("B", "C"): 2, ("B", "B"): 1, ("C", "A"): 1}
    android = {(r.from_page, r.to_page): (r.start_rate, r.step_rate) for r in navigation.page_conversion_android(v, T).collect()}
    assert android == {("B", "C"): (1.0, 0.5), ("C", "A"): (0.5, 0.5)}
    ios = {(r.from_page, r.to_page): (r.start_rate, r.step_rate)
           for r in navigation.page_conversion_ios(v.withColumn("platform", F.lit("ios")), T).collect()}
    assert ios == {("B", "C"): (0.67, 0.5), ("C", "A"): (0.33, 0.5)}


def test_transitions_cross_hour_buckets(spark):
    """A user's views spread over hours give the same pairs as one ordered sequence."""
    t0 = dt.datetime(2024, 1, 28, 0, 10, 0)
    pages = "ABCABBCAACB"
    rows = [("k", p, "f", t0 + dt.timedelta(minutes=97 * i), None, "android") for i, p in enumerate(pages)]
    got = {(r.from_page, r.to_page): r.pv for r in navigation.page_transitions(views(spark, rows), T).collect()}
    expected = {}
    for a, b in zip(pages, pages[1:]):
        expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_exit_rate(spark):
    v = views(spark, [
        ("u1", "A", "f", ts("2024-01-28 09:59:00"), ts("2024-01-28 10:00:00"), "android"),
        ("u1", "B", "f", ts("2024-01-28 10:00:10"), ts("2024-01-28 10:01:00"), "android"),
        ("u1", "A", "f", ts("2024-01-28 10:01:10"), ts("2024-01-28 10:02:01"), "android"),
        ("u2", "B", "f", ts("2024-01-28 08:59:00"), ts("2024-01-28 09:00:00"), "android"),
    ])
    got = {r.page_name: r.exit_rate for r in navigation.page_exit_rate(v, T).collect()}
    assert got == {"A": 0.5, "B": 1.0}


def test_half_up_rate_is_exact(spark):
    from campuslens.functions.numbers import half_up_rate

    row = spark.range(1).select(half_up_rate(F.lit(29), F.lit(200)).alias("r"), half_up_rate(F.lit(1), F.lit(0)).alias("z")).collect()[0]
    assert (row.r, row.z) == (0.15, None)


def _path_views(spark, layers, step_minutes=1):
    page_map_rows = []
    rows = []
    t0 = dt.datetime(2024, 1, 28, 0, 5, 0)
    for i, layer in enumerate(layers):
        page = chr(ord("a") + i) + "Activity"
        page_map_rows.append((page, "M", int(layer)))
        rows.append(("u1", page, "f", t0 + dt.timedelta(minutes=step_minutes * i), None, "android"))
    return views(spark, rows), spark.createDataFrame(page_map_rows, "page_name string, module_name string, layer int")


def test_navigation_paths_short_input(spark):
    v, pm = _path_views(spark, "12323")
    got = sorted(r.path for r in navigation.navigation_paths(v, pm, T).collect())
    assert got == ["aActivity-bActivity-cActivity", "aActivity-dActivity-eActivity"]


def test_navigation_paths_longest_pattern_wins(spark):
    v, pm = _path_views(spark, "1232343455")
    got = sorted(r.path.replace("Activity", "") for r in navigation.navigation_paths(v, pm, T).collect())
    assert got == ["a-b-c", "a-d-e-f", "a-g-h-i"]


def test_navigation_paths_look_ahead_crosses_hours(spark):
    """Views two hours apart still form one sequence for the eight-view look-ahead."""
    v, pm = _path_views(spark, "1232343455", step_minutes=130)
    got = sorted(r.path.replace("Activity", "") for r in navigation.navigation_paths(v, pm, T).collect())
    assert got == ["a-b-c", "a-d-e-f", "a-g-h-i"]


def test_lifecycle_segments(spark):
    rows = []
    for d in range(15, 29):
        rows.append(("u1", dt.datetime(2024, 1, d, 9)))
    monday = dt.datetime(2023, 11, 6, 9)
    while monday < dt.datetime(2024, 1, 29):
        rows.append(("u2", monday))
        monday += dt.timedelta(days=7)
    rows += [("u3", dt.datetime(2024, 1, 25, 9)), ("u4", dt.datetime(2024, 1, 10, 9)), ("u4", None)]
    logins = spark.createDataFrame(rows, "user_id string, login_time timestamp_ntz")
    reports = spark.createDataFrame(
        [(u, 1, 11, 1101, 110101, dt.date(2024, 1, 1)) for u in ("u1", "u2", "u3", "u4")]
        + [("u5", 1, 11, 1101, None, dt.date(2024, 1, 1))],
        "user_id string, user_type int, province_id bigint, city_id bigint, area_id bigint, report_date date",
    )
    r = lifecycle.lifecycle_report(logins, reports, T).collect()
    assert len(r) == 1
    assert (r[0].continuous_count, r[0].loyal_count, r[0].returning_count, r[0].lost_count) == (1, 1, 1, 1)


def test_usage_totals_upsert(spark):
    schema = "user_id string, login_count bigint, use_time bigint, user_code string, account string, register_time timestamp_ntz, report_date date"

    def u(n):
        return f"{n:036d}"

    history = spark.createDataFrame([(u(1), 2, 100, "c1", "a1", None, dt.date(2024, 1, 27)), (u(2), 1, 10, "c2", "a2", None, dt.date(2024, 1, 27))], schema)
    daily = spark.createDataFrame([(u(1), 1, 50, "x", "y", None, dt.date(2024, 1, 28)), (u(3), 1, 5, "c3", "a3", None, dt.date(2024, 1, 28))], schema)
    got = {r.user_id: (r.login_count, r.use_time, r.user_code, r.report_date) for r in lifecycle.merge_usage_totals(history, daily, T).collect()}
    assert got == {
        u(1): (3, 150, "c1", dt.date(2024, 1, 28)),
        u(2): (1, 10, "c2", dt.date(2024, 1, 27)),
        u(3): (1, 5, "c3", dt.date(2024, 1, 28)),
    }


def _api_line(path, time, user, item=None):
    fields = ["r", "ip", "GET", "host", path, "200", time, user, "v", "android", "WIFI", "1", "2", "-", "-"]
    if item is not None:
        fields.append(item)
    return '"' + '","'.join(fields) + '"'


API_SCHEMA = "offset bigint, partition int, received_at timestamp_ntz, value string"


def test_api_log_parse_rejects_and_redeliveries(spark):
    now = ts("2024-01-28 10:00:00")
    rows = [
        (1, 0, now, _api_line("/api/v2/topics/my/77", "2024-01-28 10:00:00", "u1")),
        (1, 0, now, _api_line("/api/v2/topics/my/77", "2024-01-28 10:00:00", "u1")),
        (2, 0, now, _api_line("/v1/getAdv", "2024/01/28 10:00:00", "u2", "42")),
        (3, 0, now, "no quotes here"),
        (4, 0, now, '"truncated","line"'),
        (5, 0, now, _api_line("/short", "2024-01-28 10:00:00", "")),
    ]
    calls, rejected = parse_api_log(spark.createDataFrame(rows, API_SCHEMA))
    got = {r.offset: (r.item_id, r.call_time, r.field_count) for r in calls.collect()}
    assert got == {1: ("77", ts("2024-01-28 10:00:00"), 15), 2: ("42", None, 16), 5: (None, ts("2024-01-28 10:00:00"), 15)}
    assert sorted(r.offset for r in rejected.collect()) == [3, 4]


def test_like_limit(spark):
    now = ts("2024-01-28 10:00:00")
    rows = [(i, 0, now, _api_line(f"/api/v2/events/{i}", "2024-01-28 10:00:00", "u1")) for i in range(50)]
    rows += [(100 + i, 0, now, _api_line(f"/api/v2/events/{i}", "2024-01-28 11:00:00", "u2")) for i in range(51)]
    rows += [(300, 0, now, _api_line("/api/v2/classes/createnotice", "2024-01-28 11:00:00", ""))]
    calls, _ = parse_api_log(spark.createDataFrame(rows, API_SCHEMA))
    r = api_action_monitor(calls, T).collect()[0]
    assert (r.like_effective, r.like_calls, r.notice_users, r.notice_calls, r.checkin_calls) == (50, 101, 1, 1, 0)


def test_article_recommendations(spark):
    articles = spark.createDataFrame(
        [(1, ts("2024-01-10 00:00:00"), "art"), (2, ts("2024-01-10 00:00:00"), "party"),
         (3, ts("2024-01-10 00:00:00"), "math"), (4, ts("2024-01-25 00:00:00"), "art;math"),
         (5, ts("2023-10-01 00:00:00"), "art")],
        "article_id bigint, created_at timestamp_ntz, tags string",
    )
    now = ts("2024-01-28 10:00:00")
    calls, _ = parse_api_log(spark.createDataFrame([(1, 0, now, _api_line("/v1/getAdv", "2024-01-28 10:00:00", "u1", "1"))], API_SCHEMA))
    reads = spark.createDataFrame([("u1", "article", 1)], "user_id string, item_kind string, item_id bigint")
    empty_profile = spark.createDataFrame([], "user_id string, tag string, tag_kind string, level int, update_time timestamp_ntz")
    interests = recommend.article_interests(calls, articles)
    assert [(r.user_id, r.tag) for r in interests.collect()] == [("u1", "art")]
    new = recommend.candidates(interests, empty_profile, articles, reads, recommend.ARTICLE, known=False)
    assert sorted(r.item_id for r in new.collect()) == [2, 4]
    profile = spark.createDataFrame([("u1", "art", "article", 1, ts("2024-01-20 00:00:00"))], empty_profile.schema)
    known = recommend.candidates(interests, profile, articles, reads, recommend.ARTICLE, known=True)
    assert sorted(r.item_id for r in known.collect()) == [4]
    assert recommend.candidates(interests, profile, articles, reads, recommend.ARTICLE, known=False).count() == 0


def test_publish_suppresses_within_a_day(spark):
    cands = spark.createDataFrame(
        [(7, "u1", ts("2024-01-10 09:00:00")), (7, "u2", ts("2024-01-10 20:00:00")),
         (7, "u3", ts("2024-01-11 08:00:00")), (7, "u4", ts("2024-01-12 08:00:00")),
         (7, "u5", ts("2024-01-13 08:00:00")), (8, "u1", ts("2024-01-13 08:00:00"))],
        "item_id bigint, user_id string, event_time timestamp_ntz",
    )
    items, audience_rows = recommend.publish(cands, recommend.ARTICLE)
    got = sorted((r.article_id, r.item_time) for r in items.collect())
    assert got == [(7, ts("2024-01-10 09:00:00")), (7, ts("2024-01-12 08:00:00")), (8, ts("2024-01-13 08:00:00"))]
    assert audience_rows.count() == 6


def test_publishing_in_parts_gives_the_same_item_rows(spark):
    times = ["2024-01-10 09:00:00", "2024-01-11 08:00:00", "2024-01-12 08:00:00", "2024-01-13 00:00:00", "2024-01-14 07:00:00"]
    schema = "item_id bigint, user_id string, event_time timestamp_ntz"
    rows = [(7, "u1", ts(t)) for t in times]
    expected = sorted(r.item_time for r in recommend.publish(spark.createDataFrame(rows, schema), recommend.ARTICLE)[0].collect())
    assert expected == [ts(times[0]), ts(times[2]), ts(times[4])]
    for cut in range(1, len(rows)):
        first = recommend.publish(spark.createDataFrame(rows[:cut], schema), recommend.ARTICLE)[0]
        rest = recommend.publish(spark.createDataFrame(rows[cut:], schema), recommend.ARTICLE, first)[0]
        assert sorted(r.item_time for r in first.union(rest).collect()) == expected


def test_tag_index_holds_real_tags_only(spark):
    articles = spark.createDataFrame([(1, None, "art"), (2, None, "party;art"), (3, None, None)], "article_id bigint, created_at timestamp_ntz, tags string")
    rows = recommend.tag_index(articles, recommend.ARTICLE).collect()
    assert sorted((r.tag, r.item_id) for r in rows) == [("art", 1), ("art", 2), ("party", 2)]


def test_seconds_are_wall_clock_whatever_the_session_zone(spark):
    from campuslens.functions.dates import seconds_between

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(ts("2024-03-10 01:59:59.900000"), ts("2024-03-10 03:00:00.100000")),
             (ts("2024-03-10 03:00:00"), ts("2024-03-10 02:59:58.500000"))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert [r.s for r in df.select(seconds_between("a", "b").alias("s")).collect()] == [3600, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_labels_ignore_the_session_zone(spark):
    from campuslens.functions.dates import wall_text

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(ts("2024-03-10 02:30:00"),)], "a timestamp_ntz")
        row = df.select(wall_text("a", "HH").alias("h"), wall_text("a", "HH:mm").alias("m"), wall_text("a", "yyyy-MM-dd HH").alias("d")).first()
        assert (row.h, row.m, row.d) == ("02", "02:30", "2024-03-10 02")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_gates(spark):
    logins = spark.createDataFrame(
        [("u1", ts("2025-12-01 08:00:00"), "P", "C", "A"), ("u1", ts("2025-11-20 08:00:00"), "P", "C", "A")],
        "user_id string, login_time timestamp_ntz, province string, city string, area string",
    )
    tuesday = dt.date(2025, 12, 2)
    assert audience.weekly_active_users(logins, tuesday).count() == 0
    assert audience.monthly_active_users(logins, tuesday).count() == 0
    assert [(r.period, r.open_count) for r in audience.app_opens(logins, tuesday).collect()] == [("d", 1)]
    monday_first = dt.date(2025, 12, 1)
    opens = {r.period: r.open_count for r in audience.app_opens(logins, monday_first).collect()}
    assert opens == {"d": 0, "w": 0, "m": 1}
    assert [r.active_date for r in audience.monthly_active_users(logins, monday_first).collect()] == ["2025-11"]


def test_previous_interest_within_and_across_days(spark):
    interests = spark.createDataFrame(
        [("u", "art", ts("2024-01-01 10:00:00")), ("u", "art", ts("2024-01-01 12:00:00")),
         ("u", "art", ts("2024-01-01 12:00:00")), ("u", "art", ts("2024-01-03 09:00:00")),
         ("v", "art", ts("2024-01-01 11:00:00"))],
        "user_id string, tag string, event_time timestamp_ntz",
    )
    profile = spark.createDataFrame(
        [("u", "art", "article", 1, ts("2024-01-02 08:00:00")), ("u", "art", "topic", 1, ts("2024-01-02 23:00:00"))],
        "user_id string, tag string, tag_kind string, level int, update_time timestamp_ntz",
    )
    got = sorted(
        (r.user_id, r.event_time, r.previous)
        for r in recommend.with_previous_interest(interests, profile, recommend.ARTICLE).collect()
    )
    assert got == [
        ("u", ts("2024-01-01 10:00:00"), None),
        ("u", ts("2024-01-01 12:00:00"), ts("2024-01-01 10:00:00")),
        ("u", ts("2024-01-01 12:00:00"), ts("2024-01-01 10:00:00")),
        ("u", ts("2024-01-03 09:00:00"), ts("2024-01-02 08:00:00")),
        ("v", ts("2024-01-01 11:00:00"), None),
    ]


def test_busy_hours_are_cut_by_their_views(spark, monkeypatch):
    """One user with most of the views in a single hour (made up for the test)."""
    monkeypatch.setattr(navigation, "BUCKET_VIEWS", 50)
    t0 = dt.datetime(2024, 1, 28, 8)
    rows = [("kiosk", "A", "f", t0 + dt.timedelta(seconds=n), None, "android") for n in range(1000)]
    rows += [(f"u{n}", "A", "f", t0 + dt.timedelta(seconds=n), None, "android") for n in range(20)]
    table = views(spark, rows)
    buckets = navigation._with_buckets(table, ["user_id"], table)
    sizes = buckets.groupBy("user_id", "_bucket").count().collect()
    assert max(r["count"] for r in sizes) <= 51 and sum(r.user_id == "kiosk" for r in sizes) >= 20
    order = buckets.where("user_id = 'kiosk'").orderBy("enter_time").collect()
    assert [r._bucket for r in order] == sorted(r._bucket for r in order)


@pytest.mark.parametrize("most", [5, 1_000_000])
def test_sequences_match_a_plain_python_walk(spark, monkeypatch, most):
    """Random views (made up for the test) with ties, nulls and hour crossings against a direct walk."""
    import random

    monkeypatch.setattr(navigation, "BUCKET_VIEWS", most)
    rng = random.Random(7)
    rows = []
    for user in ("k", "u1", "u2"):
        for _ in range(60 if user == "k" else 15):
            enter = dt.datetime(2024, 1, 28, rng.randrange(24), rng.randrange(0, 60, 15))
            leave = None if rng.random() < 0.2 else enter + dt.timedelta(seconds=rng.choice([10, 61, 200]))
            rows.append((user, rng.choice("ABCD"), "f", enter, leave, "android"))
    v = views(spark, rows)

    def order(r):
        return (r[3], r[1], r[4] is None, r[4] or dt.datetime.min)

    pairs, exits = {}, {}
    for user in ("k", "u1", "u2"):
        seq = sorted((r for r in rows if r[0] == user), key=order)
        for a, b in zip(seq, seq[1:]):
            pairs[(a[1], b[1])] = pairs.get((a[1], b[1]), 0) + 1
        kept = [r for r in seq if r[4] is not None]
        for i, r in enumerate(kept):
            last = i == len(kept) - 1
            gone = last or kept[i + 1][4] > r[4] + dt.timedelta(seconds=60)
            seen, out = exits.get(r[1], (0, 0))
            exits[r[1]] = (seen + 1, out + int(gone))
    got = {(r.from_page, r.to_page): r.pv for r in navigation.page_transitions(v, T).collect()}
    assert got == pairs
    flagged = navigation.flag_exits(v, T).groupBy("page_name").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_exit").alias("e"))
    assert {r.page_name: (r.n, r.e) for r in flagged.collect()} == exits


@pytest.mark.parametrize("most", [2, 1_000_000])
def test_paths_match_a_plain_python_walk(spark, monkeypatch, most):
    """Random depth sequences (made up for the test) spread over hours against a direct pattern walk."""
    import random

    monkeypatch.setattr(navigation, "BUCKET_VIEWS", most)
    rng = random.Random(11)
    pages = {f"p{d}{i}Activity": d for d in range(1, 6) for i in range(3)}
    names = sorted(pages)
    rows = []
    t0 = dt.datetime(2024, 1, 28, 0, 1)
    for n in range(120):
        rows.append(("k", rng.choice(names), "f", t0 + dt.timedelta(minutes=11 * n), None, "android"))
    v = views(spark, rows)
    page_map = spark.createDataFrame([(p, "M", d) for p, d in pages.items()], "page_name string, module_name string, layer int")
    seq = sorted(rows, key=lambda r: (r[3], r[1]))
    expected = {}
    for i, r in enumerate(seq):
        if pages[r[1]] != 1:
            continue
        window = seq[i:i + 9]
        layers = "".join(str(pages[w[1]]) for w in window)
        for pattern, paths in navigation.PATH_PATTERNS:
            if layers.startswith(pattern):
                for path in paths:
                    name = "-".join(window[int(p) - 1][1] for p in path)
                    expected[name] = expected.get(name, 0) + 1
                break
    got = {r.path: r.path_count for r in navigation.navigation_paths(v, page_map, T).collect()}
    assert got == expected and expected


def test_uptake_counts_openings_after_the_first_recommendation(spark):
    made = [("u", "art", 1, ts("2024-01-20 08:00:00")), ("u", "art", 1, ts("2024-01-22 08:00:00")), ("u", "art", 2, ts("2024-01-20 08:00:00"))]
    made += [("v", "art", 1, ts("2024-01-25 08:00:00")), ("v", "maths", 3, ts("2024-01-25 08:00:00"))]
    opened = [("u", 1, ts("2024-01-21 08:00:00")), ("u", 1, ts("2024-01-21 08:00:00")), ("u", 2, ts("2024-01-20 08:00:00"))]
    opened += [("v", 1, ts("2024-01-24 08:00:00")), ("w", 3, ts("2024-01-26 08:00:00"))]
    rows = recommend.uptake(
        spark.createDataFrame(made, "user_id string, tag string, item_id long, event_time timestamp_ntz"),
        spark.createDataFrame(opened, "user_id string, item_id long, event_time timestamp_ntz"),
        recommend.ARTICLE,
    ).collect()
    assert {(r.tag, r.recommended, r.opened, round(r.open_rate, 3)) for r in rows} == {("art", 3, 1, 0.333), ("maths", 1, 0, 0.0)}


def test_visits_do_not_depend_on_how_busy_hours_are_cut(spark, monkeypatch):
    # one user whose views run over several hours, with a page left open and equal enter times
    rows = [("u", f"P{n % 3}", "f", ts("2024-01-28 08:00:00") + dt.timedelta(minutes=12 * (n // 2) ** 1.3), None, "ios") for n in range(60)]
    rows += [("u", "Open", "f", ts("2024-01-28 08:01:00"), ts("2024-01-28 09:59:00"), "ios"), rows[0], (None, "P", "f", rows[0][3], None, "ios")]
    whole = sorted(map(tuple, navigation.page_visits(views(spark, rows)).collect()))
    monkeypatch.setattr(navigation, "BUCKET_VIEWS", 2)
    assert sorted(map(tuple, navigation.page_visits(views(spark, rows)).collect())) == whole
    assert len(whole) > 1 and sum(row[3] for row in whole) == 61


def test_related_articles_with_a_reader_split_over_tasks(spark, monkeypatch):
    articles = spark.createDataFrame([(n,) for n in range(1, 6)], "article_id long")
    opened = spark.createDataFrame([("u", n, None) for n in (1, 2, 2, 3)], "user_id string, item_id long, event_time timestamp_ntz")
    reads = [("kiosk", "article", n) for n in range(1, 8)] + [("", "article", 1), (None, "article", 2), ("v", "topic", 1), ("v", "article", 1)]
    reads = spark.createDataFrame(reads, "user_id string, item_kind string, item_id long")
    monkeypatch.setattr(recommend, "PAIRED_ARTICLES", 2)
    rows = {(r.article_id, r.position): tuple(r)[1:] for r in recommend.related_articles(opened, articles, reads, most=2).collect()}
    assert len(rows) == 10
    assert rows[1, 1] == (2, 1, 2, 2 / 3) and rows[1, 2] == (3, 2, 2, 2 / 3)
    assert rows[2, 1] == (3, 1, 2, 1.0) and rows[4, 1] == (5, 1, 1, 1.0)


def test_related_articles_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Three readers of most articles, of which two count as the busiest, among readers of a few."""
    rng = random.Random(3)
    read = {(f"busy{k}", n) for k in range(3) for n in rng.sample(range(60), 50 - 6 * k)}
    read |= {(f"u{k}", n) for k in range(40) for n in rng.sample(range(60), 3)}
    readers = {n: {user for user, item in read if item == n} for n in range(60)}
    expected = set()
    for a in readers:
        shares = {b: len(readers[a] & readers[b]) for b in readers if b != a}
        alike = sorted((-n / len(readers[a] | readers[b]), b, n) for b, n in shares.items() if n)
        expected |= {(a, b, place, n, -share) for place, (share, b, n) in enumerate(alike[:4], 1)}
    monkeypatch.setattr(recommend, "PAIRED_ARTICLES", 20)
    monkeypatch.setattr(recommend, "BUSIEST_READERS", 2)
    articles = spark.createDataFrame([(n,) for n in range(60)], "article_id long")
    opened = spark.createDataFrame([(*pair, None) for pair in sorted(read)], "user_id string, item_id long, event_time timestamp_ntz")
    reads = spark.createDataFrame([], "user_id string, item_kind string, item_id long")
    assert {tuple(r) for r in recommend.related_articles(opened, articles, reads, most=4).collect()} == expected
