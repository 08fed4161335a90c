"""School reports on small hand-worked tables (made up for the test), dirty rows included."""

import datetime as dt

from campuslens.operators import business
from campuslens.sources.tables import scan_sharded_tables

T = dt.date(2024, 1, 29)
OLD, NEW = dt.datetime(2023, 9, 1), dt.datetime(2024, 2, 1)
CLASSES = "class_id bigint, school_id bigint, class_name string, status int, created_at timestamp_ntz"
TEACHERS = "class_id bigint, school_id bigint, user_id string, created_at timestamp_ntz"
STUDENTS = "class_id bigint, school_id bigint, student_id bigint, created_at timestamp_ntz"
PARENTS = "student_id bigint, user_id string, created_at timestamp_ntz"


def test_parent_who_teaches_counts_twice_and_repeated_rows_once(spark):
    classes = spark.createDataFrame([(1, 10, "c", 1, OLD), (1, 10, "c", 1, OLD), (2, 10, None, 1, OLD)], CLASSES)
    teachers = spark.createDataFrame([(1, 10, "p1", OLD), (1, 10, None, OLD), (1, 10, "late", NEW)], TEACHERS)
    students = spark.createDataFrame([(1, 10, 100, OLD), (2, 10, 200, OLD), (1, 10, 100, OLD), (1, 10, None, OLD)], STUDENTS)
    parents = spark.createDataFrame([(100, "p1", OLD), (200, "p2", OLD), (None, "p3", OLD)], PARENTS)
    users = spark.createDataFrame([("p1", 1), ("p2", 0)], "user_id string, is_registered int")
    rows = business.class_membership(classes, teachers, students, parents, users, T).collect()
    assert [(r.class_id, r.student_count, r.adult_count, r.registered_adult_count) for r in rows] == [(1, 1, 2, 2)]


def test_active_members_count_in_each_school_and_role(spark):
    schools = spark.createDataFrame([(10, "a"), (20, None)], "school_id bigint, school_name string")
    teachers = spark.createDataFrame([(1, 10, "u", OLD), (1, 10, "u", OLD), (9, 30, "u", OLD), (1, None, "v", OLD)], TEACHERS)
    students = spark.createDataFrame([(1, 10, 100, OLD), (2, 20, 100, OLD), (3, 20, 100, OLD)], STUDENTS)
    parents = spark.createDataFrame([(100, "u", OLD), (100, "w", OLD), (100, "late", NEW)], PARENTS)
    logins = [("u", dt.datetime(2024, 1, 1)), ("u", dt.datetime(2024, 1, 1)), ("w", dt.datetime(2023, 12, 29)), (" w", OLD)]
    logins = spark.createDataFrame(logins, "user_id string, login_time timestamp_ntz")
    rows = business.school_active_users(schools, teachers, students, parents, logins, T).collect()
    assert sorted((r.school_id, r.role, r.member_count, r.active_count) for r in rows) == [
        (10, "parent", 2, 1),
        (10, "teacher", 1, 1),
        (20, "parent", 2, 1),
    ]


def test_base_tags_take_the_latest_role(spark):
    schools = spark.createDataFrame([(10, "1"), (20, "2")], "school_id bigint, school_type string")
    classes = spark.createDataFrame([(1, 10, None, 1, OLD), (2, 20, None, 1, OLD), (2, 20, None, 1, OLD)], CLASSES)
    teachers = spark.createDataFrame([(2, 20, "u", OLD)], TEACHERS)
    students = spark.createDataFrame([(1, 10, 100, OLD)], STUDENTS)
    parents = spark.createDataFrame([(100, "u", OLD)], PARENTS)
    reports = spark.createDataFrame(
        [
            ("u", 1, 11, 1101, 110101, dt.date(2024, 1, 1)),
            ("u", 3, 11, 1101, None, dt.date(2024, 1, 2)),
            ("v", 0, 11, 1101, 110101, dt.date(2024, 1, 1)),
            ("w", 2, 11, 1101, 110101, dt.date(2024, 1, 1)),
        ],
        "user_id string, user_type int, province_id bigint, city_id bigint, area_id bigint, report_date date",
    )
    tables = (reports, teachers, parents, students, classes, schools)
    assert {r.user_id: r.school_type for r in business.user_base_tags_combined(*tables).collect()} == {"u": "1,2", "v": "0"}
    assert {r.user_id: r.school_type for r in business.user_base_tags(*tables).collect()} == {"u": "1", "v": "0"}


def test_swipe_tables_are_found_by_name(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS swiping")
    schema = "swipe_type int, record_time timestamp_ntz"
    for name, times in {"swipes_7": 1, "swipes_12": 2, "swipes_30": 3, "swipes_old": 4, "cards_5": 5}.items():
        rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 28, 8))] * times, schema)
        rows.write.mode("overwrite").saveAsTable(f"swiping.{name}")
    swipes = scan_sharded_tables(spark, r"swipes_(\d+)", "school_id", "swiping")
    assert sorted((r.school_id, r["count"]) for r in swipes.groupBy("school_id").count().collect()) == [(7, 1), (12, 2), (30, 3)]
    schools = spark.createDataFrame([(7, "a", OLD), (12, "b", OLD), (30, "c", None)], "school_id bigint, school_name string, swipe_table_created_at timestamp_ntz")
    cards = spark.createDataFrame([(7, "1", OLD), (12, "1", NEW), (30, "1", OLD)], "school_id bigint, card_id string, record_time timestamp_ntz")
    rows = business.school_card_usage(schools, cards, swipes, T).collect()
    assert [(r.school_id, r.card_count, r.swipe_count) for r in rows] == [(7, 1, 1)]
