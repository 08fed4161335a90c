"""School reports: memberships, cards, sales, listings, services, posts, active members and base tags.

Inputs are the frames of ``campuslens.sources.schools.SchoolTables``.  Entities count only when created before
the run date ``T``, null keys match nothing, and rows of a key that repeat count once wherever people are counted.
Regions are named by the schools themselves; schools whose region lacks a name are left out of the regional
reports.  People and cards are aggregated before they meet their school, so one very large school stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import in_period, last_days, report_day, ts_lit
from campuslens.operators.spread import numbered

REGION = ["province_id", "city_id", "area_id"]
NAMED_REGION = ["area_id", "province_name", "city_name", "area_name"]


def _before(df: DataFrame, run_date: dt.date, col: str = "created_at") -> DataFrame:
    return df.where(F.col(col) < ts_lit(run_date))


# --- people -------------------------------------------------------------------


def class_membership(
    classes: DataFrame, teachers: DataFrame, students: DataFrame, parents: DataFrame, users: DataFrame, run_date
) -> DataFrame:
    """Per class: students, adults (distinct class, user and role) and registered adults.

    A parent who also teaches the class counts as two adults.  Classes with any zero count are left out.  A
    class recorded for several schools is reported for the first of them.
    """
    cls = _before(classes, run_date).groupBy("class_id").agg(F.min("school_id").alias("school_id"))
    kids = _before(students, run_date).select("class_id", "student_id").dropna().distinct()
    teacher_rows = _before(teachers, run_date).select("class_id", "user_id", F.lit("teacher").alias("role"))
    parent_rows = (
        _before(parents, run_date)
        .select("student_id", "user_id")
        .distinct()
        .join(kids, "student_id", "inner")
        .select("class_id", "user_id", F.lit("parent").alias("role"))
    )
    adults = teacher_rows.unionByName(parent_rows).dropna().distinct()
    adult_counts = (
        adults.join(users.select("user_id", "is_registered"), "user_id", "left")
        .groupBy("class_id")
        .agg(
            F.count(F.lit(1)).alias("adult_count"),
            F.count_if(F.col("is_registered") == 1).alias("registered_adult_count"),
        )
    )
    kid_counts = kids.groupBy("class_id").agg(F.count(F.lit(1)).alias("student_count"))
    return (
        cls.join(kid_counts, "class_id", "inner")
        .join(adult_counts, "class_id", "inner")
        .where(F.col("registered_adult_count") > 0)
        .select(
            "class_id",
            "school_id",
            "student_count",
            "adult_count",
            "registered_adult_count",
            F.lit(report_day(run_date)).alias("report_date"),
        )
    )


def school_members(teachers: DataFrame, students: DataFrame, parents: DataFrame, run_date: dt.date) -> DataFrame:
    """Distinct ``(school_id, role, user_id)`` of teachers, and of parents through their children's schools."""
    taught = _before(teachers, run_date).select("school_id", F.lit("teacher").alias("role"), "user_id")
    kids = _before(students, run_date).select("student_id", "school_id").distinct()
    raised = (
        _before(parents, run_date)
        .select("student_id", "user_id")
        .distinct()
        .join(kids, "student_id", "inner")
        .select("school_id", F.lit("parent").alias("role"), "user_id")
    )
    return taught.unionByName(raised).dropna().distinct()


def school_active_users(
    schools: DataFrame,
    teachers: DataFrame,
    students: DataFrame,
    parents: DataFrame,
    logins: DataFrame,
    run_date: dt.date,
    days: int = 30,
) -> DataFrame:
    """Per school and role: members, and those who launched the app in the last ``days`` days."""
    start, end = last_days(run_date, days)
    active = logins.where(in_period("login_time", start, end)).select("user_id").distinct().withColumn("active", F.lit(1))
    counts = (
        school_members(teachers, students, parents, run_date)
        .join(active, "user_id", "left")
        .groupBy("school_id", "role")
        .agg(F.count(F.lit(1)).alias("member_count"), F.count("active").alias("active_count"))
    )
    return counts.join(schools.select("school_id", "school_name"), "school_id", "inner").select(
        "school_id", "school_name", "role", "member_count", "active_count", F.lit(report_day(run_date)).alias("report_date")
    )


# --- cards and swipes ---------------------------------------------------------


def school_card_usage(schools: DataFrame, cards: DataFrame, swipes: DataFrame, run_date: dt.date) -> DataFrame:
    """Per school with issued cards and a swipe table: card count and type-1 swipes on ``D`` (may be 0).

    ``swipes`` is the union of the schools' swipe tables with their ``school_id``
    (``campuslens.sources.tables.scan_sharded_tables`` reads it from a catalogue).
    """
    d = report_day(run_date)
    card_counts = _before(cards, run_date, "record_time").groupBy("school_id").agg(F.count(F.lit(1)).alias("card_count"))
    day_swipes = (
        swipes.where(in_period("record_time", d, run_date) & (F.col("swipe_type") == 1))
        .groupBy("school_id")
        .agg(F.count(F.lit(1)).alias("swipe_count"))
    )
    return (
        schools.where(F.col("swipe_table_created_at").isNotNull())
        .select("school_id", "school_name")
        .join(card_counts, "school_id", "inner")
        .join(day_swipes, "school_id", "left")
        .select(
            "school_id",
            "school_name",
            "card_count",
            F.coalesce("swipe_count", F.lit(0)).cast("long").alias("swipe_count"),
            F.lit(d).alias("report_date"),
        )
    )


# --- products per region ------------------------------------------------------

# Products of the sales and adoption reports: 1 live video, 2 face check-in, 3 RFID cards.
LIVE_VIDEO, FACE_CHECKIN, RFID = 1, 2, 3
LIVE_VIDEO_CODE = "123547"
NO_CARD = "-1"


def _regions_of(schools: DataFrame) -> DataFrame:
    return schools.select("school_id", *NAMED_REGION).dropna()


def _product_rows(payments, face_cards, cards, run_date) -> DataFrame:
    """One row per unit: paid live video, and cards issued to a person."""
    live = _before(payments, run_date, "record_time").where(F.col("product_code") == LIVE_VIDEO_CODE).select(
        "school_id", F.lit(LIVE_VIDEO).alias("product"), "cash", "coupon"
    )
    zero = F.lit(0).cast("decimal(18,2)")

    def card_rows(df, product):
        return _before(df, run_date, "record_time").where(F.col("card_id") != NO_CARD).select(
            "school_id", F.lit(product).alias("product"), zero.alias("cash"), zero.alias("coupon")
        )

    return live.unionByName(card_rows(face_cards, FACE_CHECKIN)).unionByName(card_rows(cards, RFID))


def product_sales_by_region(payments, face_cards, cards, schools, run_date: dt.date) -> DataFrame:
    """Units, cash and coupon sums per named region and product (1 live video, 2 face check-in, 3 RFID)."""

    def sums(*amounts: str):
        return [F.coalesce(F.sum(a), F.lit(0)).cast("decimal(18,2)").alias(a) for a in amounts]

    per_school = (
        _product_rows(payments, face_cards, cards, run_date)
        .groupBy("school_id", "product")
        .agg(F.count(F.lit(1)).alias("units"), *sums("cash", "coupon"))
    )
    return (
        per_school.join(_regions_of(schools), "school_id", "inner")
        .groupBy(*NAMED_REGION, "product")
        .agg(F.sum("units").alias("units"), *sums("cash", "coupon"))
        .withColumn("report_date", F.lit(report_day(run_date)))
    )


def partner_listings_by_region(listings: DataFrame, areas: DataFrame, run_date: dt.date) -> DataFrame:
    """State-1 listings per region, named from one area table used in three roles; money columns are 0."""
    counts = (
        _before(listings, run_date)
        .where(F.col("state") == 1)
        .groupBy(*REGION)
        .agg(F.count(F.lit(1)).alias("units"))
    )
    out = counts
    for level in ("province", "city", "area"):
        out = out.join(
            areas.select(F.col("area_id").alias(f"{level}_id"), F.col("area_name").alias(f"{level}_name")),
            f"{level}_id",
            "left",
        )
    zero = F.lit(0).cast("decimal(18,2)")
    return out.select(
        *REGION,
        "province_name",
        "city_name",
        "area_name",
        "units",
        zero.alias("cash"),
        zero.alias("coupon"),
        F.lit(report_day(run_date)).alias("report_date"),
    )


def schools_by_type(schools: DataFrame, run_date: dt.date) -> DataFrame:
    """Schools per region and type, numbered from 1 in the order of both."""
    keys = [*NAMED_REGION, "school_type"]
    counts = _before(schools, run_date).groupBy(*keys).agg(F.count(F.lit(1)).alias("school_count"))
    return numbered(counts, keys, into="row_id").select(
        "row_id", *keys, "school_count", F.lit(report_day(run_date)).alias("report_date")
    )


def classes_per_school(classes: DataFrame, run_date: dt.date) -> DataFrame:
    """Active classes per school, numbered from 1 in the order of schools."""
    counts = (
        _before(classes, run_date)
        .where((F.col("status") == 1) & F.col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(F.countDistinct("class_id").alias("class_count"))
    )
    return numbered(counts, ["school_id"], into="row_id").select(
        "row_id", "school_id", "class_count", F.lit(report_day(run_date)).alias("report_date")
    )


def service_adoption(payments, face_cards, cards, schools, face_swipes, students, run_date: dt.date) -> DataFrame:
    """Per named region and product: schools that have the service and schools that use it.

    Live video is used where it is sold; face check-in where a student swiped before ``T`` with a card of a
    person; RFID where the school's swipe table exists before ``T``.
    """
    has = _product_rows(payments, face_cards, cards, run_date).select("school_id", "product").distinct()
    face_users = (
        _before(face_swipes, run_date, "record_time")
        .where(~F.col("card_id").isin(NO_CARD, "0"))
        .select("student_id")
        .distinct()
        .join(students.select("student_id", "school_id").distinct(), "student_id", "inner")
        .select("school_id", F.lit(FACE_CHECKIN).alias("product"))
    )
    rfid_users = _before(schools, run_date, "swipe_table_created_at").select("school_id", F.lit(RFID).alias("product"))
    uses = has.where(F.col("product") == LIVE_VIDEO).unionByName(face_users).unionByName(rfid_users).distinct()

    def per_region(df, name):
        return (
            df.join(_regions_of(schools), "school_id", "inner")
            .groupBy(*NAMED_REGION, "product")
            .agg(F.count(F.lit(1)).alias(name))
        )

    keys = [*NAMED_REGION, "product"]
    return per_region(has, "schools_with").join(per_region(uses, "schools_using"), keys, "left").select(
        *keys,
        "schools_with",
        F.coalesce("schools_using", F.lit(0)).cast("long").alias("schools_using"),
        F.lit(report_day(run_date)).alias("report_date"),
    )


# --- questions ------------------------------------------------------------------


def question_answer_daily(questions: DataFrame, answers: DataFrame, run_date: dt.date) -> DataFrame:
    """Questions and answers with content on ``D``; no row unless both have some."""
    d = report_day(run_date)

    def day_count(df, name):
        return (
            df.where(in_period("created_at", d, run_date) & F.col("content").isNotNull())
            .groupBy(F.to_date("created_at").alias("report_date"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    return day_count(questions, "question_count").join(day_count(answers, "answer_count"), "report_date", "inner").select(
        "question_count", "answer_count", "report_date"
    )


def user_question_counts(questions: DataFrame, users: DataFrame, run_date: dt.date) -> DataFrame:
    """Questions posted on ``D`` per asking user's code and name."""
    d = report_day(run_date)
    per_user = (
        questions.where(in_period("created_at", d, run_date))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("question_count"))
    )
    return (
        per_user.join(users.select("user_id", "user_code", "user_name"), "user_id", "inner")
        .groupBy("user_code", "user_name")
        .agg(F.sum("question_count").cast("long").alias("question_count"))
        .select("user_code", "user_name", "question_count", F.lit(d).alias("report_date"))
    )


# --- base tags --------------------------------------------------------------------

VISITOR, PARENT, TEACHER, BOTH = 0, 1, 2, 3


def _school_types(people: DataFrame, schools: DataFrame, name: str) -> DataFrame:
    """The largest school type of each user in ``people`` (``user_id``, ``school_id``)."""
    return (
        people.distinct()
        .join(schools.select("school_id", "school_type"), "school_id", "inner")
        .groupBy("user_id")
        .agg(F.max("school_type").alias(name))
    )


def _sides(teachers, parents, students, classes, schools) -> tuple[DataFrame, DataFrame]:
    """School types by teaching and by children, both through the school of a class."""
    at = classes.select("class_id", "school_id").distinct()
    taught = teachers.select("user_id", "class_id").distinct().join(at, "class_id", "inner").select("user_id", "school_id")
    kids = students.select("student_id", "class_id").distinct().join(at, "class_id", "inner").select("student_id", "school_id")
    raised = parents.select("user_id", "student_id").distinct().join(kids.distinct(), "student_id", "inner")
    return (
        _school_types(taught, schools, "teacher_type"),
        _school_types(raised.select("user_id", "school_id"), schools, "parent_type"),
    )


def _roles(user_reports: DataFrame, need_area: bool) -> DataFrame:
    """Each user's role and region as reported last; on one day the largest values count."""
    rows = user_reports.where(F.col("area_id").isNotNull()) if need_area else user_reports
    latest = F.max(F.struct("report_date", "user_type", *REGION)).alias("latest")
    return rows.groupBy("user_id").agg(latest).select("user_id", "latest.user_type", *[f"latest.{c}" for c in REGION])


def user_base_tags(user_reports, teachers, parents, students, classes, schools) -> DataFrame:
    """Role, region and one school type per user with an area id.

    Visitors get type ``0``; teachers take their classes' school type, parents
    their children's; a user with both roles takes the larger of the two.
    Non-visitors with no school are left out.
    """
    t, p = _sides(teachers, parents, students, classes, schools)
    role = F.col("user_type")
    school_type = (
        F.when(role == VISITOR, F.lit("0"))
        .when(role == TEACHER, F.col("teacher_type"))
        .when(role == PARENT, F.col("parent_type"))
        .when(role == BOTH, F.greatest("teacher_type", "parent_type"))
    )
    return (
        _roles(user_reports, True)
        .join(t, "user_id", "left")
        .join(p, "user_id", "left")
        .select("user_id", "user_type", *REGION, school_type.alias("school_type"))
        .where(F.col("school_type").isNotNull())
    )


def user_base_tags_combined(user_reports, teachers, parents, students, classes, schools) -> DataFrame:
    """As ``user_base_tags`` without the area filter; a parent who also teaches gets both types.

    The type is ``parent,teacher``, or the parent type alone when the teacher
    type contains it.
    """
    t, p = _sides(teachers, parents, students, classes, schools)
    sides = p.join(t, "user_id", "full_outer")
    combined = (
        F.when(F.col("parent_type").isNull(), F.col("teacher_type"))
        .when(F.col("teacher_type").isNull(), F.col("parent_type"))
        .when(F.col("teacher_type").contains(F.col("parent_type")), F.col("parent_type"))
        .otherwise(F.concat_ws(",", "parent_type", "teacher_type"))
    )
    role = F.col("user_type")
    school_type = F.when(role == VISITOR, F.lit("0")).otherwise(combined)
    return (
        _roles(user_reports, False)
        .join(sides, "user_id", "left")
        .select("user_id", "user_type", *REGION, school_type.alias("school_type"))
        .where(F.col("school_type").isNotNull())
    )
