"""Ingest of raw log rows: validate, type, and split into accepted rows and rejects.

Each ingest function returns ``(accepted, rejected)``.  The two are disjoint
and together hold every input row; a rejected row carries a ``reason``.  The
functions work the same on batch and streaming DataFrames.

The API log arrives as message-queue records whose ``value`` is a line of 15
or 16 double-quoted fields joined by ``","``.  A record can be delivered more
than once with the same ``offset``; parsing keeps one row per offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import parse_wall_time, seconds_between


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Rows with a null ``reason`` are accepted; the others are rejected with it."""
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _too_long(max_id_len: int | None) -> Column:
    if max_id_len is None:
        return F.lit(False)
    return F.length("user_id") > F.lit(max_id_len)


def ingest_page_views(views: DataFrame, max_id_len: int | None = None) -> tuple[DataFrame, DataFrame]:
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null user_id"))
        .when(F.col("page_name").isNull(), F.lit("null page_name"))
        .when(F.col("enter_time").isNull(), F.lit("null enter_time"))
        .when(_too_long(max_id_len), F.lit("user_id too long"))
    )
    accepted, rejected = _split(views, reason)
    return (
        accepted.select(
            "user_id",
            "page_name",
            "function_name",
            "enter_time",
            "leave_time",
            "platform",
            F.to_date("enter_time").alias("view_date"),
        ),
        rejected,
    )


def ingest_sessions(sessions: DataFrame, max_id_len: int | None = None) -> tuple[DataFrame, DataFrame]:
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null user_id"))
        .when(F.col("login_time").isNull(), F.lit("null login_time"))
        .when(_too_long(max_id_len), F.lit("user_id too long"))
    )
    accepted, rejected = _split(sessions, reason)
    return (
        accepted.select(
            "user_id",
            "login_time",
            "logout_time",
            "use_time",
            F.to_date("login_time").alias("session_date"),
            seconds_between("login_time", "logout_time").cast("long").alias("duration"),
        ),
        rejected,
    )


def ingest_logins(logins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Launches with a time, all columns unchanged, and their date; the reports do their own cleaning."""
    accepted, rejected = _split(logins, F.when(F.col("login_time").isNull(), F.lit("null login_time")))
    return accepted.withColumn("login_date", F.to_date("login_time")), rejected


def ingest_live_views(live_views: DataFrame) -> tuple[DataFrame, DataFrame]:
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null user_id"))
        .when(F.col("class_id").isNull(), F.lit("null class_id"))
        .when(F.col("start_time").isNull(), F.lit("null start_time"))
    )
    accepted, rejected = _split(live_views, reason)
    return (
        accepted.select(
            "user_id",
            "class_id",
            "camera_id",
            "start_time",
            "end_time",
            "use_time",
            F.to_date("start_time").alias("view_date"),
        ),
        rejected,
    )


# --- API log ------------------------------------------------------------------

FIELD_SEPARATOR = '","'
PATH_FIELD, TIME_FIELD, USER_FIELD, ITEM_FIELD = 4, 6, 7, 15
# A 15-field topic path is /api/v2/topics/my/<id>; the id starts after 18 characters.
PATH_ITEM_OFFSET = 18


def split_api_fields(value: Column) -> Column:
    """The fields of a quoted API line, or null when it is not wrapped in double quotes."""
    quoted = value.startswith('"') & value.endswith('"') & (F.length(value) >= 2)
    inner = value.substr(F.lit(2), F.length(value) - 2)
    return F.when(quoted, F.split(inner, FIELD_SEPARATOR))


def parse_api_log(api_log: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed calls ``(offset, user_id, path, call_time, item_id, field_count)`` and rejected records.

    Copies of a record share its offset and are collapsed first, one row per
    offset; copies are combined map side before the shuffle on offset.
    """
    records = api_log.dropDuplicates(["offset"]) if dedupe else api_log
    fields = split_api_fields(F.col("value"))
    parsed = records.select("offset", "value", fields.alias("fields"))
    n = F.size("fields")
    reason = F.when(F.col("fields").isNull(), F.lit("not quoted")).when(
        ~n.isin(15, 16), F.lit("field count")
    )
    accepted, rejected = _split(parsed, reason)
    path = F.get("fields", PATH_FIELD)
    item = F.when(n == 16, F.get("fields", ITEM_FIELD)).otherwise(
        F.when(F.length(path) > PATH_ITEM_OFFSET, F.substring(path, PATH_ITEM_OFFSET + 1, 1 << 30))
    )
    calls = accepted.select(
        "offset",
        F.get("fields", USER_FIELD).alias("user_id"),
        path.alias("path"),
        parse_wall_time(F.get("fields", TIME_FIELD)).alias("call_time"),
        item.alias("item_id"),
        n.cast("int").alias("field_count"),
    )
    return calls, rejected.select("offset", "value", "reason")


TOPIC_VIEW_ROUTE = "/api/v2/topics/my"
QUESTION_VIEW_ROUTE = "/api/v1/getAllOtherAnswerInf"
ARTICLE_READ_ROUTE = "/v1/getAd"


def topic_views(calls: DataFrame) -> DataFrame:
    """15-field calls to the topic route by a non-empty user: ``(offset, user_id, topic_id, view_time)``."""
    return calls.where(
        (F.col("field_count") == 15) & F.col("path").contains(TOPIC_VIEW_ROUTE) & (F.col("user_id") != "")
    ).select("offset", "user_id", F.col("item_id").alias("topic_id"), F.col("call_time").alias("view_time"))


def question_views(calls: DataFrame) -> DataFrame:
    """16-field calls to the answers route by a non-empty user: ``(offset, user_id, question_id, view_time)``."""
    return calls.where(
        (F.col("field_count") == 16) & F.col("path").contains(QUESTION_VIEW_ROUTE) & (F.col("user_id") != "")
    ).select("offset", "user_id", F.col("item_id").alias("question_id"), F.col("call_time").alias("view_time"))


def article_reads(calls: DataFrame) -> DataFrame:
    """16-field calls to the article route with a user and a time: ``(offset, user_id, item_id, call_time)``."""
    return calls.where(
        (F.col("field_count") == 16)
        & F.col("path").contains(ARTICLE_READ_ROUTE)
        & (F.col("user_id") != "")
        & F.col("call_time").isNotNull()
    ).select("offset", "user_id", "item_id", "call_time")
