"""Raw comma-separated log lines and messages turned into typed rows, with rejects.

Log files and message topics carry one record per line, fields joined by
commas and times written as ``yyyy-MM-dd HH:mm:ss``.  Trailing empty fields
are dropped before the field count is checked, so ``u,p,f,t,`` has four
fields.  Every function takes a DataFrame with a ``value`` string column
(batch or streaming) and returns ``(accepted, rejected)``; a rejected line
keeps its text and a ``reason``, and accepted plus rejected equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import parse_wall_time

# The Unicode replacement character, which marks a garbled city name.
GARBLED = "�"


def _fields(text: Column) -> Column:
    """Comma-separated fields of a line, trailing empty fields removed."""
    return F.split(F.regexp_replace(text, ",+$", ""), ",", -1)


def _split_lines(lines: DataFrame, expected: int) -> tuple[DataFrame, DataFrame]:
    parsed = lines.select("value", _fields(F.col("value")).alias("f"))
    ok = F.col("f").isNotNull() & (F.size("f") == expected)
    accepted = parsed.where(ok)
    rejected = parsed.where(~ok).select("value", F.lit("field count").alias("reason"))
    return accepted, rejected


def _time(i: int) -> Column:
    return parse_wall_time(F.get("f", i))


def parse_view_lines(lines: DataFrame, platform: str | None = None, max_id_len: int | None = None):
    """Page-view lines ``user,page,function,enter,leave`` as typed views.

    Lines with another field count, an unparseable enter time or (with
    ``max_id_len``) a longer user id are rejected.
    """
    accepted, rejected = _split_lines(lines, 5)
    typed = accepted.select(
        "value",
        F.get("f", 0).alias("user_id"),
        F.get("f", 1).alias("page_name"),
        F.get("f", 2).alias("function_name"),
        _time(3).alias("enter_time"),
        _time(4).alias("leave_time"),
        F.lit(platform).cast("string").alias("platform"),
    )
    bad = F.col("enter_time").isNull()
    if max_id_len is not None:
        bad = bad | (F.length("user_id") > max_id_len)
    good = typed.where(~bad).drop("value")
    more = typed.where(bad).select("value", F.lit("bad time or id").alias("reason"))
    return good, rejected.unionByName(more)


def parse_session_lines(lines: DataFrame, max_id_len: int | None = None):
    """Session lines of six fields: user, login time, logout time, then three client fields."""
    accepted, rejected = _split_lines(lines, 6)
    typed = accepted.select(
        "value",
        F.get("f", 0).alias("user_id"),
        _time(1).alias("login_time"),
        _time(2).alias("logout_time"),
        F.get("f", 3).cast("string").alias("use_time_text"),
    ).withColumn("use_time", F.expr("try_cast(use_time_text AS BIGINT)")).drop("use_time_text")
    bad = F.col("login_time").isNull()
    if max_id_len is not None:
        bad = bad | (F.length("user_id") > max_id_len)
    return typed.where(~bad).drop("value"), rejected.unionByName(
        typed.where(bad).select("value", F.lit("bad time or id").alias("reason"))
    )


def parse_live_view_lines(lines: DataFrame):
    """Camera viewing lines ``user,class,camera,start,end,seconds``; a line that does not type is rejected."""
    accepted, rejected = _split_lines(lines, 6)
    typed = accepted.select(
        "value",
        F.get("f", 0).alias("user_id"),
        F.get("f", 1).alias("class_id"),
        F.get("f", 2).alias("camera_id"),
        _time(3).alias("start_time"),
        _time(4).alias("end_time"),
        F.expr("try_cast(get(f, 5) AS BIGINT)").alias("use_time"),
    )
    bad = F.col("start_time").isNull() | (F.col("user_id") == "") | (F.col("class_id") == "")
    return typed.where(~bad).drop("value"), rejected.unionByName(
        typed.where(bad).select("value", F.lit("bad time or key").alias("reason"))
    )


LOGIN_FIELDS = [
    "user_id",
    "login_time",
    "device_type",
    "device_screen",
    "device_network",
    "province",
    "city",
    "area",
    "street",
    "lng",
    "lat",
]


def parse_login_messages(messages: DataFrame):
    """Launch messages, each holding one or more lines of eleven fields.

    A line is accepted when it has a network and a city that is not empty,
    ``null`` or garbled; the user id is trimmed of surrounding white space.
    """
    lines = messages.select(F.explode(F.split(F.col("value"), "\n")).alias("value")).where(F.col("value") != "")
    accepted, rejected = _split_lines(lines, len(LOGIN_FIELDS))
    typed = accepted.select(
        "value",
        *[
            (_time(i) if name == "login_time" else F.get("f", i)).alias(name)
            for i, name in enumerate(LOGIN_FIELDS)
        ],
    ).withColumn("user_id", F.regexp_replace("user_id", r"^[\x00-\x20]+|[\x00-\x20]+$", ""))
    good = (
        (F.col("device_network") != "")
        & ~F.col("city").isin("", "null")
        & ~F.col("city").contains(GARBLED)
    )
    return typed.where(good).drop("value"), rejected.unionByName(
        typed.where(~good).select("value", F.lit("no network or city").alias("reason"))
    )
