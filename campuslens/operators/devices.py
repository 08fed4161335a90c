"""Device mix reports: network, OS, app version, model and screen.

The daily mixes count ``uv`` (distinct ``user_id`` as stored) and ``pv`` (rows)
per device key on the report day without any cleaning.  The all-time mixes and
the running totals first drop blank values and values that hold address text.

Running totals are user-days: each day contributes its own distinct-user count
per key.  ``totals_from_scratch`` adds up all launches before ``T``; the stored
totals add to the previous ones what ``added_totals`` finds in the calendar days that
a new log file touched, which gives the same table.  Distinct ``(day, key, user)`` rows
are combined map side before any shuffle, so a very active account stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import launched, report_day, ts_lit
from campuslens.functions.devices import (
    ADDRESS_CHARS,
    ADDRESS_CHARS_SHORT,
    app_version_of,
    has_none_of,
    model_of,
    not_blank,
    not_null_text,
    os_of,
    os_version_of,
)


def _mix(logins: DataFrame, keys: list[Column]) -> DataFrame:
    return logins.groupBy(*keys).agg(F.countDistinct("user_id").alias("uv"), F.count(F.lit(1)).alias("pv"))


def _day(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return launched(logins, report_day(run_date), run_date)


def _mix_by_day(logins: DataFrame, **keys: Column) -> DataFrame:
    named = [key.alias(name) for name, key in keys.items()]
    return _mix(logins, [*named, F.to_date("login_time").alias("report_date")]).select(*keys, "uv", "pv", "report_date")


def network_mix_by_day(logins: DataFrame) -> DataFrame:
    return _mix_by_day(logins, device_network=F.col("device_network"))


def app_version_mix_by_day(logins: DataFrame) -> DataFrame:
    return _mix_by_day(logins, os=os_of(), app_version=app_version_of())


def os_version_mix_by_day(logins: DataFrame) -> DataFrame:
    return _mix_by_day(logins, os=os_of(), os_version=os_version_of())


def network_mix_daily(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return network_mix_by_day(_day(logins, run_date))


def app_version_mix_daily(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return app_version_mix_by_day(_day(logins, run_date))


def os_version_mix_daily(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return os_version_mix_by_day(_day(logins, run_date))


def device_model_mix(logins: DataFrame) -> DataFrame:
    """All-time ``uv``/``pv`` per OS and model; the text ``null`` is kept as a device."""
    rows = logins.where(not_blank("device_type") & has_none_of("device_type", ADDRESS_CHARS_SHORT))
    return _mix(rows, [os_of().alias("os"), model_of().alias("model")])


def screen_mix(logins: DataFrame) -> DataFrame:
    """All-time ``uv``/``pv`` per screen resolution written as ``W*H``."""
    rows = logins.where(not_blank("device_screen") & F.col("device_screen").contains("*"))
    return _mix(rows, [F.col("device_screen")])


# --- running totals ---------------------------------------------------------
#
# Each total is described by the rows it keeps, the key expressions of a day's
# count, and how the day's rows are rolled up to the stored key.


def _app_version_rows(logins: DataFrame) -> DataFrame:
    ok = not_blank("device_type") & not_null_text("device_type") & F.col("device_type").like("%.%.%")
    return logins.where(ok).withColumns({"os": os_of(), "app_version": app_version_of()})


def _model_rows(logins: DataFrame) -> DataFrame:
    ok = not_blank("device_type") & has_none_of("device_type", ADDRESS_CHARS)
    return logins.where(ok).withColumns({"os": os_of(), "model": model_of()})


def _network_rows(logins: DataFrame) -> DataFrame:
    ok = not_blank("device_network") & not_null_text("device_network")
    return logins.where(ok)


def _os_version_rows(logins: DataFrame) -> DataFrame:
    ok = not_blank("device_type") & not_null_text("device_type") & has_none_of("device_type", ADDRESS_CHARS)
    return logins.where(ok).withColumns({"os": os_of(), "os_version": os_version_of()})


def _screen_rows(logins: DataFrame) -> DataFrame:
    ok = (
        not_blank("device_screen")
        & not_null_text("device_screen")
        & F.col("device_screen").contains("*")
        & has_none_of("device_screen", ADDRESS_CHARS)
    )
    return logins.where(ok)


# name -> (row selection, day key, stored key, value columns)
TOTALS = {
    "app_version": (_app_version_rows, ["os", "app_version"], ["os", "app_version"], ["user_days"]),
    "device_model": (_model_rows, ["os", "model"], ["model"], ["user_days", "login_count"]),
    "network": (_network_rows, ["device_network"], ["device_network"], ["user_days"]),
    "os_version": (_os_version_rows, ["os", "os_version"], ["os", "os_version"], ["user_days"]),
    "screen": (_screen_rows, ["device_screen"], ["device_screen"], ["user_days"]),
}


def user_days(kind: str, logins: DataFrame) -> DataFrame:
    """Launches per log file, calendar day, key and user: what a log file adds to a total."""
    select_rows, day_key, _, _ = TOTALS[kind]
    keys = ["log_date", F.to_date("login_time").alias("day"), *day_key, "user_id"]
    return select_rows(logins).groupBy(*keys).agg(F.count(F.lit(1)).alias("login_count"))


def totals_from_user_days(kind: str, days: DataFrame, run_date: dt.date) -> DataFrame:
    """The total for ``T`` from the user-days of any log files.

    A user counts once a day, whichever files brought the launches, so late rows change a total by
    exactly what they add, and rows dated ahead of their file count once their day is over.
    """
    _, day_key, _, _ = TOTALS[kind]
    per_day = (
        days.where(F.col("day") < F.lit(run_date))
        .groupBy("day", *day_key)
        .agg(F.countDistinct("user_id").alias("user_days"), F.sum("login_count").alias("login_count"))
    )
    return _summed(kind, per_day)


def added_totals(kind: str, days: DataFrame, run_date: dt.date) -> DataFrame:
    """What day ``D`` and its log file add to the total for ``D``, from the user-days of the days they touch.

    ``days`` holds the user-days of all log files so far for those days.  A user whom an earlier file
    already counted on a day isn't counted again, but further launches are.
    """
    _, day_key, _, _ = TOTALS[kind]
    d = F.lit(report_day(run_date))
    fresh = (F.col("log_date") == d) | (F.col("day") == d)
    per_user = (
        days.where(F.col("day") < F.lit(run_date))
        .groupBy("day", *day_key, "user_id")
        .agg(F.bool_or(~fresh).alias("counted"), F.sum(F.when(fresh, F.col("login_count"))).alias("login_count"))
    )
    per_day = (
        per_user.where(F.col("login_count").isNotNull())
        .groupBy("day", *day_key)
        .agg(
            F.count_if(~F.col("counted") & F.col("user_id").isNotNull()).alias("user_days"),
            F.sum("login_count").alias("login_count"),
        )
    )
    return _summed(kind, per_day)


def advance_totals(kind: str, previous: DataFrame, added: DataFrame) -> DataFrame:
    """The previous total with the added one; keys without launches stay as they are."""
    return _summed(kind, previous.unionByName(added))


def _summed(kind: str, per_day: DataFrame) -> DataFrame:
    _, _, stored_key, values = TOTALS[kind]
    return per_day.groupBy(*stored_key).agg(*[F.sum(v).cast("long").alias(v) for v in values])


def totals_from_scratch(kind: str, logins: DataFrame, run_date: dt.date) -> DataFrame:
    """The total for ``T``: each day's distinct users per key, added over all days before ``T``."""
    select_rows, day_key, _, _ = TOTALS[kind]
    per_day = (
        select_rows(logins.where(F.col("login_time") < ts_lit(run_date)))
        .groupBy(F.to_date("login_time").alias("day"), *day_key)
        .agg(F.countDistinct("user_id").alias("user_days"), F.count(F.lit(1)).alias("login_count"))
    )
    return _summed(kind, per_day)


def app_version_totals(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return totals_from_scratch("app_version", logins, run_date)


def device_model_totals(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return totals_from_scratch("device_model", logins, run_date)


def network_totals(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return totals_from_scratch("network", logins, run_date)


def os_version_totals(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return totals_from_scratch("os_version", logins, run_date)


def screen_totals(logins: DataFrame, run_date: dt.date) -> DataFrame:
    return totals_from_scratch("screen", logins, run_date)
