"""All-time mixes kept up to date one log file at a time.

``users_by_region``, ``device_model_mix`` and ``screen_mix`` count distinct
users over all history.  Distinct counts do not add across days, so instead of
rescanning every log each day the jobs keep a state table of distinct
``(key, user)`` pairs with their launch counts.  A new day's log file is
reduced to its own pairs and merged into the state; the report is then one
aggregate over the state, whose size follows the number of distinct pairs, not
the number of launches.  Merging every log file once gives the one-shot report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.devices import ADDRESS_CHARS_SHORT, has_none_of, model_of, not_blank, os_of
from campuslens.functions.places import place_ok


def _region_rows(logins: DataFrame) -> DataFrame:
    return logins.where(place_ok(True)).select("user_id", "province", "city", "area")


def _model_rows(logins: DataFrame) -> DataFrame:
    ok = not_blank("device_type") & has_none_of("device_type", ADDRESS_CHARS_SHORT)
    return logins.where(ok).select("user_id", os_of().alias("os"), model_of().alias("model"))


def _screen_rows(logins: DataFrame) -> DataFrame:
    ok = not_blank("device_screen") & F.col("device_screen").contains("*")
    return logins.where(ok).select("user_id", "device_screen")


# report -> (row selection, key columns)
MIXES = {
    "users_by_region": (_region_rows, ["province", "city", "area"]),
    "device_model_mix": (_model_rows, ["os", "model"]),
    "screen_mix": (_screen_rows, ["device_screen"]),
}


def user_pairs(kind: str, logins: DataFrame) -> DataFrame:
    """Distinct ``(key, user_id)`` with the launches behind each pair."""
    select_rows, keys = MIXES[kind]
    return select_rows(logins).groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("launches"))


def advance_pairs(kind: str, previous: DataFrame, new_logins: DataFrame) -> DataFrame:
    """The pair state with newly arrived launches merged in."""
    _, keys = MIXES[kind]
    return (
        previous.select(*keys, "user_id", "launches")
        .unionByName(user_pairs(kind, new_logins))
        .groupBy(*keys, "user_id")
        .agg(F.sum("launches").cast("long").alias("launches"))
    )


def mix_from_pairs(kind: str, pairs: DataFrame) -> DataFrame:
    """``uv`` (distinct non-null users) and ``pv`` (launches) per key from the pair state."""
    _, keys = MIXES[kind]
    return pairs.groupBy(*keys).agg(
        F.count("user_id").alias("uv"), F.sum("launches").cast("long").alias("pv")
    )


def log_files_of(logins: DataFrame, start: dt.date | None, end: dt.date) -> DataFrame:
    """Launches from the log files dated in ``[start, end)``; the filter prunes ``log_date`` partitions."""
    rows = logins.where(F.col("log_date") < F.lit(end))
    if start is not None:
        rows = rows.where(F.col("log_date") >= F.lit(start))
    return rows
