"""The chance that a recently active user comes back in the coming week.

A logistic model learns from the weeks before the run date ``T``: what users did in the four weeks up to an
earlier date, and whether they came in the week after it.  Both are read off the activity bitmaps of
``campuslens.operators.lifecycle``, so one pass over eight weeks of launches gives examples and predictions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.dates import in_period, report_day
from campuslens.operators.lifecycle import activity_bits, user_active_days, week_bits

# Weeks looked back at, and weeks before the run date whose returns are learnt from.
SEEN_WEEKS, LEARNT_WEEKS = 4, 4
FEATURES = [*(f"days{week}" for week in range(SEEN_WEEKS)), "active_weeks", "idle_days"]


def _habits(bits: DataFrame, first: int, *others) -> DataFrame:
    """Active days in each of four weeks from week ``first`` back, for users active in any, and days since the last."""
    weeks = [week_bits(first + week) for week in range(SEEN_WEEKS)]
    days = [F.bit_count(week).cast("int").alias(f"days{n}") for n, week in enumerate(weeks)]
    active = sum((week != 0).cast("int") for week in weeks)
    # The last active day is the lowest bit set: those below it are counted.
    idle = [F.when(week != 0, F.bit_count((week - 1).bitwiseAND(F.bitwise_not(week))) + 7 * n) for n, week in enumerate(weeks)]
    return bits.select(*others, *days, active.alias("active_weeks"), F.coalesce(*idle).cast("int").alias("idle_days")).where(
        "active_weeks > 0"
    )


def return_forecast(logins: DataFrame, run_date: dt.date) -> DataFrame:
    """``return_probability`` for each user with a launch in ``[T-28, T)``; launches from ``T`` on are not read.

    Users with equal habits are one weighted example, so the model is fitted on a table whose size is bounded by the
    number of different habits.  One weak example of each outcome lets it learn also from an empty past.
    """
    weeks = SEEN_WEEKS + LEARNT_WEEKS
    recent = logins.where(in_period("login_time", run_date - dt.timedelta(weeks=weeks), run_date))
    bits = activity_bits(user_active_days(recent.where(F.col("user_id").isNotNull())), run_date)
    past = [_habits(bits, week, (week_bits(week - 1) != 0).cast("double").alias("returned")) for week in range(1, LEARNT_WEEKS + 1)]
    weak = [(returned, *[0] * len(FEATURES), 0.5) for returned in (0.0, 1.0)]
    examples = logins.sparkSession.createDataFrame(
        weak, "returned double, " + ", ".join(f"{name} int" for name in FEATURES) + ", users double"
    )
    for part in past:
        examples = examples.unionByName(part.groupBy("returned", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("users")))
    features = VectorAssembler(inputCols=FEATURES, outputCol="habits")
    learner = LogisticRegression(featuresCol="habits", labelCol="returned", weightCol="users", regParam=0.001)
    model = learner.fit(features.transform(examples))
    return model.transform(features.transform(_habits(bits, 0, "user_id"))).select(
        "user_id",
        vector_to_array("probability")[1].alias("return_probability"),
        F.lit(report_day(run_date)).alias("report_date"),
    )
