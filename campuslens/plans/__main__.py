"""Run one report or scheduled run from the command line.

    python -m campuslens.plans daily_user_report_run --tables /data/app-tables --run-date 2025-12-01 --out /data/reports
    spark-submit --py-files campuslens.zip campuslens/plans/__main__.py daily_active_users \
        --tables /data/app-tables --run-date 2025-12-01 --out /data/reports/daily_active_users

A scheduled run writes its reports itself and prints what it wrote; a single
report is written to ``--out`` (replacing the report day's partition when the
report is dated) or shown when ``--out`` is omitted.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from campuslens.functions.dates import report_day
from campuslens.plans import reports, runs
from campuslens.sources import sinks
from campuslens.sources.tables import resolve_run_date

RUN_OUTPUT = {
    "all_time_mix_run": "store",
    "audience_horizon_run": "store",
    "device_totals_run": "store",
    "daily_usage_run": "store",
    "lifecycle_run": "store",
    "module_retention_run": "store",
    "recommendation_run": "store",
}

# Its rows carry the day on which a user was last active, so the table is replaced as a whole.
KEEPS_OLD_DATES = {"user_usage_totals"}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m campuslens.plans")
    parser.add_argument("job", help="a report of campuslens.plans.reports or a run of campuslens.plans.runs")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--run-date", help="run date T (yyyy-MM-dd); reports describe T - 1")
    parser.add_argument("--out", help="output folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"campuslens {args.job}").getOrCreate()
    if hasattr(runs, args.job) and args.job.endswith("_run"):
        kwargs = {RUN_OUTPUT.get(args.job, "out"): args.out} if args.out else {}
        getattr(runs, args.job)(spark, args.tables, args.run_date, **kwargs).show(truncate=False)
        return 0
    if not hasattr(reports, args.job):
        parser.error(f"unknown job {args.job}")
    df = getattr(reports, args.job)(spark, args.tables, args.run_date)
    if args.out is None:
        df.show(50, truncate=False)
    elif "report_date" in df.columns and args.job not in KEEPS_OLD_DATES:
        day = report_day(resolve_run_date(spark, args.tables, args.run_date))
        sinks.replace_day(df, args.out, "report_date", day, [])
    else:
        sinks.replace_report(df, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
