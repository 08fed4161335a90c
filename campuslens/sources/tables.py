"""Loading the app's tables from a folder and resolving the run date.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Reads are lazy; Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.functions.dates import as_date

# Tables that carry a log_date (the day of the log file).  The newest log file
# marks the day in progress, which is the default run date.
LOG_TABLES = ("login_logs", "page_views", "app_sessions")

RUN_DATE_CONF = "campuslens.run_date"



def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).login_logs``.

    Each table is opened once per accessor, so a job that uses a table in
    several reports lists its files once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = load(self.spark, self.root, name)
        return self._opened[name]


def scan_dated_logs(
    spark: SparkSession, root: str, name: str, run_date, days: int | None, platform: str | None = None
) -> DataFrame:
    """A log table limited to the log files of ``[T - days, T)`` (all before ``T`` when ``days`` is None).

    The filter is on ``log_date``, the day of the log file, so with a table
    partitioned by that column Spark prunes whole partitions; ``platform``
    keeps one platform's logs where the table has that column.
    """
    t = as_date(run_date)
    rows = load(spark, root, name).where(F.col("log_date") < F.lit(t))
    if days is not None:
        rows = rows.where(F.col("log_date") >= F.lit(t - dt.timedelta(days=days)))
    if platform is not None:
        rows = rows.where(F.col("platform") == F.lit(platform))
    return rows


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the session catalog (for example a warehouse table)."""
    return spark.table(name)


def scan_sharded_tables(spark: SparkSession, pattern: str, key: str, database: str | None = None) -> DataFrame:
    """One DataFrame of all catalogue tables whose whole name matches ``pattern``, such as one swipe table a school.

    The first group of the pattern is the owner's id, a number, which becomes the column ``key``.
    """
    found = {
        int(match[1]): table.name
        for table in spark.catalog.listTables(database)
        if (match := re.fullmatch(pattern, table.name))
    }
    if not found:
        raise ValueError(f"no table matches {pattern}")
    prefix = f"{database}." if database else ""
    parts = [spark.table(prefix + name).withColumn(key, F.lit(owner).cast("long")) for owner, name in sorted(found.items())]
    return reduce(DataFrame.unionByName, parts)


def resolve_run_date(spark: SparkSession, root: str, run_date=None) -> dt.date:
    """The run date ``T`` of a job.

    An explicit ``run_date`` wins; then the session setting ``campuslens.run_date``;
    otherwise the date of the newest log file in ``root`` (the largest ``log_date``
    of the log tables), so that the report day ``T - 1`` is the last complete day.
    """
    if run_date is not None:
        return as_date(run_date)
    conf = spark.conf.get(RUN_DATE_CONF, None)
    if conf:
        return as_date(conf)
    parts = [load(spark, root, t).select(F.max("log_date").alias("d")) for t in LOG_TABLES]
    frame = parts[0]
    for p in parts[1:]:
        frame = frame.unionByName(p)
    newest = frame.agg(F.max("d").alias("d")).first()["d"]
    if newest is None:
        raise ValueError(f"no log_date found under {root}; pass run_date")
    return newest
