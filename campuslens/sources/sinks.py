"""Report sinks: idempotent appends, snapshot versions, keyed updates and scratch space.

Every write here can be repeated for the same day or batch without adding
rows twice: reports replace their own ``report_date`` partition, running
totals are written as a new dated version next to the one they were built
from, and stream outputs replace their own ``batch_id`` partition.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which all executors share.

    A session whose tasks all run in this process may use a temporary folder instead; on a cluster a
    missing setting is an error, since other machines could not read a local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="campuslens-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared scratch folder for one run of ``name``."""
    return f"{shared_dir(spark)}/campuslens/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds (a rerun replaces, never duplicates).

    Rows of a partition are brought together first, large ones in several tasks, so that no task writes a file to each.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# Files that a task keeps open at once when it writes rows in the order in which they come.
OPEN_FILES = 400


def write_partitions_unsorted(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """``write_partitions`` for tables too large to be shuffled or sorted: each task writes a file to each of its partitions."""
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(OPEN_FILES))
    try:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(name, before)


def replace_day(df: DataFrame, path: str, column: str, day, partition_by: list[str]) -> str:
    """Write all rows of one day to its own folder, also when none are left; returns the folder."""
    folder = f"{path}/{column}={day}"
    writer = df.drop(column).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)
    return folder


def replace_days(df: DataFrame, path: str, column: str, start: dt.date, end: dt.date) -> None:
    """Replace the days of ``[start, end)`` with the rows of ``df``, also stored days of which it has none."""
    spark = df.sparkSession
    day = F.col(column)

    def stored_days() -> set[dt.date]:
        rows = spark.read.schema(df.schema).parquet(path).where((day >= F.lit(start)) & (day < F.lit(end)))
        return {row[0] for row in rows.select(column).distinct().collect()}

    stored = stored_days() if path_exists(spark, path) else set()
    if stored:
        # computed once: the rows tell first which stored days are left without any
        staged = new_work_dir(spark, "staged_days")
        df.write.parquet(staged)
        df = spark.read.schema(df.schema).parquet(staged)
        for emptied in stored - {row[0] for row in df.select(column).distinct().collect()}:
            replace_day(df.where(F.lit(False)), path, column, emptied, [])
    write_partitions(df, path, [column])


def replace_report(df: DataFrame, path: str) -> None:
    """Replace a whole report table (all-time reports)."""
    df.write.mode("overwrite").parquet(path)


def publish_day(spark: SparkSession, name: str, schema: StructType, column: str, day: dt.date, folder: str) -> None:
    """Make the rows of ``folder`` the warehouse table's partition of ``day``; the table is created on first use.

    The table points to the folder, so publishing a day again never adds its rows twice.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != column)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, `{column}` date) USING parquet PARTITIONED BY (`{column}`) "
        f"LOCATION '{folder.rpartition('/')[0]}'"
    )
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (`{column}` = '{day}')")
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (`{column}` = '{day}') LOCATION '{folder}'")


# --- snapshots ----------------------------------------------------------------


def snapshot_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/snapshot_date={day.isoformat()}"


def read_snapshot(spark: SparkSession, root: str, day: dt.date) -> DataFrame | None:
    path = snapshot_path(root, day)
    return spark.read.parquet(path) if path_exists(spark, path) else None


def write_snapshot(df: DataFrame, root: str, day: dt.date) -> str:
    """Write the snapshot of ``day`` as its own version; the version it was built from is untouched."""
    path = snapshot_path(root, day)
    df.write.mode("overwrite").parquet(path)
    return path


def update_by_key(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` with columns set from matching ``changes``; unmatched changes are ignored."""
    values = [c for c in changes.columns if c not in keys]
    t = target.alias("t")
    c = changes.alias("c")
    cond = [F.col(f"t.{k}") == F.col(f"c.{k}") for k in keys]
    cols = [
        (F.coalesce(F.col(f"c.{name}"), F.col(f"t.{name}")) if name in values else F.col(f"t.{name}")).alias(name)
        for name in target.columns
    ]
    return t.join(c, cond, "left").select(*cols)


# --- databases ----------------------------------------------------------------


def read_jdbc_table(spark: SparkSession, url: str, table: str, predicates=None, **options) -> DataFrame:
    """A database table, optionally split into partitions by ``predicates``."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=options)
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, **options) -> None:
    df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size).options(
        **options
    ).mode("append").save()


def replace_jdbc(df: DataFrame, url: str, table: str, **options) -> None:
    """Empty a table and write a new snapshot, keeping the table definition."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true").options(
        **options
    ).mode("overwrite").save()
