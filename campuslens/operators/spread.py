"""Ordering and joining tables in which single keys hold much of the rows, without one task for any of them."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.sources.sinks import new_work_dir

_STRETCH = "_stretch"
_COPY = "_copy"


def numbered(df: DataFrame, order: list[Column | str], into: str = "number") -> DataFrame:
    """``df`` with the place of each row, from 1, when sorted by ``order``.

    The table is cut into stretches of consecutive rows, each task numbers one of them, and the sizes of
    the earlier stretches are added.  Rows equal in ``order`` share a stretch, so end it with a unique column.
    The stretches are stored, since sampling could cut a second evaluation elsewhere.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "numbered")
    ranged = df.repartitionByRange(*order).withColumn(_STRETCH, F.spark_partition_id())
    ranged.write.parquet(path)
    stored = spark.read.schema(ranged.schema).parquet(path)
    sizes = sorted((row[_STRETCH], row["count"]) for row in stored.groupBy(_STRETCH).count().collect())
    before = accumulate((size for _, size in sizes), initial=0)
    starts = spark.createDataFrame(
        [(stretch, start) for (stretch, _), start in zip(sizes, before)], f"{_STRETCH} int, _start long"
    )
    place = F.row_number().over(Window.partitionBy(_STRETCH).orderBy(*order))
    return (
        stored.withColumn(into, place.cast("long"))
        .join(F.broadcast(starts), _STRETCH)
        .withColumn(into, F.col(into) + F.col("_start"))
        .drop(_STRETCH, "_start")
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: list[str], count: str, spread_by: str, share: int = 1000, least: int = 10_000
) -> DataFrame:
    """``rows`` left-joined to ``table``, which has one row for each key and in ``count`` its number of ``rows``.

    The rows of a key with over ``1 / share`` of them all (and over ``least``) are dealt out by ``spread_by``
    to several tasks, each with a copy of the table's row.  There can be at most ``share`` such keys.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    limit = max(total // share, least)
    copies = F.ceil(F.col(count) / limit).cast("int")
    frequent = table.where(F.col(count) > limit).select(*keys, copies.alias("_copies"))
    dealt = rows.join(F.broadcast(frequent), keys, "left").withColumn(
        _COPY, F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("_copies")).cast("int"), F.lit(0))
    )
    copied = table.withColumn(_COPY, F.explode(F.sequence(F.lit(0), copies - 1)))
    return dealt.drop("_copies").join(copied, [*keys, _COPY], "left").drop(_COPY)
