"""Compare rows within groups of any size, and join linked ids into components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import written


def dealt(rows: DataFrame, group: list[str], size: Column | int, block_rows: int) -> DataFrame:
    """Deal each group's rows out so that every pair of rows meets in exactly one small task.

    A group of `size` rows is cut into blocks of about `block_rows`.  Tasks are named by `group`, `left`
    and `right`, a pair of blocks; `block` is the row's own.  In a task with left = right all pairs count,
    in the others only those between the two blocks.
    """
    blocks = F.ceil((size if isinstance(size, Column) else F.lit(size)) / block_rows).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        rows.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", other)
        .withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def by_task(
    rows: DataFrame, names: list[str], work: Callable[[tuple, pa.Table], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply `work` to the rows of each task, reading a sorted partition as a stream.

    Many small tasks share the cost of one call from Spark, and only one task is held at a time.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if not table.num_rows:
                continue
            keys = np.column_stack([table[name].to_numpy() for name in names])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            if held and tuple(held[0][name][0].as_py() for name in names) != tuple(keys[0].tolist()):
                yield from done(pa.concat_tables(held))
                held = []
            for begin, end in zip(edges[:-2], edges[1:-1], strict=True):
                part = table.slice(begin, end - begin)
                yield from done(pa.concat_tables([*held, part]) if held else part)
                held = []
            held.append(table.slice(edges[-2]))
        if held:
            yield from done(pa.concat_tables(held))

    def done(task: pa.Table) -> Iterator[pa.RecordBatch]:
        result = work(tuple(task[name][0].as_py() for name in names), task)
        if result is not None:
            yield result

    return rows.repartition(*names).sortWithinPartitions(*names).mapInArrow(stream, schema)


def pairs_to_test(block: np.ndarray, left: int, right: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of a task's two sides."""
    if left == right:
        return np.arange(len(block)), np.arange(len(block))
    return np.flatnonzero(block == left), np.flatnonzero(block == right)


def roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to count - 1 with links between `a` and `b`: the least row of each one's component."""
    label = np.arange(count)
    while len(a):
        least = np.minimum(label[a], label[b])
        following = label.copy()
        np.minimum.at(following, a, least)
        np.minimum.at(following, b, least)
        following = following[following]
        if (following == label).all():
            break
        label = following
    return label


def components(edges: DataFrame, columns: Iterable[str] = ("a", "b")) -> DataFrame:
    """`id` and `component`, the least id that links reach, for every id with a smaller one in its component.

    Every round ties each id's neighbours to the least of them, first the larger ones and then the
    smaller ones, until nothing changes; the number of rounds grows with the logarithm of a component.
    """
    first, second = columns
    pairs = edges.select(
        F.greatest(first, second).alias("id"), F.least(first, second).alias("component")
    ).where("id > component")
    pairs = written(pairs.distinct())
    before = None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if mark == before:
            return pairs
        before = mark
        both = pairs.union(pairs.select("component", "id")).toDF("id", "near")
        least = both.groupBy("id").agg(F.least(F.min("near"), "id").alias("least"))
        larger = both.join(least, "id").where("near > id").select(F.col("near").alias("id"), F.col("least").alias("near"))
        larger = larger.distinct()
        least = larger.groupBy("id").agg(F.min("near").alias("least"))
        smaller = larger.join(least, "id").select(
            F.explode(F.array(F.struct("id", "least"), F.struct(F.col("near").alias("id"), "least"))).alias("e")
        )
        pairs = written(smaller.select("e.id", F.col("e.least").alias("component")).where("id > component").distinct())
