"""Link embeddings of high cosine similarity through binary codes in multi-index Hamming tables."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import written
from campuslens.llm.links import by_task, components, dealt, pairs_to_test, roots

LINKS = "id long, links long, root long"


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Iterative quantisation: a rotation that brings the vectors close to the corners of a cube.

    Each round takes the signs of the rotated vectors as codes, then the best rotation onto them.
    """
    dims = sample.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    for _ in range(rounds if len(sample) else 0):
        codes = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ codes)
        rotation = left @ right
    return rotation


def table_plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits of a table's key and number of tables.

    A key of log2(rows) bits leaves about one unrelated vector in a bucket.  A bit of two vectors at the
    threshold differs with probability angle / pi; enough tables bring the chance of one equal key to `recall`.
    """
    bits = min(max(math.ceil(math.log2(max(rows, 2))), 8), 30)
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.97,
    sample_rows: int = 10_000,
    block_rows: int = 1_000,
) -> DataFrame:
    """One row per vector: `vec_id`, `n_links`, `component_id` and `kept`.

    n_links counts the other rows with a cosine of at least `threshold` among those that share a table
    key; component_id is the least id that links reach.  The rotations are learnt from at most about
    `sample_rows` vectors; all vectors are indexed.  Vectors that are null, empty, zero or not finite
    link with nothing.  Vectors are compared with those of their own length, each length in an index of its
    own.  Repeated rows link with each other.  A row with a null id counts as linked for others but has no
    component of its own.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = length.isNotNull() & (length > 0) & ~F.isnan(length) & (length < float("inf"))
    # Equal vectors are compared once and counted as many times as they occur.
    rows = rows.withColumn("same", F.when(usable, F.struct(F.xxhash64("v"), F.xxhash64(F.lit(1), "v"))))
    classes = written(
        rows.where("same is not null")
        .groupBy("same")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("v").alias("v"))
        .where("id is not null")
    )
    sizes = classes.groupBy(F.size("v").alias("dims")).count().where("count > 1").orderBy("dims").collect()
    links = vectors.sparkSession.createDataFrame([], LINKS)
    for dims, count in sizes:
        alike = classes.where(F.size("v") == dims)
        links = links.unionByName(_links(alike, dims, count, threshold, recall, sample_rows, block_rows))
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(links.select("id", "root").where("id <> root"), ("id", "root"))
    known = classes.select("same", "id", "weight").join(linked, "id", "left").join(joined, "id", "left")
    known = known.select(
        "same",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    result = rows.select("vec_id", "same").join(known, "same", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _links(
    classes: DataFrame, dims: int, count: int, threshold: float, recall: float, sample_rows: int, block_rows: int
) -> DataFrame:
    """Links among `count` distinct vectors of length `dims`."""
    bits, tables = table_plan(count, threshold, recall)
    share = max(1, count // sample_rows)
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("v").toPandas()["v"]
    sample = _units(np.stack(sample.to_numpy()) if len(sample) else np.zeros((0, dims)))
    rotations = np.hstack([learn_rotation(sample, seed) for seed in range(math.ceil(bits * tables / dims))])
    rotations = rotations[:, : bits * tables]
    kind = classes.schema["v"].dataType.simpleString()
    keys = written(classes.mapInArrow(_coder(rotations, bits), f"id long, weight long, v {kind}, keys array<int>"))
    entries = keys.select("id", F.posexplode("keys").alias("table", "key"))
    crowded = entries.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
    met = entries.join(crowded, ["table", "key"]).join(keys, "id")
    tasks = dealt(met, ["table", "key"], F.col("size"), block_rows).drop("size")
    return written(by_task(tasks, ["table", "key", "left", "right"], _linker(threshold), LINKS))


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    vectors = vectors / np.where(largest > 0, largest, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    return values.astype(np.float64) if values.dtype == np.float32 else values


def _coder(rotations: np.ndarray, bits: int):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = 1 << np.arange(bits, dtype=np.int32)
        for batch in batches:
            if batch.num_rows:
                signs = _units(_matrix(batch["v"])) @ rotations >= 0
                keys = signs.reshape(batch.num_rows, -1, bits) @ places
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["weight"], batch["v"], pa.array(list(keys), pa.list_(pa.int32()))],
                    ["id", "weight", "v", "keys"],
                )

    return coded


def _linker(threshold: float):
    def link(task: tuple, rows: pa.Table) -> pa.RecordBatch | None:
        table, _, left, right = task
        ids, weight = rows["id"].to_numpy(), rows["weight"].to_numpy()
        order = np.argsort(ids)
        ids, weight = ids[order], weight[order]
        units, keys = _units(_matrix(rows["v"]))[order], _matrix(rows["keys"])[order]
        one, two = pairs_to_test(rows["block"].to_numpy()[order], left, right)
        a, b = np.nonzero(units[one] @ units[two].T >= threshold)
        a, b = one[a], two[b]
        # A pair belongs to the first table in which its keys agree, and counts once.
        new = (a < b) if left == right else np.ones(len(a), bool)
        for earlier in range(table):
            new &= keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
        if not len(a):
            return None
        links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
        linked = links > 0
        columns = ids[linked], links[linked].astype(np.int64), ids[roots(len(ids), a, b)][linked]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "root"])

    return link
