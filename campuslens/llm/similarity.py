"""Join documents whose sets of word n-grams overlap, pruning candidates by their MinHash values."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import texts, written
from campuslens.llm.hashing import run_hashes, word_hashes, words
from campuslens.llm.links import by_task, components, dealt, pairs_to_test, roots

BANDS, BAND_ROWS = 30, 6
STEP = 32
SKETCH = "doc_id long, class binary, bands array<long>"
LINKS = "id long, links long, root long"
MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 62, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of `size` consecutive words; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(words(text))
    return np.unique(run_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def minhash(items: np.ndarray) -> np.ndarray:
    """The least value of the items under each of the hash functions, in 32 bits."""
    least = np.full(len(MULTIPLIERS), np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(items), 256):
        np.minimum(least, (items[at : at + 256, None] * MULTIPLIERS).min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """How many of `compared` MinHash values must agree for a pair to stay a candidate.

    With m matches and a flat prior, the similarity exceeds the threshold with the probability that
    compared + 1 draws at the threshold succeed at most m times.  Below `tolerance` the pair is dropped.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-5,
    block_rows: int = 256,
) -> DataFrame:
    """One row per document: `doc_id`, `class_id` and `n_links`.

    n_links counts the other documents whose sets of `size`-word n-grams have a Jaccard similarity of at
    least `threshold`; class_id is the least doc_id that such links reach.  Documents with equal sets are
    compared once.  MinHash bands propose candidates, which meet a true pair at the threshold with a
    chance of over 99.9 %; the remaining values drop hopeless ones step by step; exact sets decide.
    Texts without a word (null ones too) link with nothing.  Rows that repeat an id count as documents of
    their own; rows with a null id link with nothing and keep a null class.
    """
    rows = texts(docs, id_col, text_col)
    sketches = written(rows.mapInArrow(_sketches(size), SKETCH))
    usable = sketches.where("class is not null and doc_id is not null")
    classes = usable.groupBy("class").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("weight"), F.first("bands").alias("bands")
    )
    classes = written(classes)
    entries = classes.select("id", F.posexplode("bands").alias("band", "value"))
    crowded = entries.groupBy("band", "value").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    met = entries.join(crowded.where("size > 1"), ["band", "value"]).where("id <> first").select("id", "first")
    # All pairs that share a band lie in one candidate group, whose size nothing bounds.
    joined = components(met, ("id", "first"))
    group = joined.union(joined.select("component", "component").distinct()).toDF("id", "group")
    group = group.join(group.groupBy("group").agg(F.count("*").alias("size")), "group")
    members = written(group.join(classes.select("id", "weight"), "id"))
    content = rows.withColumnRenamed("doc_id", "id").join(members, "id")
    # An id that repeats with other words keeps the text that its class stands for at the first of them.
    content = written(content.dropDuplicates(["id"]))
    tasks = dealt(content, ["group"], F.col("size"), block_rows).drop("size")
    links = written(by_task(tasks, ["group", "left", "right"], _linker(size, threshold, tolerance), LINKS))
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(links.select("id", "root").where("id <> root"), ("id", "root"))
    known = classes.select("class", "id", "weight").join(linked, "id", "left").join(reached, "id", "left")
    known = known.select(
        "class",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("class_id"),
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return (
        sketches.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class")).alias("class"))
        .join(known, "class", "left")
        .select("doc_id", own.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, bands = [], []
            for text in batch["text"]:
                items = shingles(text.as_py(), size)
                if not len(items):
                    names.append(None)
                    bands.append([])
                    continue
                names.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                values = minhash(items).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                bands.append(run_hashes(values.ravel(), BAND_ROWS)[::BAND_ROWS].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "class", "bands"],
            )

    return sketch


def shared_items(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray, width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of the sets `one` with the sets `two`, as a matrix.

    Items that stand in a single set can't be shared; the others become columns, `width` at a time.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    items, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = times > 1
    place = np.cumsum(common) - 1
    row, column = row[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(one), len(two)), np.float32)
    for start in range(0, int(common.sum()), width):
        begin, end = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[row[begin:end], column[begin:end] - start] = 1
        shared += present[one] @ present[two].T
    return shared


def _linker(size: int, threshold: float, tolerance: float):
    steps = range(STEP, len(MULTIPLIERS) + 1, STEP)
    needed = [(n, least_matches(n, threshold, tolerance)) for n in steps]

    def link(task: tuple, rows: pa.Table) -> pa.RecordBatch | None:
        _, left, right = task
        ids, weight = rows["id"].to_numpy(), rows["weight"].to_numpy()
        order = np.argsort(ids)
        ids, weight = ids[order], weight[order]
        sets = [shingles(rows["text"][int(i)].as_py(), size) for i in order]
        values = np.stack([minhash(s) for s in sets])
        one, two = pairs_to_test(rows["block"].to_numpy()[order], left, right)
        if not len(one) or not len(two):
            return None
        a, b = np.triu_indices(len(ids), 1) if left == right else (g.ravel() for g in np.meshgrid(one, two, indexing="ij"))
        matches = np.zeros(len(a), np.int64)
        for compared, least in needed:
            part = values[:, compared - STEP : compared]
            matches += (part[a] == part[b]).sum(1)
            a, b, matches = (x[matches >= least] for x in (a, b, matches))
        if not len(a):
            return None
        rest = np.unique(np.concatenate([a, b]))
        sets = [sets[i] for i in rest]
        left_rows, right_rows = np.unique(a), np.unique(b)
        shared = shared_items(sets, np.searchsorted(rest, left_rows), np.searchsorted(rest, right_rows))
        both = shared[np.searchsorted(left_rows, a), np.searchsorted(right_rows, b)]
        sizes = np.zeros(len(ids))
        sizes[rest] = [len(s) for s in sets]
        similar = both >= threshold * (sizes[a] + sizes[b] - both) - 1e-6
        a, b = a[similar], b[similar]
        if not len(a):
            return None
        links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
        linked = links > 0
        columns = ids[linked], links[linked].astype(np.int64), ids[roots(len(ids), a, b)][linked]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "root"])

    return link
