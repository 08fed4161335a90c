"""Find windows of tokens that an earlier document has too, at the cost of a few rows for each window.

A window's anchor is the least hash among its short runs of tokens, so equal windows have equal anchors
wherever they stand.  Neighbouring windows mostly share their anchor and travel as one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import texts, written
from campuslens.llm.hashing import mixed, run_hashes

RUNS = "key long, doc_id long, anchor long, content long, start int, count int"
Tokens = Callable[[bytes], np.ndarray]


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values, from minima of doubling width."""
    current, covered = values, 1
    while 2 * covered <= width:
        current, covered = np.minimum(current[:-covered], current[covered:]), 2 * covered
    rest = width - covered
    return np.minimum(current[: len(current) - rest], current[rest:]) if rest else current


def anchored_runs(tokens: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: anchor, hash of all their tokens, start and count."""
    whole = run_hashes(tokens, window)
    if not len(whole):
        return whole, whole, np.zeros(0, np.int32), np.zeros(0, np.int32)
    anchors = least_of_each(run_hashes(tokens, gram), window - gram + 1)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    ends = np.append(starts[1:], len(whole))
    if (ends - starts).max() > window:  # the first and last window of a run must cover all of it
        starts = np.unique(np.concatenate([np.arange(a, b, window) for a, b in zip(starts, ends, strict=True)]))
        ends = np.append(starts[1:], len(whole))
    count = ends - starts
    content = mixed(whole[starts] + mixed(whole[ends - 1]) + count.astype(np.uint64))
    return anchors[starts], content, starts.astype(np.int32), count.astype(np.int32)


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`doc_id`, `text` and `key`, which tells apart rows that share an id but not the text."""
    return texts(docs, id_col, text_col).withColumn("key", F.xxhash64("doc_id", "text"))


def copied_runs(rows: DataFrame, tokens: Tokens, window: int, gram: int) -> tuple[DataFrame, DataFrame]:
    """Runs copied whole from an earlier document, and first occurrences whose windows need a closer look.

    Both have `key`, `doc_id`, `start` and `count`.  The second are runs of which other documents have the
    anchor, but in other surroundings: some of their windows may still be equal.
    """
    runs = written(rows.where("doc_id is not null").mapInArrow(_extractor(tokens, window, gram), RUNS))
    shared = runs.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    near = written(runs.join(shared.where("low < high").select("anchor"), "anchor"))
    first = near.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"))
    varied = first.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    marked = near.join(first, ["anchor", "content"])
    columns = ["key", "doc_id", "start", "count"]
    open_runs = marked.where("doc_id = first").join(varied, "anchor", "left_semi")
    return marked.where("doc_id > first").select(*columns), open_runs.select(*columns)


def _extractor(tokens: Tokens, window: int, gram: int):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RUNS.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [anchored_runs(tokens(t), window, gram) for t in part["text"].to_pylist()]
                sizes = [len(f[0]) for f in found]
                owners = [np.repeat(part[c].to_numpy(), sizes) for c in ("key", "doc_id")]
                anchor, content, start, count = (np.concatenate(c) for c in zip(*found, strict=True))
                columns = [*owners, anchor.view(np.int64), content.view(np.int64), start, count]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return extract


def with_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """`rows` that have any of `runs`, with them as an array column `runs`."""
    gathered = runs.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return rows.join(gathered, "key")


def window_starts(runs: list[dict]) -> np.ndarray:
    """All windows of the runs, each once."""
    spans = [np.arange(r["start"], r["start"] + r["count"]) for r in runs]
    return np.unique(np.concatenate(spans)) if spans else np.zeros(0, np.int64)


def covered(size: int, runs: list[dict] | None, window: int) -> np.ndarray:
    """Which of `size` tokens lie in a window of the runs."""
    change = np.zeros(size + 1, np.int64)
    for run in runs or []:
        change[run["start"]] += 1
        change[run["start"] + run["count"] + window - 1] -= 1
    return np.cumsum(change[:-1]) > 0
