"""Choose documents that resemble a target collection, by importance resampling on hashed word runs.

Features of a text are its runs of one to three words, each hashed to a bucket.  Lines cut texts into segments that
corpora repeat a lot: the features of each distinct line are computed once and counted as often as the line
occurs, and only the runs that cross a line's end are taken from the documents themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import texts, written
from campuslens.operators.spread import lookup, numbered

BUCKETS = 10_000
LONGEST = 3

# Bytes outside words become blanks: words are digits, letters and everything beyond ASCII.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

Features = Callable[[bytes], list[int]]


def words(text: bytes) -> list[bytes]:
    return text.lower().translate(_WORDS).split()


def _runs(before: list[bytes], after: list[bytes]) -> Iterator[int]:
    """Hashes of runs that start in `before` and end in `after`."""
    for at in range(len(before)):
        run = crc32(b" ".join(before[at:]))
        for word in after[: LONGEST - len(before) + at]:
            run = crc32(b" " + word, run)
            yield run


def line_features(line: bytes) -> list[int]:
    """Buckets of all runs within a line (or any text), repeats included."""
    found = words(line)
    buckets = []
    last = before_last = None
    for word in found:
        joined = b" " + word
        single = crc32(word)
        buckets.append(single % BUCKETS)
        pair = None
        if last is not None:
            pair = crc32(joined, last)
            buckets.append(pair % BUCKETS)
            if before_last is not None:
                buckets.append(crc32(joined, before_last) % BUCKETS)
        last, before_last = single, pair
    return buckets


def crossing_features(text: bytes) -> list[int]:
    """Buckets of the runs in a text that reach over the end of a line."""
    buckets, before = [], []
    keep = LONGEST - 1
    for line in text.split(b"\n"):
        found = words(line)
        if found:
            buckets += [run % BUCKETS for run in _runs(before, found[:keep])]
            before = (before + found[-keep:])[-keep:]
    return buckets


def _bucket_counts(rows: DataFrame, features: Features) -> DataFrame:
    """How often each bucket occurs in the binary column `text`, each row counting `n` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            found = [np.array(features(text.as_py()), np.int32) for text in batch["text"]]
            times = np.repeat(batch["n"].to_numpy(), [len(buckets) for buckets in found])
            if len(times):
                totals += np.bincount(np.concatenate(found), times, BUCKETS).astype(np.int64)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["bucket", "n"])

    return rows.select("text", "n").mapInArrow(count, "bucket long, n long")


def _collected(counts: DataFrame) -> np.ndarray:
    """Counts by bucket; at most BUCKETS rows reach the driver."""
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log-likelihood ratio that one occurrence of each bucket speaks for the target."""
    s, t = float(source.sum()), float(target.sum())
    ratios = ((target + 1.0) * (s + BUCKETS)) / ((source + 1.0) * (t + BUCKETS))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weighed(rows: DataFrame, features: Features, gain: np.ndarray) -> DataFrame:
    """`rows` with the number of features of `text` and the sum of their gains in place of the text."""
    kept = [field for field in rows.schema.fields if field.name != "text"]
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()) for text in batch["text"]]
            weights = [int(gain[buckets].sum()) if buckets else 0 for buckets in found]
            yield pa.RecordBatch.from_arrays(
                [batch[field.name] for field in kept]
                + [pa.array([len(buckets) for buckets in found], pa.int64()), pa.array(weights, pa.int64())],
                names=[*(field.name for field in kept), "n_features", "weight"],
            )

    return rows.mapInArrow(weigh, f"{schema}, n_features long, weight long")


def _fingerprint(column: str, name: str) -> list[Column]:
    """128 bits that tell contents apart."""
    data = F.col(column).cast("binary")
    return [F.xxhash64(data).alias(f"{name}_a"), F.xxhash64(F.lit(name), data).alias(f"{name}_b")]


def document_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `n_features` and `weight`, the gains of all features, for each row of `docs`."""
    source = texts(docs, id_col, text_col).select("doc_id", *_fingerprint("text", "doc"), "text")
    occurring = source.withColumn("line", F.explode(F.split(F.col("text").cast("string"), "\n"))).where("line <> ''")
    lines = written(occurring.groupBy(F.col("line").cast("binary").alias("text")).agg(F.count(F.lit(1)).alias("n")))
    once = F.lit(1).cast("long").alias("n")
    wanted = target.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"), once)
    gain = gains(
        _collected(
            _bucket_counts(lines, line_features).unionByName(
                _bucket_counts(source.select("text", once), crossing_features)
            )
        ),
        _collected(_bucket_counts(wanted, line_features)),
    )
    weights = written(_weighed(lines.select(*_fingerprint("text", "line"), "n", "text"), line_features, gain))
    keys = ["line_a", "line_b"]
    placed = occurring.select("doc_id", "doc_a", "doc_b", *_fingerprint("line", "line"))
    within = lookup(placed, weights, keys, "n", spread_by="doc_a").drop(*keys, "n").withColumn("copies", F.lit(0))
    across = _weighed(source, crossing_features, gain).withColumn("copies", F.lit(1))
    # Repeated rows are added up together; each then gets its share and a row of its own.
    sums = [F.sum(c).alias(c) for c in ("n_features", "weight", "copies")]
    whole = within.unionByName(across).groupBy("doc_id", "doc_a", "doc_b").agg(*sums)
    return whole.select(
        "doc_id",
        F.expr("n_features div copies").alias("n_features"),
        F.expr("weight div copies").alias("weight"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, likelier the more they resemble `target`.

    One row per row of `docs`: `doc_id`, `n_features`, `weight`, `score` (the weight plus Gumbel noise that depends
    on seed and id alone, which makes the highest scores a draw without replacement) and `rank`, null unless drawn.
    Ties go to the smaller id.  A null text is empty and never drawn; repeated rows each count; an empty table gives
    no rows, an empty target leaves the choice to the corpus' own rarities; a text may consist of one long line;
    other columns are left out.
    """
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000.0 * F.log(-F.log(uniform)))
    # A text of w words has 3w - 3 runs of one to three words, or w if that is less than two.
    n_words = F.when(F.col("n_features") > 1, F.expr("n_features div 3 + 1")).otherwise(F.col("n_features"))
    scored = (
        document_weights(docs, target, id_col, text_col)
        .withColumn("score", F.col("weight") + noise)
        .withColumn("eligible", n_words >= least_words)
    )
    placed = numbered(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], into="rank")
    drawn = placed.where("eligible").count() * percent // 100
    return placed.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )
