"""Remove passages of words that stand in an earlier document, by relative Lempel-Ziv parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import written
from campuslens.llm.hashing import run_hashes, word_hashes, words
from campuslens.llm.repeats import copied_runs, covered, documents, window_starts, with_runs

KEPT = "doc_id long, n_words long, n_removed long, n_factors long, kept_sha256 string"
GRAM = 12


def tokens(text: bytes) -> np.ndarray:
    return word_hashes(words(text))


def remove_copied_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """One row per document: its words, those removed, its long factors, and a digest of the words kept.

    All documents together are the reference, indexed by the anchors of their windows.  A document is
    parsed into factors: neighbouring runs of windows that the reference has in an earlier document join
    into one factor as far as they go.  Where a factor ends, its last windows reach into other text, so
    the windows there are looked up one by one.  Words in factors of `window` words or more are removed.
    Texts are judged as given, not by what is left of others.  Null and short texts lose nothing; a row
    with a null id is no reference and loses nothing; rows that repeat an id don't count as earlier.
    """
    rows = documents(docs, id_col, text_col)
    factors, boundaries = copied_runs(rows, tokens, window, GRAM)
    looked_up = with_runs(rows, boundaries).mapInArrow(
        _windows(window), "key long, doc_id long, start int, content long"
    )
    looked_up = written(looked_up)
    first = looked_up.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    at_boundaries = looked_up.join(first.where("first < last"), "content").where("doc_id > first")
    found = factors.select("key", "start", "count").union(at_boundaries.select("key", "start", F.lit(1)))
    gathered = found.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return rows.join(gathered, "key", "left").mapInArrow(_kept(window), KEPT)


def _windows(window: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc_id, text, runs in zip(
                *(batch[c].to_pylist() for c in ("key", "doc_id", "text", "runs")), strict=True
            ):
                starts = window_starts(runs)
                content = run_hashes(tokens(text), window)[starts].view(np.int64)
                owners = np.full(len(starts), key), np.full(len(starts), doc_id)
                columns = [pa.array(c) for c in (*owners, starts.astype(np.int32), content)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start", "content"])

    return look


def _kept(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in KEPT.split(", ")]
        for batch in batches:
            results = []
            for doc_id, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                split = words(text)
                gone = covered(len(split), runs, window)
                factors = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = b" ".join([w for w, g in zip(split, gone.tolist(), strict=True) if not g] if factors else split)
                results.append((doc_id, len(split), int(gone.sum()), factors, hashlib.sha256(kept).hexdigest()))
            types = [*[pa.int64()] * 4, pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*results, strict=True), types, strict=True)]
            if results:
                yield pa.RecordBatch.from_arrays(columns, names)

    return keep
