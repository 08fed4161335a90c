"""Helpers shared by the corpus operators: text input, written intermediate tables and span text."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.sources.sinks import shared_dir


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only `doc_id` and `text` (UTF-8 bytes; a null text is empty), whatever else `docs` carries."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )


def written(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet in the shared folder of `spark.checkpoint.dir` and read back.

    Later reads start from the files, so a lost executor costs no recomputation.  The folder's own
    retention removes the files.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`work` for a Python worker, which afterwards returns the memory that it freed to the system.

    Workers live on between tasks, and otherwise the C library keeps what models and caches took, and Arrow
    what batches took.
    """

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
            trim(0)

    return run


def remainder(id_col: str | Column, divisor: int) -> Column:
    """Stable fold of a document: the CRC-32 of its id's decimal text modulo `divisor`."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(column.cast("string").cast("binary")) % divisor


NAMED_SPANS = "array<struct<start: int, order: int, kind: string, end: int>>"


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells rows apart that share an id; rows equal in id and text share all results anyway."""
    return F.xxhash64(F.col(id_col), F.col(text_col))
