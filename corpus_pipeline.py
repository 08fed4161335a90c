"""Prepare a table of documents for language-model training, one stage after another.

`python corpus_pipeline.py FOLDER OUTPUT` reads `FOLDER/documents.parquet` and writes the packed sequences.
The session needs `spark.checkpoint.dir`, a folder that all executors share.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm import decontamination, jobs, language, packing, personal, similarity
from campuslens.llm.common import written


BATCH_TEXTS = 500
BATCH_BYTES = 4 << 20
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Make the session hand texts to Python workers BATCH_TEXTS or BATCH_BYTES at a time, also after `stage` returns.

    Spark and the worker each hold a batch more than once, and thousands of whole texts fill an executor.
    The setting stays, since the stage's result is computed only when it is written.
    """

    @wraps(stage)
    def started(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)

    return started


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; texts without a letter have none and go."""
    found = language.identify(docs, language.train(docs), into="_language")
    return found.where(~F.col("_language.rejected")).drop("_language")


@in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    found = similarity.similar_documents(docs)
    others = written(found.where("doc_id <> class_id").select("doc_id").distinct())
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), into="_leaks")
    return found.where(F.size("_leaks") == 0).drop("_leaks")


@in_small_batches
def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    changed = personal.redact(docs)
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
