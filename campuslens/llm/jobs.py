"""The corpus operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm import (
    archives,
    decontamination,
    embeddings,
    factors,
    language,
    packing,
    personal,
    resampling,
    scoring,
    secrets,
    similarity,
    suffixes,
)
from campuslens.llm.common import remainder, span_text
from campuslens.sources.sinks import new_work_dir


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path())


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans.

    A scheduled run names the folder `ledger`, in which what was scanned stays for the next one.
    """
    docs = _table(spark, folder, "documents")
    found = secrets.scan_and_store(docs, ledger) if ledger else secrets.scan_versions(docs)
    kinds = ("assign", "access", "hex")
    base = F.filter("findings", lambda f: f["order"] < len(kinds))
    return found.select(
        "doc_id",
        *[F.size(F.filter("findings", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("findings")).alias("spans"),
    )


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of known formats, and all spans."""
    found = personal.find(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[F.size(F.filter("base", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS],
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.95."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model learnt outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 1
    return scoring.score(docs, ~held_out).withColumn("held_out", held_out)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document at a Jaccard similarity of 0.8 on five-word runs."""
    return similarity.similar_documents(_table(spark, folder, "documents"))


def documents_without_copied_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return suffixes.remove_copied_strings(_table(spark, folder, "documents"))


def documents_without_copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return factors.remove_copied_passages(_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of 5 % that resembles the benchmark."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive all pages in `out` (a new work folder by default) and list the records that the archives hold."""
    written = archives.write_archives(_table(spark, folder, "pages"), out or new_work_dir(spark, "archived_pages"))
    return archives.read_archives(written, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset"
    )
