"""Structured Streaming jobs: the live login feed, API collectors and recommenders.

Sources are either a message topic (``kafka_messages``) or a table folder
read as a file stream (``table_stream``), which is how the jobs are tested.
Every job writes through a checkpoint, so a restart resumes where it stopped.

API records can be delivered more than once with the same offset.  Streaming
state keeps the offsets of the last days and lets each record through once.
Every micro-batch writes its own ``batch_id`` partition, so a replayed batch
replaces its own output.

The recommenders run the batch operators of ``campuslens.operators.recommend``
on each micro-batch.  A batch sees the stored profile plus the interest rows
of earlier batches, which are summed up now and then so that it reads few files; the set of recommended ``(item, user)`` pairs does not
depend on where batch boundaries fall.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.operators import recommend
from campuslens.sources import ingest
from campuslens.sources.lines import parse_login_messages
from campuslens.sources.sinks import is_file, new_work_dir, path_exists, replace_day, write_partitions
from campuslens.sources.tables import load, table_path

# --- sources ------------------------------------------------------------------


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the folder as a file stream with the batch table's schema."""
    path = table_path(root, name)
    reader = spark.readStream.schema(load(spark, root, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def kafka_messages(
    spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None, **options
) -> DataFrame:
    """Messages of a topic from the latest offset, as topic_records gives them."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return topic_records(reader.options(**options).load())


def topic_records(messages: DataFrame) -> DataFrame:
    """Topic messages as ``(offset, partition, received_at, value)``.

    A topic numbers the messages of each partition anew, while the jobs downstream take equal offsets for
    copies.  The partition therefore fills the last 16 bits of the offset, which keeps the order too.
    """
    return messages.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("offset"),
        "partition",
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


def run_to_completion(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a stream writer; with ``available_now`` process what is there and return."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=processing_time or "2 seconds").start()
    return query


# --- login feed ---------------------------------------------------------------

# Leading and trailing characters up to U+0020, which a trimmed id drops.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def login_locations(logins: DataFrame) -> DataFrame:
    """Valid launches with their place: a network and a city that is not blank, ``null`` or garbled."""
    valid = (
        F.col("device_network").isNotNull()
        & (F.col("device_network") != "")
        & F.col("city").isNotNull()
        & ~F.col("city").isin("", "null")
        & ~F.col("city").contains("�")
    )
    return logins.where(valid).select(
        F.regexp_replace("user_id", _EDGE_CONTROL, "").alias("user_id"),
        "login_time",
        "province",
        "city",
        "area",
        "street",
        "lng",
        "lat",
    )


def start_login_locations(logins: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    writer = (
        login_locations(logins)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_to_completion(writer, available_now)


def start_login_message_feed(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """The login feed from raw launch messages (one or more comma-separated lines each)."""
    valid, _ = parse_login_messages(messages)
    writer = (
        valid.select("user_id", "login_time", "province", "city", "area", "street", "lng", "lat")
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_to_completion(writer, available_now)


# --- API collectors -----------------------------------------------------------


# How long after a record's arrival its copies are recognised.
COPIES_WITHIN = "7 days"


def first_deliveries(messages: DataFrame, within: str = COPIES_WITHIN) -> DataFrame:
    """Each record of a stream once, by offset.

    The state is bounded by the time of arrival, not by that of the record, so late records are never dropped.
    """
    arrived = messages.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", within)
    return arrived.dropDuplicatesWithinWatermark(["offset"]).drop("_arrived")


# Batches after which what the earlier ones wrote is summed up in one table.
SUMMED_BATCHES = 20


def written_before(spark: SparkSession, path: str, batch_id: int, schema: str, summed_up) -> DataFrame | None:
    """What earlier batches wrote to ``path``: the last summary and the batches since, never more.

    Summaries are made at fixed batches from the summary before, so a replayed batch reads and writes the same.
    """
    last = batch_id - batch_id % SUMMED_BATCHES

    def read(summary: int, end: int) -> DataFrame | None:
        folders = [f"{path}_summary/before={summary}", *(f"{path}/batch_id={n}" for n in range(summary, end))]
        found = [folder for folder in folders if path_exists(spark, folder)]
        return spark.read.schema(schema).parquet(*found) if found else None

    if last == batch_id and batch_id > 0:
        rows = read(last - SUMMED_BATCHES, last)
        if rows is not None:
            summed_up(rows).write.mode("overwrite").parquet(f"{path}_summary/before={last}")
    return read(last, batch_id)


def _write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    write_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])


def collect_api_views(messages: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """One read of the API stream feeding both the topic-view and the question-view tables."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        calls = ingest.parse_api_log(batch, dedupe=False)[0].persist()
        _write_batch(ingest.topic_views(calls), batch_id, f"{store}/topic_views")
        _write_batch(ingest.question_views(calls), batch_id, f"{store}/question_views")
        calls.unpersist()

    writer = first_deliveries(messages).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


# --- recommenders -------------------------------------------------------------


def recommend_batch(
    calls: DataFrame,
    batch_id: int,
    store: str,
    catalogue: DataFrame,
    profile: DataFrame,
    reads: DataFrame,
    kind: recommend.ItemKind,
) -> None:
    """Run interests, candidates and publishing for one micro-batch of parsed calls."""
    spark = calls.sparkSession
    interests_path, items_path, audience_path = (f"{store}/{n}" for n in ("interests", "items", "audience"))
    if kind is recommend.ARTICLE:
        interests = recommend.interests_from(
            ingest.article_reads(calls), catalogue, kind, "item_id", "call_time"
        )
    else:
        views = ingest.topic_views(calls).where(F.col("view_time").isNotNull())
        interests = recommend.interests_from(views, catalogue, kind, "topic_id", "view_time")
    interests = interests.persist()
    stored = profile.select("user_id", "tag", "tag_kind", "update_time")
    earlier = written_before(
        spark, interests_path, batch_id, "user_id string, tag string, event_time timestamp_ntz", DataFrame.distinct
    )
    if earlier is not None:
        stored = stored.unionByName(
            earlier.select("user_id", "tag", F.lit(kind.name).alias("tag_kind"), F.col("event_time").alias("update_time"))
        )
    # only the batch's (user, tag) pairs need their earlier interest, so the
    # growing profile is cut down to them before the time-ordered window
    stored = stored.join(interests.select("user_id", "tag").distinct(), ["user_id", "tag"], "left_semi")
    published = written_before(
        spark,
        items_path,
        batch_id,
        f"{kind.id_col} long, item_time timestamp_ntz",
        lambda rows: rows.groupBy(kind.id_col).agg(F.max("item_time").alias("item_time")),
    )
    found = recommend.candidate_ranges(interests, stored, catalogue, reads, kind)
    items, audience = recommend.publish_ranges(found, kind, published)
    _write_batch(interests, batch_id, interests_path)
    _write_batch(items, batch_id, items_path)
    # by far the most rows, which are written where they arise
    replace_day(audience, audience_path, "batch_id", batch_id, [])
    interests.unpersist()


def run_recommender(
    messages: DataFrame,
    store: str,
    checkpoint: str,
    catalogue_loader,
    profile_loader,
    reads_loader,
    kind: recommend.ItemKind,
    available_now: bool = True,
):
    """Recommend per micro-batch; the catalogue, profile and reads are read afresh for each batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        calls = ingest.parse_api_log(batch, dedupe=False)[0]
        recommend_batch(calls, batch_id, store, catalogue_loader(), profile_loader(), reads_loader(), kind)

    writer = first_deliveries(messages).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


# --- jobs over a table folder -------------------------------------------------


def stream_login_locations(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Run the login feed over the folder's launches and return everything it appended."""
    work = new_work_dir(spark, "login_locations")
    start_login_locations(table_stream(spark, root, "login_logs"), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def _collect(spark: SparkSession, root: str) -> str:
    work = new_work_dir(spark, "api_collector")
    collect_api_views(table_stream(spark, root, "api_log"), f"{work}/out", f"{work}/checkpoint")
    return f"{work}/out"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def stream_topic_views(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    out = _collect(spark, root)
    return _read_or_empty(
        spark, f"{out}/topic_views", "offset bigint, user_id string, topic_id string, view_time timestamp_ntz"
    ).select("offset", "user_id", "topic_id", "view_time")


def stream_question_views(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    out = _collect(spark, root)
    return _read_or_empty(
        spark, f"{out}/question_views", "offset bigint, user_id string, question_id string, view_time timestamp_ntz"
    ).select("offset", "user_id", "question_id", "view_time")


def api_log_collector(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Both collector outputs of one stream read, told apart by ``kind``."""
    out = _collect(spark, root)
    topics = _read_or_empty(
        spark, f"{out}/topic_views", "offset bigint, user_id string, topic_id string, view_time timestamp_ntz"
    ).select("offset", F.lit("topic").alias("kind"), "user_id", F.col("topic_id").alias("item_id"), F.col("view_time").alias("event_time"))
    questions = _read_or_empty(
        spark, f"{out}/question_views", "offset bigint, user_id string, question_id string, view_time timestamp_ntz"
    ).select(
        "offset", F.lit("question").alias("kind"), "user_id", F.col("question_id").alias("item_id"), F.col("view_time").alias("event_time")
    )
    return topics.unionByName(questions)


def _recommend_over_folder(spark: SparkSession, root: str, kind: recommend.ItemKind) -> str:
    work = new_work_dir(spark, f"{kind.name}_recommender")
    catalogue = "articles" if kind is recommend.ARTICLE else "topics"
    run_recommender(
        table_stream(spark, root, "api_log"),
        f"{work}/out",
        f"{work}/checkpoint",
        lambda: load(spark, root, catalogue),
        lambda: load(spark, root, "user_tags"),
        lambda: load(spark, root, "item_reads"),
        kind,
    )
    return f"{work}/out"


def _recommended(spark: SparkSession, root: str, kind: recommend.ItemKind) -> DataFrame:
    """The distinct audience over the whole stream; a batch writes each pair once, so only several can repeat one."""
    path = f"{_recommend_over_folder(spark, root, kind)}/audience"
    rows = _read_or_empty(spark, path, f"{kind.id_col} bigint, user_id string, batch_id int")
    several = rows.select("batch_id").distinct().count() > 1
    pairs = rows.select(kind.id_col, "user_id")
    return pairs.distinct() if several else pairs


def stream_article_recommendations(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The distinct ``(article_id, user_id)`` audience recommended over the whole stream."""
    return _recommended(spark, root, recommend.ARTICLE)


def stream_topic_recommendations(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The distinct ``(topic_id, user_id)`` audience recommended over the whole stream."""
    return _recommended(spark, root, recommend.TOPIC)
