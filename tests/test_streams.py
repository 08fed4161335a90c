"""Stream jobs give the batch answer however the input is split into micro-batches, and survive a restart."""

import os
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.plans import reports
from campuslens.sources import ingest
from campuslens.streaming import jobs

from .conftest import data_dir


def _split_api_log(spark, parts=4):
    """Copy the API log into a folder of several files, so the file stream reads it in several batches."""
    folder = tempfile.mkdtemp(prefix="api-log-parts-")
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "api_log.parquet"))
    for i in range(parts):
        table.where(F.pmod(F.col("offset"), F.lit(parts)) == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_collector_batches_and_restart(spark):
    folder = _split_api_log(spark)
    schema = spark.read.parquet(os.path.join(data_dir("sf0.01"), "api_log.parquet")).schema
    work = tempfile.mkdtemp(prefix="collector-")
    # a second start from the same checkpoint finds nothing new and adds no rows
    jobs.collect_api_views(_stream_of(spark, folder, schema), f"{work}/out", f"{work}/checkpoint")
    jobs.collect_api_views(_stream_of(spark, folder, schema), f"{work}/out", f"{work}/checkpoint")
    got = spark.read.parquet(f"{work}/out/topic_views")
    calls = ingest.parse_api_log(spark.read.parquet(os.path.join(data_dir("sf0.01"), "api_log.parquet")))[0]
    expected = ingest.topic_views(calls)
    assert got.select("offset").distinct().count() == got.count()
    assert got.drop("batch_id").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.drop("batch_id")).count() == 0
    assert got.select("batch_id").distinct().count() > 1


def test_article_recommender_does_not_depend_on_batches(spark, monkeypatch):
    monkeypatch.setattr(jobs, "SUMMED_BATCHES", 2)
    folder = _split_api_log(spark)
    root = data_dir("sf0.01")
    schema = spark.read.parquet(os.path.join(root, "api_log.parquet")).schema
    work = tempfile.mkdtemp(prefix="recommender-")
    from campuslens.operators import recommend
    from campuslens.sources.tables import load

    jobs.run_recommender(
        _stream_of(spark, folder, schema),
        f"{work}/out",
        f"{work}/checkpoint",
        lambda: load(spark, root, "articles"),
        lambda: load(spark, root, "user_tags"),
        lambda: load(spark, root, "item_reads"),
        recommend.ARTICLE,
    )
    got = spark.read.parquet(f"{work}/out/audience").select("article_id", "user_id").distinct()
    expected = reports.article_audience(spark, root)
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_login_feed_matches_batch(spark):
    root = data_dir("odd")
    got = jobs.stream_login_locations(spark, root)
    expected = jobs.login_locations(spark.read.parquet(os.path.join(root, "login_logs.parquet")))
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_collector_restart_picks_up_new_input_without_duplicates(spark):
    """Half the input, a stop, then the rest (with a redelivered copy) arrives before the restart."""
    source = spark.read.parquet(os.path.join(data_dir("sf0.01"), "api_log.parquet"))
    folder = tempfile.mkdtemp(prefix="api-log-growing-")
    work = tempfile.mkdtemp(prefix="collector-restart-")
    source.where(F.col("offset") % 2 == 0).coalesce(1).write.parquet(os.path.join(folder, "first"))
    jobs.collect_api_views(_stream_of(spark, folder, source.schema), f"{work}/out", f"{work}/checkpoint")
    source.where(F.col("offset") % 2 == 1).coalesce(1).write.parquet(os.path.join(folder, "second"))
    source.where(F.col("offset") % 10 == 0).coalesce(1).write.parquet(os.path.join(folder, "redelivered"))
    jobs.collect_api_views(_stream_of(spark, folder, source.schema), f"{work}/out", f"{work}/checkpoint")
    got = spark.read.parquet(f"{work}/out/question_views").drop("batch_id")
    expected = ingest.question_views(ingest.parse_api_log(source)[0])
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_topic_recommender_does_not_depend_on_batches(spark):
    folder = _split_api_log(spark, parts=3)
    root = data_dir("sf0.01")
    schema = spark.read.parquet(os.path.join(root, "api_log.parquet")).schema
    work = tempfile.mkdtemp(prefix="topic-recommender-")
    from campuslens.operators import recommend
    from campuslens.sources.tables import load

    jobs.run_recommender(
        _stream_of(spark, folder, schema),
        f"{work}/out",
        f"{work}/checkpoint",
        lambda: load(spark, root, "topics"),
        lambda: load(spark, root, "user_tags"),
        lambda: load(spark, root, "item_reads"),
        recommend.TOPIC,
    )
    got = spark.read.parquet(f"{work}/out/audience").select("topic_id", "user_id").distinct()
    expected = reports.topic_audience(spark, root)
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_login_feed_from_raw_messages(spark):
    folder = tempfile.mkdtemp(prefix="login-messages-")
    # made-up launch messages for the test
    with open(os.path.join(folder, "batch1.txt"), "w") as f:
        f.write("u1,2024-01-28 08:00:01,iOS 10.2.1 iPhone 6s Plus 1.1.8,1080*1920,WIFI,P1,C1,A1,Main St,120.1,31.2\n")
        f.write("u2,2024-01-28 08:00:02,Android 7 X 1.0.0,720*1280,,P1,C1,A1,Main St,120.1,31.2\n")
    with open(os.path.join(folder, "batch2.txt"), "w") as f:
        f.write(" u3 ,2024-01-28 09:00:00,Android 7 X 1.0.0,720*1280,4G,P2,C2,A2,High St,121.0,30.0\n")
    work = tempfile.mkdtemp(prefix="login-feed-")
    messages = spark.readStream.option("maxFilesPerTrigger", 1).text(folder)
    jobs.start_login_message_feed(messages, f"{work}/out", f"{work}/checkpoint")
    got = sorted((r.user_id, r.city) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [("u1", "C1"), ("u3", "C2")]


def test_a_batch_reads_the_last_summary_and_the_batches_since(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "SUMMED_BATCHES", 3)
    path = str(tmp_path / "rows")
    for batch in range(8):
        earlier = jobs.written_before(spark, path, batch, "n long", DataFrame.distinct)
        assert earlier is None if batch == 0 else {r.n for r in earlier.collect()} == set(range(batch))
        if earlier is not None:
            assert len({os.path.dirname(f) for f in earlier.inputFiles()}) <= 3
        jobs._write_batch(spark.createDataFrame([(batch,), (batch,)], "n long"), batch, path)
