"""Tag-based recommendations of articles and discussion topics.

Every read of an item turns into interest rows ``(user, tag, level 1)``, one per
tag of the item.  An interest row at time ``t`` is *new* when the user showed
no earlier interest in the tag (in this input or in the stored profile), and
*known* otherwise, with ``p`` the latest earlier interest.  Candidates are
catalogue items whose whole tag text contains the tag as a substring (so
``art`` matches ``party``), created in the allowed time range, and not already
read by the user.

The substring match is an equi-join: each catalogue item is indexed under every
catalogue tag that its tag text contains, and interest rows join that index on the
tag.  An Aho-Corasick automaton finds all tags of a text in one pass, so the work
follows the length of the texts and the number of matches.

Item rows are published with a one-day suppression: per item, a candidate time
publishes unless the item was published after midnight of the day before.  Only
the first candidate of a day can publish, so the rule is a fold over the item's
candidate days (bounded by the calendar), run inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions.dates import wall_micros
from campuslens.operators.matching import (
    Ranges,
    all_matches,
    first_matches,
    items_by_user,
    matches_by_tag,
    matches_with,
    ranges,
    stored,
)
from campuslens.sources.ingest import article_reads, topic_views
from campuslens.sources.sinks import new_work_dir

RECENT_DAYS = 50


@dataclass(frozen=True)
class ItemKind:
    """How one kind of catalogue item is tagged and matched."""

    name: str  # tag_kind / item_kind value in the profile and read tables
    id_col: str
    text_col: str  # the tag text that tags are matched against
    separator: str  # separator of the tags inside the text
    recent_inclusive: bool  # a new tag admits items created at (True) or only after (False) the cut-off
    known_tag_age_limit: bool  # whether known tags also apply the recent cut-off


ARTICLE = ItemKind("article", "article_id", "tags", ";", False, True)
TOPIC = ItemKind("topic", "topic_id", "group_keywords", " ", True, False)


def split_tags(text: Column, separator: str) -> Column:
    """Distinct non-empty pieces of a tag text, verbatim; empty array for null."""
    pieces = F.split(F.coalesce(text, F.lit("")), separator, -1)
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def interests_from(events: DataFrame, catalogue: DataFrame, kind: ItemKind, item_key: str, time_col: str) -> DataFrame:
    """``(offset, user_id, tag, level, event_time)``: one row per event and tag of its item."""
    items = catalogue.select(F.col(kind.id_col).cast("string").alias(item_key), F.col(kind.text_col).alias("_text"))
    return (
        events.join(items, item_key, "inner")
        .select("offset", "user_id", F.explode(split_tags(F.col("_text"), kind.separator)).alias("tag"), time_col)
        .select("offset", "user_id", "tag", F.lit(1).alias("level"), F.col(time_col).alias("event_time"))
    )


def article_interests(calls: DataFrame, articles: DataFrame) -> DataFrame:
    return interests_from(article_reads(calls), articles, ARTICLE, "item_id", "call_time")


def topic_interests(calls: DataFrame, topics: DataFrame) -> DataFrame:
    views = topic_views(calls).where(F.col("view_time").isNotNull())
    return interests_from(views, topics, TOPIC, "topic_id", "view_time")


def item_openings(calls: DataFrame, catalogue: DataFrame, kind: ItemKind) -> DataFrame:
    """``(user_id, item_id, event_time)``: each time a user opened an item of the catalogue, tagged or not."""
    if kind is ARTICLE:
        events = article_reads(calls).select("user_id", F.col("item_id").alias("_id"), F.col("call_time").alias("event_time"))
    else:
        views = topic_views(calls).where(F.col("view_time").isNotNull())
        events = views.select("user_id", F.col("topic_id").alias("_id"), F.col("view_time").alias("event_time"))
    items = catalogue.select(F.col(kind.id_col).alias("item_id"), F.col(kind.id_col).cast("string").alias("_id"))
    return events.join(items, "_id", "inner").select("user_id", "item_id", "event_time")


def with_previous_interest(interests: DataFrame, profile: DataFrame, kind: ItemKind) -> DataFrame:
    """Add ``previous``: the latest interest of the user in the tag strictly before ``event_time``.

    Earlier interest comes from the other interest rows and from the stored
    profile (``user_tags`` rows of this kind with an update time), put in one
    time line per ``(user, tag)``.  The line is split by day so that a very
    active user and tag never land in one task: a range window inside each day
    gives the latest earlier time of that day, and a window over the small
    per-day maxima carries the latest time of all earlier days.
    """
    stored = profile.where(
        (F.col("tag_kind") == kind.name) & F.col("update_time").isNotNull() & F.col("tag").isNotNull()
    ).select("user_id", "tag", F.col("update_time").alias("event_time"), F.lit(False).alias("_event"))
    events = interests.select("user_id", "tag", "event_time", F.lit(True).alias("_event"))
    line = events.unionByName(stored).withColumn("_day", F.to_date("event_time"))
    same_day = (
        Window.partitionBy("user_id", "tag", "_day")
        .orderBy(wall_micros("event_time"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    earlier_days = Window.partitionBy("user_id", "tag").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        line.groupBy("user_id", "tag", "_day")
        .agg(F.max("event_time").alias("_day_max"))
        .select("user_id", "tag", "_day", F.max("_day_max").over(earlier_days).alias("_before"))
    )
    return (
        line.withColumn("_within", F.max("event_time").over(same_day))
        .where(F.col("_event"))
        .join(carried, ["user_id", "tag", "_day"], "inner")
        .select("user_id", "tag", "event_time", F.greatest("_within", "_before").alias("previous"))
    )


def tag_index(catalogue: DataFrame, kind: ItemKind) -> DataFrame:
    """``(tag, item_id, created_at)`` for every tag of the catalogue and each item whose tag text contains it.

    Interests come from the tags of catalogue items, so no other text can match.  All tags are looked for at once
    in one pass over each text.  The tags of the catalogue, which doesn't grow with the event data, go to every task.
    """
    text = F.col(kind.text_col)
    known = catalogue.select(F.explode(split_tags(text, kind.separator)).alias("tag")).distinct()
    tags = [row["tag"] for row in known.collect()]
    items = catalogue.where(text.isNotNull()).select(text.alias("text"), F.col(kind.id_col).alias("item_id"), "created_at")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for tag in tags:
            automaton.add_word(tag, tag)
        automaton.make_automaton()
        for batch in batches:
            found = [
                (tag, row)
                for row, text in enumerate(batch["text"].to_pylist())
                for tag in {tag for _, tag in automaton.iter(text)}
            ]
            matched = batch.select(["item_id", "created_at"]).take(pa.array([row for _, row in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([tag for tag, _ in found], pa.string()), *matched.columns], names=["tag", "item_id", "created_at"]
            )

    return (items if tags else items.where("false")).mapInArrow(find, "tag string, item_id long, created_at timestamp_ntz")


def _midnight_days_before(t: Column, days: int) -> Column:
    return F.date_sub(F.to_date(t), days).cast("timestamp_ntz")


def candidate_ranges(
    interests: DataFrame,
    profile: DataFrame,
    catalogue: DataFrame,
    reads: DataFrame,
    kind: ItemKind,
    known: bool | None = None,
    days: int = RECENT_DAYS,
) -> Ranges:
    """The candidates of new tags (``known=False``), known tags (``known=True``) or both (``known=None``), as the
    ranges of creation times that each interest row admits.

    The ranges of a user and tag never overlap, since a known tag admits only items created after the interest before.
    The interest rows are stored, since they are read several times and come from parsed log lines.
    """
    spark = interests.sparkSession
    rows, path = interests.select("user_id", "tag", "event_time").distinct(), new_work_dir(spark, "interests")
    rows.write.parquet(path)
    rows = with_previous_interest(spark.read.schema(rows.schema).parquet(path), profile, kind)
    if known is not None:
        rows = rows.where(F.col("previous").isNotNull() if known else F.col("previous").isNull())
    cutoff = _midnight_days_before(F.col("event_time"), days)
    new_low = cutoff - F.expr("INTERVAL '0.000001' SECOND") if kind.recent_inclusive else cutoff
    known_low = F.greatest("previous", cutoff) if kind.known_tag_age_limit else F.col("previous")
    low = F.when(F.col("previous").isNull(), new_low).otherwise(known_low)
    read = reads.where(F.col("item_kind") == kind.name).select("user_id", "item_id").distinct()
    return ranges(rows.select("user_id", "tag", "event_time", low.alias("low")), tag_index(catalogue, kind), read)


def candidates(
    interests: DataFrame,
    profile: DataFrame,
    catalogue: DataFrame,
    reads: DataFrame,
    kind: ItemKind,
    known: bool | None,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """``(user_id, tag, item_id, event_time)`` candidates of new tags (``known=False``), known tags
    (``known=True``) or both (``known=None``, one pass), each user, tag and item once."""
    return all_matches(candidate_ranges(interests, profile, catalogue, reads, kind, known, days))


def distinct_candidates(cands: DataFrame, kind: ItemKind) -> DataFrame:
    """``candidates`` without the time; they are distinct already."""
    return cands.select("user_id", "tag", F.col("item_id").alias(kind.id_col))


def dated_audience(found: Ranges, kind: ItemKind) -> DataFrame:
    """The distinct pairs of an item and a user, with the day on which the item was first recommended to the user."""
    return items_by_user(found).select(F.explode("items").alias(kind.id_col), "user_id", "event_date")


def publish_ranges(found: Ranges, kind: ItemKind, published: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``publish`` for candidates given as ranges, of which only the first of each item and day are made into rows."""
    audience = dated_audience(found, kind).drop("event_date")
    firsts = first_matches(found).withColumn("user_id", F.lit(None).cast("string"))
    return publish(firsts, kind, published)[0], audience


def publish(cands: DataFrame, kind: ItemKind, published: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(items, audience)`` from candidates carrying the time of their interest row.

    Audience rows are the distinct ``(item, user)`` pairs.  Item rows follow the
    one-day suppression rule; the fold walks an item's candidate days in order
    and keeps a day's first time when the last kept time is not after midnight
    of the previous day.  ``published`` has the item rows written before, if any: the
    fold goes on from an item's last one.
    """
    audience = cands.select(F.col("item_id").alias(kind.id_col), "user_id").distinct()
    per_day = cands.groupBy("item_id", F.to_date("event_time").alias("day")).agg(F.min("event_time").alias("first"))
    per_item = per_day.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("day", "first"))).alias("days"))
    before = F.array().cast("array<struct<day:date,first:timestamp_ntz>>")
    if published is not None:
        last = published.groupBy(F.col(kind.id_col).alias("item_id")).agg(F.max("item_time").alias("last"))
        per_item = per_item.join(last, "item_id", "left")
        entry = F.array(F.struct(F.to_date("last").alias("day"), F.col("last").alias("first")))
        before = F.when(F.col("last").isNull(), before).otherwise(entry)
    known = F.size(before)

    def step(acc, x):
        suppressed = (F.size(acc) > 0) & (
            F.element_at(acc, -1)["first"] > F.date_sub(x["day"], 1).cast("timestamp_ntz")
        )
        return F.when(suppressed, acc).otherwise(F.concat(acc, F.array(x)))

    emitted = per_item.select(
        "item_id", F.explode(F.slice(F.aggregate("days", before, step), known + 1, F.size("days") + 1)).alias("e")
    )
    items = emitted.select(
        F.col("item_id").alias(kind.id_col),
        F.col("item_id").alias("userset_id"),
        *([F.lit(1).alias("recommend_type")] if kind is ARTICLE else []),
        F.lit(0).alias("opt_type"),
        F.col("e")["first"].alias("item_time"),
    )
    return items, audience


def all_candidates(interests, profile, catalogue, reads, kind: ItemKind, days: int = RECENT_DAYS) -> DataFrame:
    return candidates(interests, profile, catalogue, reads, kind, None, days)


def uptake(cands: DataFrame, openings: DataFrame, kind: ItemKind, totals: DataFrame | None = None) -> DataFrame:
    """Recommendations per tag, and those whose item the user opened after the recommendation was first made.

    Both sides are reduced to one row per user and item or tag before they meet.  With ``totals``, the number of
    ``matches`` per tag, ``cands`` need hold only recommendations of items that the user opened at some time.
    """
    made = cands.groupBy("user_id", "tag", "item_id").agg(F.min("event_time").alias("made_at"))
    last = openings.groupBy("user_id", "item_id").agg(F.max("event_time").alias("opened_at"))
    counted = made.join(last, ["user_id", "item_id"], "left").groupBy("tag").agg(
        F.count(F.lit(1)).alias("recommended"), F.count_if(F.col("opened_at") > F.col("made_at")).alias("opened")
    )
    if totals is not None:
        counted = totals.join(counted.select("tag", "opened"), "tag", "left").select(
            "tag", F.col("matches").alias("recommended"), F.coalesce("opened", F.lit(0)).alias("opened")
        )
    return counted.select(
        F.lit(kind.name).alias("item_kind"), "tag", "recommended", "opened", (F.col("opened") / F.col("recommended")).alias("open_rate")
    )


def uptake_of_ranges(found: Ranges, openings: DataFrame, kind: ItemKind) -> DataFrame:
    """``uptake`` for candidates given as ranges, which are counted without a row for each."""
    found = stored(found)
    opened = matches_with(found, openings.select("user_id", "item_id").distinct())
    return uptake(opened, openings, kind, matches_by_tag(found))


# Articles of one reader that a task pairs with all others of the reader.
PAIRED_ARTICLES = 500
# Readers of more articles than that whose articles are compared by their numbers of readers instead.
BUSIEST_READERS = 4


def related_articles(openings: DataFrame, articles: DataFrame, reads: DataFrame, most: int = 10) -> DataFrame:
    """For each article the others with the most readers in common, as a share of the readers of either.

    A reader counts once per article.  The busiest readers, such as a shared account, may have read most of the
    catalogue, so their articles are not all paired.  Articles that only these readers share are the more alike the
    fewer readers they have, so those with the fewest are enough.  Other readers of very many articles are split: each
    task pairs some of their articles with all of them.
    """
    spark = articles.sparkSession
    known = articles.select(F.col("article_id").alias("item_id")).distinct()
    listed = reads.where((F.col("item_kind") == ARTICLE.name) & (F.col("user_id") != "")).select("user_id", "item_id")
    found = openings.select("user_id", "item_id").unionByName(listed.join(known, "item_id", "left_semi")).distinct()
    path = new_work_dir(spark, "readers")
    found.write.parquet(path)
    readers = spark.read.schema(found.schema).parquet(path)

    read = readers.groupBy("user_id").agg(F.count(F.lit(1)).alias("read"))
    many = read.where(F.col("read") > PAIRED_ARTICLES).orderBy(F.desc("read"), "user_id").limit(BUSIEST_READERS)
    busiest = [row["user_id"] for row in many.collect()]
    bit = sum((F.when(F.col("user_id") == user, 1 << n).otherwise(0) for n, user in enumerate(busiest)), F.lit(0))
    sizes = readers.groupBy("item_id").agg(F.count(F.lit(1)).alias("readers"), F.sum(bit).alias("busy"))

    parts = read.where(~F.col("user_id").isin(busiest)).select("user_id", F.ceil(F.col("read") / PAIRED_ARTICLES).alias("parts"))
    split = readers.join(parts, "user_id")
    left = split.select("user_id", F.pmod(F.xxhash64("item_id"), "parts").alias("part"), F.col("item_id").alias("article_id"))
    right = split.select(
        "user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("item_id").alias("related_id")
    )
    paired = left.join(right, ["user_id", "part"]).where(F.col("article_id") < F.col("related_id"))
    common = (
        paired.select("article_id", "related_id", F.lit(1).alias("shared"))
        .unionByName(_least_read(sizes.where("busy > 0"), most + 1))
        .groupBy("article_id", "related_id")
        .agg(F.sum("shared").alias("shared"))
    )
    pairs = common.join(sizes.toDF("article_id", "_a", "_busy_a"), "article_id").join(
        sizes.toDF("related_id", "_b", "_busy_b"), "related_id"
    )
    alike = pairs.withColumn(
        "common_readers", F.col("shared") + F.bit_count(F.col("_busy_a").bitwiseAND(F.col("_busy_b")))
    ).withColumn("similarity", F.col("common_readers") / (F.col("_a") + F.col("_b") - F.col("common_readers")))
    columns = ["common_readers", "similarity"]
    turned = F.struct(F.col("related_id").alias("article_id"), F.col("article_id").alias("related_id"))
    both = F.array(F.struct("article_id", "related_id"), turned)
    ranked = Window.partitionBy("article_id").orderBy(F.desc("similarity"), "related_id")
    return (
        alike.select(F.explode(both).alias("pair"), *columns)
        .select("pair.*", *columns)
        .withColumn("position", F.row_number().over(ranked))
        .where(F.col("position") <= most)
        .select("article_id", "related_id", "position", *columns)
    )


def _least_read(sizes: DataFrame, most: int) -> DataFrame:
    """Each article paired with the ``most`` least read ones of every set of busiest readers that shares one with it.

    ``busy`` holds a bit for each busiest reader of the article, so there are few different sets.
    """
    ranked = Window.partitionBy("busy").orderBy("readers", "item_id")
    least = sizes.withColumn("_place", F.row_number().over(ranked)).where(F.col("_place") <= most)
    other = F.broadcast(least.select(F.col("item_id").alias("_other"), F.col("busy").alias("_busy")))
    shares = (F.col("busy").bitwiseAND(F.col("_busy")) != 0) & (F.col("item_id") != F.col("_other"))
    return sizes.join(other, shares).select(
        F.least("item_id", "_other").alias("article_id"), F.greatest("item_id", "_other").alias("related_id"), F.lit(0).alias("shared")
    )
