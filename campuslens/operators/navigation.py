"""Navigation over each user's ordered page views: transitions, conversion, exits and paths.

All four reports look at a view together with the views that follow it in the
same user's sequence (ordered by enter time, page name, then leave time).  A
window partitioned by user alone would put a very active account, such as a
shared classroom kiosk, into one task.  ``with_following`` therefore orders
views inside buckets, the hours of a user, and stitches the buckets back together:
the first few views of each bucket are gathered into a small per-bucket table,
and a row near the end of its bucket takes its missing followers from the
next buckets of that user.  Hours with over ``BUCKET_VIEWS`` views are cut by their number of views.
The result is exactly the per-user sequence, while no task must hold more than a bucket (views of the same
second share one).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions.dates import in_period, last_days, report_day, wall_micros
from campuslens.functions.numbers import half_up_rate

VIEW_ORDER = ["enter_time", "page_name", "_leave_is_null", "leave_time"]
BUCKET_VIEWS = 1_000_000
SECONDS, MOST_CUTS = 3600, 4096


def _with_buckets(rows: DataFrame, keys: list[str], counted: DataFrame) -> DataFrame:
    """Add ``_bucket``, which numbers the buckets of each sequence in time order.

    The views are counted in ``counted``, which may hold more than ``rows`` when it is cheaper to read.
    There is at most one busy hour for ``BUCKET_VIEWS`` views, so the table of busy hours can be broadcast.
    """
    # Hours and seconds of the wall time are zone-free, so buckets follow the sequence order.
    second = F.floor(wall_micros("enter_time") / 1_000_000).cast("long")
    hour = [*keys, "_hour"]

    def with_hour(views: DataFrame) -> DataFrame:
        return views.withColumn("_second", second).withColumn("_hour", F.floor(F.col("_second") / SECONDS).cast("long"))

    timed = with_hour(counted)
    busy = timed.groupBy(*hour).agg(F.count(F.lit(1)).alias("_views")).where(F.col("_views") > BUCKET_VIEWS)
    seconds = timed.join(F.broadcast(busy), hour, "left_semi").groupBy(*hour, "_second").agg(F.count(F.lit(1)).alias("_views"))
    earlier = F.sum("_views").over(
        Window.partitionBy(*hour).orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    )
    cuts = (
        seconds.withColumn("_part", F.floor(earlier / BUCKET_VIEWS))
        .where(F.col("_part") > 0)
        .groupBy(*hour, "_part")
        .agg(F.min("_second").alias("_cut"))
        .groupBy(*hour)
        .agg(F.collect_list("_cut").alias("_cuts"))
    )
    passed = F.size(F.filter(F.coalesce("_cuts", F.array().cast("array<bigint>")), lambda cut: cut <= F.col("_second")))
    return (
        with_hour(rows)
        .join(F.broadcast(cuts), hour, "left")
        .withColumn("_bucket", F.col("_hour") * MOST_CUTS + passed)
        .drop("_second", "_hour", "_cuts")
    )


def with_following(
    rows: DataFrame,
    n: int,
    fields: list[str],
    keys: tuple[str, ...] = ("user_id",),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``following``: the next ``n`` rows' ``fields`` of the same sequence, in order.

    A sequence is the rows sharing ``keys`` (a user, or a user on one platform).
    ``rows`` needs the keys, ``enter_time``, ``page_name`` and ``leave_time``.
    ``following`` has fewer than ``n`` entries near the end of a sequence.
    ``counted`` holds at least the same views, for sizing the buckets.
    """
    keys = list(keys)
    item = F.struct(*[F.col(f) for f in fields])
    keyed = _with_buckets(rows, keys, counted or rows).withColumn("_leave_is_null", F.col("leave_time").isNull())
    w = Window.partitionBy(*keys, "_bucket").orderBy(*VIEW_ORDER)
    ranked = keyed.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_ahead", F.collect_list(item).over(w.rowsBetween(1, n))
    )
    if n == 1:
        # the first row of a bucket is its smallest sort key: a plain aggregate,
        # combined map side, instead of a second pass over the sorted window
        heads = (
            keyed.groupBy(*keys, "_bucket")
            .agg(F.min(F.struct(*[F.col(c) for c in VIEW_ORDER], item.alias("_it"))).alias("_first"))
            .select(*keys, "_bucket", F.array(F.col("_first._it")).alias("_head"))
        )
    else:
        heads = (
            ranked.where(F.col("_rn") <= n)
            .groupBy(*keys, "_bucket")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_rn"), item.alias("_it")))).alias("_firsts"))
            .select(*keys, "_bucket", F.transform("_firsts", lambda x: x["_it"]).alias("_head"))
        )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    tails = heads.select(
        *keys,
        "_bucket",
        F.slice(F.flatten(F.collect_list("_head").over(wb.rowsBetween(1, n))), 1, n).alias("_tail"),
    )
    return (
        ranked.join(tails, [*keys, "_bucket"], "inner")
        .withColumn("following", F.slice(F.concat("_ahead", "_tail"), 1, n))
        .drop("_bucket", "_leave_is_null", "_rn", "_ahead", "_tail")
    )


# --- transitions and conversion ---------------------------------------------


def _window_views(views: DataFrame, run_date: dt.date, days: int) -> DataFrame:
    start, _ = last_days(run_date, days)
    return views.where(in_period("enter_time", start, run_date))


PLATFORMS = ("android", "ios")
# Platforms whose logs resend views: one view is kept per user, page and enter time.
RESENDING_PLATFORMS = ("ios",)


def _transition_rows(
    views: DataFrame, run_date: dt.date, days: int, platforms=None, dedupe_platforms=()
) -> DataFrame:
    """Neighbouring view pairs ``(platform, from_page, to_page, enter_time)`` of the window.

    With ``platforms`` each platform's views form their own sequences and one
    sequencing pass serves all of them; otherwise a user's views form one
    sequence whatever the platform (``platform`` is then null).  Views of the
    ``dedupe_platforms`` (``True`` for all views) are first reduced to one per
    user, page and enter time.
    """
    rows = _window_views(views, run_date, days).where(
        F.col("user_id").isNotNull() & F.col("page_name").isNotNull() & F.col("enter_time").isNotNull()
    )
    if platforms is None:
        rows = rows.select("user_id", F.lit(None).cast("string").alias("platform"), "page_name", "enter_time", "leave_time")
        keys: tuple[str, ...] = ("user_id",)
    else:
        rows = rows.where(F.col("platform").isin(*platforms)).select(
            "user_id", "platform", "page_name", "enter_time", "leave_time"
        )
        keys = ("user_id", "platform")
    counted = rows
    once_per_view = ["user_id", "platform", "page_name", "enter_time"]
    if dedupe_platforms is True:
        rows = rows.dropDuplicates(once_per_view)
    elif dedupe_platforms:
        resending = F.col("platform").isin(*dedupe_platforms)
        once = rows.where(resending).dropDuplicates(once_per_view)
        rows = rows.where(~resending).unionByName(once)
    return (
        with_following(rows, 1, ["page_name"], keys, counted)
        .where(F.size("following") == 1)
        .select(
            "platform",
            F.col("page_name").alias("from_page"),
            F.get("following", 0)["page_name"].alias("to_page"),
            "enter_time",
        )
    )


def page_transitions(
    views: DataFrame, run_date: dt.date, days: int = 1, platform: str | None = None, dedupe: bool = False
) -> DataFrame:
    """``(from_page, to_page, pv)``: neighbouring views of a user, self-loops included."""
    platforms = None if platform is None else (platform,)
    rows = _transition_rows(views, run_date, days, platforms, dedupe)
    return rows.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("pv"))


def transitions_by_horizon(
    views: DataFrame, run_date: dt.date, horizons, platforms=PLATFORMS, dedupe_platforms=RESENDING_PLATFORMS
) -> DataFrame:
    """``(platform, days, from_page, to_page, pv)`` for several windows ``[T - days, T)`` in one pass.

    Every window ends at ``T``, so a pair lies in a window exactly when its
    first view does: the longest window is sequenced once and each pair is
    counted in the windows that contain its first view.
    """
    pairs = _transition_rows(views, run_date, max(horizons), platforms, dedupe_platforms)
    counts = pairs.groupBy("platform", "from_page", "to_page").agg(
        *[F.count_if(F.col("enter_time") >= F.lit(last_days(run_date, h)[0])).alias(f"pv{h}") for h in horizons]
    )
    stacked = F.array(*[F.struct(F.lit(h).alias("days"), F.col(f"pv{h}").alias("pv")) for h in horizons])
    return counts.select("platform", "from_page", "to_page", F.inline(stacked)).where(F.col("pv") > 0)


def base_rank_of(platform: Column) -> Column:
    """iOS rates are based on the largest transition count, Android on the second largest."""
    return F.when(platform == "ios", F.lit(1)).otherwise(F.lit(2))


EDGE_TYPE = "struct<from_page:string,to_page:string,pv:bigint,base:bigint>"


def conversion_rates(edges: DataFrame, groups: list[str], base_rank: Column) -> DataFrame:
    """Start and step rates of transition tables, one per ``groups`` value (platform and horizon).

    The edge table is read once.  Per group, windows give the largest count,
    how often it occurs and the next smaller count, from which the base of rank
    1 or 2 (ties kept) follows; a group without it gives no rows.  For
    ``inflow(a)``, the sum of the group's transitions into ``a``, every edge is
    also listed under its target page and a window over ``(group, page)`` sums
    them.  Groups hold one row per distinct page pair, never raw views.
    """
    g = Window.partitionBy(*groups)
    e = edges.withColumn("_m1", F.max("pv").over(g))
    e = e.withColumn("_n1", F.sum((F.col("pv") == F.col("_m1")).cast("long")).over(g)).withColumn(
        "_m2", F.max(F.when(F.col("pv") < F.col("_m1"), F.col("pv"))).over(g)
    )
    base = F.when(base_rank == 1, F.col("_m1")).when(F.col("_n1") >= 2, F.col("_m1")).otherwise(F.col("_m2"))
    edge = F.struct(F.col("from_page"), F.col("to_page"), F.col("pv"), base.alias("base"))
    roles = e.select(
        *groups,
        F.explode(
            F.array(
                F.struct(F.col("to_page").alias("page"), F.col("pv").alias("in_pv"), F.lit(None).cast(EDGE_TYPE).alias("edge")),
                F.struct(F.col("from_page").alias("page"), F.lit(0).cast("long").alias("in_pv"), edge.alias("edge")),
            )
        ).alias("r"),
    ).select(*groups, "r.page", "r.in_pv", "r.edge")
    w = Window.partitionBy(*groups, "page")
    with_inflow = roles.withColumn("inflow", F.sum("in_pv").over(w)).where(F.col("edge").isNotNull())
    rated = with_inflow.select(
        *groups,
        F.col("edge.from_page").alias("from_page"),
        F.col("edge.to_page").alias("to_page"),
        F.col("edge.pv").alias("pv"),
        half_up_rate(F.col("edge.pv"), F.col("edge.base")).alias("start_rate"),
        half_up_rate(F.col("edge.pv"), F.col("inflow")).alias("step_rate"),
    )
    return rated.where(
        (F.col("from_page") != F.col("to_page"))
        & (F.col("step_rate").isNotNull())
        & F.col("start_rate").isNotNull()
        & (F.col("start_rate") <= 1)
        & (F.col("step_rate") <= 1)
    )


def page_conversion(views: DataFrame, run_date: dt.date, days: int, platform: str) -> DataFrame:
    """Android rates use the second-largest count; iOS removes resent views and uses the largest."""
    edges = transitions_by_horizon(views, run_date, (days,), (platform,))
    return conversion_rates(edges, ["platform", "days"], base_rank_of(F.col("platform"))).select(
        "from_page", "to_page", "pv", "start_rate", "step_rate", "platform", "days"
    )


def page_conversion_android(views: DataFrame, run_date: dt.date, days: int = 1) -> DataFrame:
    return page_conversion(views, run_date, days, "android")


def page_conversion_ios(views: DataFrame, run_date: dt.date, days: int = 1) -> DataFrame:
    return page_conversion(views, run_date, days, "ios")


CONVERSION_HORIZONS = (1, 7, 14, 30)


def page_conversion_report(views: DataFrame, run_date: dt.date, horizons=CONVERSION_HORIZONS) -> DataFrame:
    """All platform and horizon combinations in one table from one sequencing pass."""
    edges = transitions_by_horizon(views, run_date, horizons)
    return conversion_rates(edges, ["platform", "days"], base_rank_of(F.col("platform"))).select(
        "platform", "days", "from_page", "to_page", "pv", "start_rate", "step_rate"
    )


# --- exits --------------------------------------------------------------------

EXIT_GAP_SECONDS = 60
HOME_ANDROID = ("IndexActivity", "IndexFragment", "MainActivity", "MainFragment")
HOME_IOS = ("IndexController", "IndexVC", "MainController")


def flag_exits(views: DataFrame, run_date: dt.date, gap: int = EXIT_GAP_SECONDS, max_id_len: int = 40) -> DataFrame:
    """Views of ``D`` with ``is_exit``: the user's last view, or the next view left over ``gap`` s later."""
    d = report_day(run_date)
    rows = (
        views.where(in_period("enter_time", d, run_date))
        .where(F.col("page_name").isNotNull() & F.col("leave_time").isNotNull())
        .where(F.col("user_id").isNotNull() & (F.length("user_id") <= max_id_len))
        .select("user_id", "page_name", "enter_time", "leave_time")
    )
    nxt = F.get("following", 0)["leave_time"]
    return with_following(rows, 1, ["leave_time"]).select(
        "page_name",
        (
            (F.size("following") == 0) | (nxt > F.col("leave_time") + F.make_dt_interval(secs=F.lit(gap)))
        ).alias("is_exit"),
    )


def page_exit_rate(views: DataFrame, run_date: dt.date, gap: int = EXIT_GAP_SECONDS) -> DataFrame:
    d = report_day(run_date)
    return (
        flag_exits(views, run_date, gap)
        .groupBy("page_name")
        .agg(F.count(F.lit(1)).alias("view_count"), F.count_if("is_exit").alias("exit_count"))
        .where(F.col("exit_count") > 0)
        .select(
            "page_name",
            "view_count",
            "exit_count",
            half_up_rate("exit_count", "view_count").alias("exit_rate"),
            F.lit(d).alias("report_date"),
        )
    )


def home_exit_rate(
    views: DataFrame,
    run_date: dt.date,
    home_android=HOME_ANDROID,
    home_ios=HOME_IOS,
    gap: int = EXIT_GAP_SECONDS,
) -> DataFrame:
    """One row of pooled exit rates over the home pages; exits are flagged over all pages first."""
    d = report_day(run_date)
    flagged = flag_exits(views, run_date, gap).where(F.col("page_name").isin(*home_android, *home_ios))
    is_android = F.col("page_name").isin(*home_android)
    is_ios = F.col("page_name").isin(*home_ios)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("all_views"),
        F.count_if("is_exit").alias("all_exits"),
        F.count_if(is_android).alias("android_views"),
        F.count_if(is_android & F.col("is_exit")).alias("android_exits"),
        F.count_if(is_ios).alias("ios_views"),
        F.count_if(is_ios & F.col("is_exit")).alias("ios_exits"),
    )
    return counts.select(
        "all_views",
        "all_exits",
        half_up_rate("all_exits", "all_views").alias("all_rate"),
        "android_views",
        "android_exits",
        half_up_rate("android_exits", "android_views").alias("android_rate"),
        "ios_views",
        "ios_exits",
        half_up_rate("ios_exits", "ios_views").alias("ios_rate"),
        F.lit(d).alias("report_date"),
    )


# --- root-to-leaf paths -----------------------------------------------------

# Depth patterns of a user's next views and the paths each emits, in the order
# they are tried; in a path each digit is a 1-based position in the look-ahead.
PATH_PATTERNS = (
    ("123432345", ("1234", "16789")),
    ("123434345", ("1234", "1256", "12789")),
    ("123234345", ("123", "1456", "1789")),
    ("123232345", ("123", "145", "16789")),
    ("12343434", ("1234", "1256", "1278")),
    ("12323434", ("123", "1456", "1478")),
    ("12323234", ("123", "145", "1678")),
    ("1232345", ("123", "14567")),
    ("1234345", ("1234", "12567")),
    ("123434", ("1234", "1256")),
    ("123234", ("123", "1456")),
    ("12345", ("12345",)),
    ("12323", ("123", "145")),
    ("1234", ("1234",)),
    ("123", ("123",)),
    ("12", ("12",)),
)
LOOK_AHEAD = 8


def _paths_expr(layers: Column, pages: Column) -> Column:
    chosen = F.lit(None).cast("array<string>")
    for pattern, paths in reversed(PATH_PATTERNS):
        emitted = F.array(*[F.concat_ws("-", *[F.element_at(pages, int(p)) for p in path]) for path in paths])
        chosen = F.when(layers.startswith(pattern), emitted).otherwise(chosen)
    return chosen


def path_emissions(views: DataFrame, page_map: DataFrame, run_date: dt.date, days: int = 1) -> DataFrame:
    """``(user_id, path, enter_time)``: one row per path emitted, with the enter time of its first view.

    Views are joined to their depth first, so unmapped pages do not break a
    sequence; only views of depth 1 can start a path, and they are selected
    after the look-ahead is built.
    """
    layers = page_map.where(F.col("layer").isNotNull()).select("page_name", "layer")
    known = _window_views(views, run_date, days).where(F.col("user_id").isNotNull())
    rows = known.join(layers, "page_name", "inner").select("user_id", "page_name", "enter_time", "leave_time", "layer")
    seq = with_following(rows, LOOK_AHEAD, ["layer", "page_name"], counted=known).where(F.col("layer") == 1)
    steps = F.concat(F.array(F.struct(F.col("layer"), F.col("page_name"))), F.col("following"))
    layer_text = F.array_join(F.transform(steps, lambda x: x["layer"].cast("string")), "")
    pages = F.transform(steps, lambda x: x["page_name"])
    return seq.select("user_id", F.explode(_paths_expr(layer_text, pages)).alias("path"), "enter_time")


def navigation_paths(views: DataFrame, page_map: DataFrame, run_date: dt.date, days: int = 1) -> DataFrame:
    """``(user_id, path, path_count)``: root-to-leaf paths matched in each user's views of the window."""
    return (
        path_emissions(views, page_map, run_date, days)
        .groupBy("user_id", "path")
        .agg(F.count(F.lit(1)).alias("path_count"))
    )


def path_platform(path: Column) -> Column:
    """``ios`` or ``android`` from the suffix of the path's last page; null for neither."""
    return (
        F.when(path.endswith("Controller") | path.endswith("VC"), F.lit("ios"))
        .when(path.endswith("ragment") | path.endswith("Activity"), F.lit("android"))
    )


def user_paths_daily(views: DataFrame, page_map: DataFrame, users: DataFrame, run_date: dt.date) -> DataFrame:
    d = report_day(run_date)
    paths = navigation_paths(views, page_map, run_date, 1).withColumn("platform", path_platform(F.col("path")))
    return (
        paths.where(F.col("platform").isNotNull())
        .join(users.select("user_id", "user_name", "user_type", "user_code"), "user_id", "inner")
        .select(
            "user_id",
            "user_name",
            "user_type",
            "user_code",
            "path",
            "platform",
            "path_count",
            F.lit(d).alias("report_date"),
        )
    )


def path_totals(views: DataFrame, page_map: DataFrame, run_date: dt.date, days: int = 1) -> DataFrame:
    d = report_day(run_date)
    return (
        navigation_paths(views, page_map, run_date, days)
        .withColumn("platform", path_platform(F.col("path")))
        .where(F.col("platform").isNotNull())
        .groupBy("path", "platform")
        .agg(F.sum("path_count").cast("long").alias("path_count"))
        .select("path", "platform", "path_count", F.lit(days).alias("days"), F.lit(d).alias("report_date"))
    )


PATH_HORIZONS = (1, 7, 30)


def path_report(views: DataFrame, page_map: DataFrame, run_date: dt.date, horizons=PATH_HORIZONS) -> DataFrame:
    """Path totals of each horizon from one pass over the longest window.

    A path lies inside a window ``[T - days, T)`` exactly when its first view
    does, because the rest of the path follows it and every window ends at
    ``T``; each emission is counted in the windows holding its first view.
    """
    d = report_day(run_date)
    counts = (
        path_emissions(views, page_map, run_date, max(horizons))
        .withColumn("platform", path_platform(F.col("path")))
        .where(F.col("platform").isNotNull())
        .groupBy("path", "platform")
        .agg(*[F.count_if(F.col("enter_time") >= F.lit(last_days(run_date, h)[0])).alias(f"c{h}") for h in horizons])
    )
    stacked = F.array(*[F.struct(F.lit(h).alias("days"), F.col(f"c{h}").alias("path_count")) for h in horizons])
    return (
        counts.select("path", "platform", F.inline(stacked))
        .where(F.col("path_count") > 0)
        .select("days", "path", "platform", "path_count", F.lit(d).alias("report_date"))
    )


# --- visits -------------------------------------------------------------------

VISIT_GAP_MINUTES = 30


def page_visits(views: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits of each user: views with no pause longer than ``gap_minutes`` between them.

    Rows with the same user, page and enter time are one view, which ends at its latest leave time.  A pause is
    counted from the latest end of all earlier views, so a page left open keeps its visit going.

    Views are first joined to pieces within the buckets of a sequence, then pieces to visits.  A piece begins a
    bucket or follows a pause, so the pieces of a user are bounded by time, however many views there are.
    """
    order = ["enter_time", "page_name"]
    named = views.where(F.col("user_id").isNotNull() & F.col("page_name").isNotNull() & F.col("enter_time").isNotNull())
    distinct = named.groupBy("user_id", *order).agg(F.greatest(F.max("leave_time"), F.col("enter_time")).alias("end"))
    place = F.struct(*order)
    single = _with_buckets(distinct, ["user_id"], named).select(
        "user_id", "_bucket", *order, place.alias("entry"), place.alias("exit"), "end", F.lit(1).alias("view_count")
    )
    pieces = _joined_by_pause(single, ["user_id", "_bucket"], gap_minutes).select(
        "*", F.col("entry.enter_time").alias("enter_time"), F.col("entry.page_name").alias("page_name")
    )
    return _joined_by_pause(pieces, ["user_id"], gap_minutes).select(
        "user_id",
        F.col("entry.enter_time").alias("visit_start"),
        F.col("end").alias("visit_end"),
        "view_count",
        F.col("entry.page_name").alias("entry_page"),
        F.col("exit.page_name").alias("exit_page"),
    )


def _joined_by_pause(parts: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Put together parts of a sequence that follow each other without a pause."""
    in_order = Window.partitionBy(*keys).orderBy("enter_time", "page_name")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    paused = before.isNull() | (F.col("enter_time") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    number = F.sum(F.col("_first").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        parts.withColumn("_first", paused)
        .withColumn("_number", number)
        .groupBy(*keys, "_number")
        .agg(
            F.min("entry").alias("entry"),
            F.max("exit").alias("exit"),
            F.max("end").alias("end"),
            F.sum("view_count").cast("long").alias("view_count"),
        )
    )
