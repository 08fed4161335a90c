"""Find secrets in every historical version of a file, scanning each distinct content once per rule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm.common import NAMED_SPANS
from campuslens.sources.sinks import path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when capture `group` has at least `least` characters.

    Raise `version` whenever the pattern changes, so that contents already seen are scanned again.
    """

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
SPANS = "array<struct<start: int, end: int>>"
LEDGER = f"blob_id string, found map<string, {SPANS}>"


def spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in characters) of a rule's matches, leftmost and without overlap.

    The texts between the matches give the offsets: match i starts after i + 1 gaps and i matches.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    valued = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("found"), valued.alias("valued"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        kept = F.length(piece["valued"]) >= max(rule.least, 1)
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(kept, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    # A text without a match, the usual case, is looked at once and never split.
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, step, lambda done: done["spans"])).otherwise(
        F.array().cast(SPANS)
    )


def blob_id(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def scan_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger with all contents in `versions`: `blob_id` and `found`, the spans by rule version.

    `versions` has `blob_id` and `text`.  A pair of content and rule version that `ledger` already
    holds keeps its entry; only the other pairs are scanned.  Contents and rule versions that only `ledger`
    has stay, so the result can be the next ledger.
    """
    blobs = versions.select("blob_id", "text").dropDuplicates(["blob_id"])
    if ledger is None:
        entries = [part for rule in rules for part in (F.lit(rule.key), spans(F.col("text"), rule))]
        return blobs.select("blob_id", F.create_map(*entries).alias("found"))
    known = ledger.select("blob_id", F.col("found").alias("known"))
    blobs = blobs.withColumn("here", F.lit(True)).join(known, "blob_id", "full")
    entries = []
    for rule in rules:
        entries += [F.lit(rule.key), F.coalesce(F.col("known")[rule.key], spans(F.col("text"), rule))]
    others = F.map_filter("known", lambda key, _: ~key.isin([rule.key for rule in rules]))
    found = F.when(F.col("known").isNull(), F.create_map(*entries)).otherwise(F.map_concat(others, F.create_map(*entries)))
    return blobs.select("blob_id", F.when(F.col("here"), found).otherwise(F.col("known")).alias("found"))


def stored_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger that runs of scan_and_store have left in the folder `path`, if any."""
    if not path_exists(spark, path):
        return None
    stored = spark.read.schema(LEDGER).parquet(path).select("blob_id", F.explode("found").alias("rule", "spans"))
    entry = F.struct("rule", "spans")
    return (
        stored.dropDuplicates(["blob_id", "rule"])
        .groupBy("blob_id")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("found"))
    )


def scan_and_store(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """scan_versions for a scheduled run: scans what the ledger in the folder `path` lacks and adds it there."""
    ledger = stored_ledger(docs.sparkSession, path)
    scanned = scan_blobs(_versions(docs, id_col, text_col), ledger, rules)
    if ledger is not None:
        held = ledger.select("blob_id", F.size("found").alias("held"))
        scanned = scanned.join(held, "blob_id", "left").where(F.size("found") > F.coalesce("held", F.lit(0))).drop("held")
    scanned.write.mode("append").parquet(path)
    return scan_versions(docs, id_col, text_col, stored_ledger(docs.sparkSession, path), rules)


def _versions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("blob_id", blob_id(F.col("text")))


def scan_versions(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ledger: DataFrame | None = None,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """One row per version (row of `docs`): `doc_id`, `blob_id` and `findings`, its secrets by start.

    `findings` is an array of (start, rule order, kind, end).  Versions of equal content share one scan.
    A null text is empty and has no findings; repeated rows and null ids each keep their row; an empty
    table gives no rows; other columns are left out.
    """
    versions = _versions(docs, id_col, text_col)
    by_rule = [_named(F.col("found")[rule.key], i, rule.kind) for i, rule in enumerate(rules)]
    findings = scan_blobs(versions, ledger, rules).select(
        "blob_id", F.array_sort(F.concat(*by_rule)).alias("findings")
    )
    # Contents without findings need not meet their versions again.
    findings = findings.where(F.size("findings") > 0)
    empty = F.array().cast(NAMED_SPANS)
    return versions.select("doc_id", "blob_id").join(findings, "blob_id", "left").select(
        "doc_id", "blob_id", F.coalesce("findings", empty).alias("findings")
    )


def _named(found: Column, order: int, kind: str) -> Column:
    return F.transform(
        found,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")
        ),
    )
