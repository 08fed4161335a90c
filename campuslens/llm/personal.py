"""Find personal data by format, then learn from its surroundings where further identifiers stand."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens.llm.common import NAMED_SPANS, row_key, written

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match always begins where a run of digits begins, which keeps long runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an identifier of a kind without a known format: digits in groups.
NUMBER = re.compile(r"[0-9]+(?:[ ./()-]{1,2}[0-9]+)*")
WORD = re.compile(r"\w+")
MENTION = "struct<start: int, end: int, kind: string, value: string, before: string, after: string>"
FOUND = f"key long, doc_id long, base {NAMED_SPANS}, mentions array<{MENTION}>"
LEAST_DIGITS = 6
# Between surroundings that hold personal data, up to so many words of any kind may be an identifier.
MOST_WORDS = 8
FRAMED = "key long, start int, end int, value string, before string, after string"
FRAMES_AT_ONCE = 500_000


def luhn(digits: str) -> bool:
    """The check-digit test of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, order of the kind, kind, end) of everything with a known format, sorted."""
    spans = []
    if "@" in text:
        free = 0
        for match in DOMAIN.finditer(text):
            start = match.start()
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < match.start():
                free = match.end()
                spans.append((start, 0, "email", free))
    for match in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in match[0].split(".")]
        if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
            spans.append((match.start(), 1, "ip", match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((match.start(), 2, "card", match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                spans.append((match.start(), 3, "phone", match.end()))
    return sorted(spans)


def mentions(text: str, spans: list[tuple[int, int, str, int]]) -> list[dict]:
    """Known spans and other words with long numbers, each with the words that stand before and after it."""
    found = [(start, end, kind) for start, _, kind, end in spans]
    taken = sorted((start, end) for start, end, _ in found)
    at = free = 0
    for match in NUMBER.finditer(text):
        if match.end() - match.start() < LEAST_DIGITS or sum(map(str.isdigit, match[0])) < LEAST_DIGITS:
            continue
        if match.end() <= free:
            continue
        while at < len(taken) and taken[at][1] <= match.start():
            at += 1
        if at == len(taken) or taken[at][0] >= match.end():
            # Letters that touch the digits belong to the identifier.
            start, free = match.span()
            least = max(found[-1][1] if found[-1:] and found[-1][2] is None else 0, taken[at - 1][1] if at else 0)
            most = taken[at][0] if at < len(taken) else len(text)
            while start > least and (text[start - 1].isalnum() or text[start - 1] == "_"):
                start -= 1
            while free < most and (text[free].isalnum() or text[free] == "_"):
                free += 1
            found.append((start, free, None))
    rows = []
    for start, end, kind in found:
        before = WORD.findall(text[max(0, start - 60) : start].lower())[-2:]
        after = WORD.findall(text[end : end + 60].lower())[:2]
        rows.append(
            {
                "start": start,
                "end": end,
                "kind": kind,
                "value": text[start:end],
                "before": " ".join(before),
                "after": " ".join(after),
            }
        )
    return rows


Frames = dict[tuple[str, str], set[tuple[str, str]]]


def framed(text: str, frames: Frames) -> list[tuple[int, int, str, str]]:
    """(start, end, before, after) of the words between each frame: two words before and two after.

    Empty words stand for the ends of the text.  Known formats are left out.
    """
    words = ["", "", *WORD.findall(text.lower())]
    if frames.keys().isdisjoint(zip(words, words[1:])):
        return []
    places = [match.span() for match in WORD.finditer(text)]
    words = ["", "", *(text[start:end].lower() for start, end in places), "", ""]
    known = [(start, end) for start, _, _, end in base_spans(text)]
    found = []
    for first in range(len(places)):
        if afters := frames.get((words[first], words[first + 1])):
            for last in range(first, min(first + MOST_WORDS, len(places))):
                if (words[last + 3], words[last + 4]) in afters:
                    start, end = places[first][0], places[last][1]
                    if all(e <= start or s >= end for s, e in known):
                        before, after = words[first : first + 2], words[last + 3 : last + 5]
                        found.append((start, end, " ".join(before).strip(), " ".join(after).strip()))
                    break
    return found


def _framer(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in FRAMED.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int32(), *[pa.string()] * 3]
        for batch in batches:
            rows = [
                (key, start, end, text[start:end], before, after)
                for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for start, end, before, after in framed(text, shared.value)
            ]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return scan


def seeded_frames(known: DataFrame, support: int) -> Iterator[Frames]:
    """Words before and after at least `support` known values of one kind, in blocks."""
    counted = known.groupBy("before", "after", "kind").agg(F.countDistinct("value").alias("n"))
    frames: Frames = {}
    held = 0
    for row in counted.where(F.col("n") >= support).select("before", "after").distinct().toLocalIterator():
        before, after = ["", "", *row.before.split()][-2:], [*row.after.split(), "", ""][:2]
        frames.setdefault(tuple(before), set()).add(tuple(after))
        held += 1
        if held == FRAMES_AT_ONCE:
            yield frames
            frames, held = {}, 0
    if frames:
        yield frames


def between_frames(rows: DataFrame, known: DataFrame, **learning: float) -> DataFrame | None:
    """Identifiers of any form (`key`, `start`, `end`, `kind`) where nearly all that stands is personal data.

    `rows` has `key` and `text`, `known` the mentions with known formats.  None without such places.
    """
    known = known.where("kind is not null and (before <> '' or after <> '')")
    candidates = None
    for frames in seeded_frames(known, learning.get("support", 5)):
        shared = rows.sparkSession.sparkContext.broadcast(frames)
        part = rows.select("key", "text").mapInArrow(_framer(shared), FRAMED)
        candidates = part if candidates is None else candidates.unionByName(part)
    if candidates is None:
        return None
    pattern = F.concat_ws("|", "before", "after").alias("pattern")
    candidates = written(candidates.select("key", "start", "end", "value", pattern))
    unknown = candidates.select("pattern", "value", F.lit(None).cast("string").alias("kind"))
    learnt = confident_patterns(known.select(pattern, "value", "kind").unionByName(unknown), **learning)
    return candidates.join(learnt, "pattern").select("key", "start", "end", "kind")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(
        pa.struct([("start", pa.int32()), ("order", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    )
    mention_type = pa.list_(
        pa.struct(
            [("start", pa.int32()), ("end", pa.int32())]
            + [(name, pa.string()) for name in ("kind", "value", "before", "after")]
        )
    )
    names = ("start", "order", "kind", "end")
    for batch in batches:
        spans = [base_spans(text) for text in batch["text"].to_pylist()]
        around = [mentions(text.as_py(), found) for text, found in zip(batch["text"], spans, strict=True)]
        named = [[dict(zip(names, s, strict=True)) for s in found] for found in spans]
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["doc_id"], pa.array(named, span_type), pa.array(around, mention_type)],
            ["key", "doc_id", "base", "mentions"],
        )


def confident_patterns(
    occurrences: DataFrame, rounds: int = 3, support: int = 5, confidence: float = 0.9
) -> DataFrame:
    """Surroundings (`pattern`, `kind`) in which nearly every value is personal data of one kind.

    `occurrences` has `pattern`, `value` and `kind` (null where the format is unknown).  Known values
    start with belief 1 in their kind.  Each round scores a pattern by the mean belief of its distinct
    values, then believes an unknown value as much as its best pattern.  Only patterns with `support`
    known values may speak.
    """
    edges = occurrences.groupBy("pattern", "value").agg(F.max("kind").alias("known"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    beliefs = edges.where("known is not null").select("pattern", "value", F.col("known").alias("kind"), F.lit(1.0).alias("belief"))
    seeds = beliefs
    for step in range(rounds):
        scores = (
            beliefs.groupBy("pattern", "kind")
            .agg(F.sum("belief").alias("total"), F.count("*").alias("believed"))
            .where(F.col("believed") >= support)
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("total") / F.col("values")).alias("score"))
        )
        if step < rounds - 1:
            guessed = edges.where("known is null").join(scores.where(F.col("score") >= 0.5), "pattern")
            best = guessed.groupBy("value", "kind").agg(F.max("score").alias("belief"))
            again = edges.where("known is null").join(best, "value").select("pattern", "value", "kind", "belief")
            beliefs = seeds.unionByName(again)
    return scores.where(F.col("score") >= confidence).select("pattern", "kind")


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **learning: float) -> DataFrame:
    """One row per document: `key` (see row_key), `doc_id`, `base` spans of known formats and all `spans`.

    Identifiers without a known format are learnt from their surroundings: words with long numbers from those on
    either side, any few words from those on both.  Spans are sorted by start and then by kind.  A null text is empty and has none; repeated rows and
    null ids keep their rows; an empty table gives no rows; other columns are left out.  `learning` goes
    to confident_patterns.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.select(row_key().alias("key"), "doc_id", "text")
    found = written(rows.mapInArrow(_scan, FOUND))
    stand = found.select("key", F.explode("mentions").alias("m")).select("key", "m.*")
    # The two words before and the two after are a pattern each.
    sides = F.array(F.concat(F.lit("<"), F.col("before")), F.concat(F.lit(">"), F.col("after")))
    seen = stand.withColumn("pattern", F.explode(sides))
    seen = seen.where(F.length("pattern") > 1)
    learnt = confident_patterns(seen.select("pattern", "value", "kind"), **learning)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    added = seen.where("kind is null").drop("kind").join(learnt, "pattern").select("key", "start", "end", "kind")
    if (others := between_frames(rows, stand, **learning)) is not None:
        added = added.unionByName(others)
    added = (
        added.groupBy("key", "start", "end")
        .agg(F.min("kind").alias("kind"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", order.alias("order"), "kind", "end")).alias("added"))
    )
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(NAMED_SPANS))))
    return found.join(added, "key", "left").select("key", "doc_id", "base", spans.alias("spans"))


@F.pandas_udf(T.StringType())
def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts with every span replaced by its kind in angle brackets; of overlapping ones, the first.

    Where `spans` is null they are those of known formats, found here.
    """
    results = []
    for text, given in zip(texts, spans, strict=True):
        if text is None:
            results.append(None)
            continue
        found = base_spans(text) if given is None else [(s["start"], s["order"], s["kind"], s["end"]) for s in given]
        pieces, at = [], 0
        for start, _, kind, end in found:
            if start >= at:
                pieces += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        results.append("".join([*pieces, text[at:]]))
    return pd.Series(results, dtype=object)


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **learning: float) -> DataFrame:
    """`docs` with personal data in `text_col` replaced by its kind; all other columns and rows stay.

    Only spans learnt from their surroundings are joined to the texts.  Known formats are found again while
    replacing, which costs less than moving all texts to meet their spans.
    """
    found = find(docs, id_col, text_col, **learning).where(F.size("spans") > F.size("base"))
    found = written(found.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"]))
    key = F.xxhash64(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")))
    joined = docs.withColumn("_key", key).join(found, "_key", "left")
    return joined.withColumn(text_col, masked(text_col, "_spans")).select(*docs.columns)
