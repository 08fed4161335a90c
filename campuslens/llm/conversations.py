"""Repair conversations with the cheapest edits that leave an optional system turn, then user and assistant in turn.

Edits are written as letters: `K` keeps a row (free), `R` gives it the role that is due (2), `D` deletes it (3) and `I`
inserts an empty row with the role that is due (2).  Blank rows and repetitions must go, and a text that is kept
without its end costs 1 more.  Of equally cheap repairs the one with the least string of letters, the audit, is taken.

Costs are found backwards from the end of each conversation.  Edits that lie on a cheapest repair are then ranked by
their next one, two, four, eight... letters, and the same doubled steps lead along the least of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

LETTERS = b"DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
ROLES = {2: "user", 3: "assistant"}
SPACE = " \t\n\x0b\x0c\r"

# States: 0 nothing yet, 1 after a system turn, 2 after a user, 3 after an assistant.
DUE = np.array([2, 2, 3, 2])
# The state after keeping a row whose role begins with another letter, s, u or a; -1 where that isn't allowed.
KEPT = np.array([[-1, -1, -1, -1], [1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1]])
AT_END = np.array([0, 4, 2, 0])
NEVER = np.int64(1) << 40

BLANK, TRUNCATED = 4, 8
WINDOW = 1 << 18
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


@dataclass
class Plan:
    """What is known of a task's conversations before their texts are read."""

    ids: list
    sizes: np.ndarray
    counts: dict[str, np.ndarray]
    audits: list[bytes]


def _arcs(code: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Costs to the end and next states of the edits D, I, K and R in each state, given the costs `after` the row.

    The cost of an insertion is left open, since it stays before the same row.
    """
    rows = len(code)
    role, must, cut = code & 3, (code & BLANK) > 0, ((code & TRUNCATED) > 0).astype(np.int64)[:, None]
    state = np.empty((rows, 4, 4), np.int64)
    state[:, :, DELETE] = np.arange(4)
    state[:, :, INSERT] = state[:, :, REROLE] = DUE
    state[:, :, KEEP] = KEPT[role]
    cost = np.full((rows, 4, 4), NEVER)
    cost[:, :, DELETE] = 3 + after
    free = ~must[:, None]
    cost[:, :, REROLE] = np.where(free, 2 + cut + after[:, DUE], NEVER)
    kept = state[:, :, KEEP]
    cost[:, :, KEEP] = np.where(free & (kept >= 0), cut + np.take_along_axis(after, np.maximum(kept, 0), 1), NEVER)
    return cost, state


def least_costs(code: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Cost from each place and state to the end of its conversation; a conversation of n rows has n + 1 places."""
    ends = np.cumsum(sizes + 1) - 1
    rows_end = np.cumsum(sizes)
    costs = np.empty((len(code) + len(sizes), 4), np.int64)
    costs[ends] = AT_END
    longest_first = np.argsort(-sizes, kind="stable")
    lengths = -sizes[longest_first]
    for step in range(1, int(sizes.max(initial=0)) + 1):
        some = longest_first[: np.searchsorted(lengths, -step, "right")]
        best = _arcs(code[rows_end[some] - step], costs[ends[some] - step + 1])[0].min(axis=2)
        user, assistant = best[:, 2], best[:, 3]
        best[:, 2], best[:, 3] = np.minimum(user, 2 + assistant), np.minimum(assistant, 2 + user)
        best[:, :2] = np.minimum(best[:, :2], 2 + best[:, 2:3])
        costs[ends[some] - step] = best
    return costs


def _least_paths(first: int, code: np.ndarray, costs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The least cheapest edits from each node of `starts` to the end of these places (or of its conversation).

    A node is 4 * place + state, counted over all places; `code` is -1 at the end of a conversation and `costs` has
    one place more.  Returns the letters of all paths, their numbers of letters and the nodes that they lead to.
    """
    places = len(code)
    total, state = _arcs(np.maximum(code, 0), costs[1:])
    total[code < 0] = NEVER
    total[:, :, INSERT] = 2 + costs[:-1][:, DUE]
    node, letter = np.divmod(np.flatnonzero(total == costs[:-1, :, None]), 4)
    to = 4 * (node // 4 + (letter != INSERT)) + state[node // 4, node % 4, letter]
    # Letters of a node's edits differ and are in order, so its first edit has the least rank of one letter.
    edits = len(node)
    least = np.searchsorted(node, np.arange(4 * places + 1))
    onward = np.append(np.where(to < 4 * places, least[np.minimum(to, 4 * places)], edits), edits)
    onward[:-1][np.append(node, -1)[onward[:-1]] != to] = edits
    steps, rank = [], np.append(letter + 1, 0)
    while True:
        steps.append(onward)
        rank = np.unique(rank * (edits + 5) + rank[onward], return_inverse=True)[1]
        if (onward == edits).all():
            break
        onward = onward[onward]
    begins, stops = least[starts - 4 * first], least[starts - 4 * first + 1]
    at = np.array([b + rank[b:s].argmin() if s > b else edits for b, s in zip(begins, stops, strict=True)], np.int64)
    path, place = np.flatnonzero(at < edits), np.zeros((at < edits).sum(), np.int64)
    at = at[path]
    for power in reversed(range(len(steps))):
        far = steps[power][at]
        there = far < edits
        at, path = np.append(at, far[there]), np.append(path, path[there])
        place = np.append(place, place[there] + (1 << power))
    order = np.lexsort((place, path))
    lengths = np.bincount(path, minlength=len(starts))
    reached = starts.copy()
    last = np.cumsum(lengths) - 1
    reached[lengths > 0] = to[at[order]][last[lengths > 0]] + 4 * first
    return letter[at[order]], lengths, reached


def least_audits(code: np.ndarray, sizes: np.ndarray, costs: np.ndarray) -> list[bytes]:
    """The audit of each conversation, found over WINDOW places at a time."""
    begins = np.cumsum(sizes + 1) - sizes - 1
    placed = np.full(len(costs), -1)
    placed[np.arange(len(code)) + np.repeat(np.arange(len(sizes)), sizes)] = code
    parts: list[list[bytes]] = [[] for _ in sizes]
    costs = np.vstack([costs, AT_END])
    open_number, open_node = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for first in range(0, len(placed), WINDOW):
        last = min(first + WINDOW, len(placed))
        fresh = np.flatnonzero((begins >= first) & (begins < last))
        numbers, starts = np.append(open_number, fresh), np.append(open_node, 4 * begins[fresh])
        letters, lengths, reached = _least_paths(first, placed[first:last], costs[first : last + 1], starts)
        text, at = np.frombuffer(LETTERS, np.uint8)[letters].tobytes(), 0
        for number, length in zip(numbers.tolist(), lengths.tolist(), strict=True):
            parts[number].append(text[at : at + length])
            at += length
        further = reached >= 4 * last
        open_number, open_node = numbers[further], reached[further]
    return [b"".join(part) for part in parts]


def _repeated(number: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Rows whose keys an earlier row of the same conversation has."""
    order = np.lexsort((*keys, number))
    same = np.ones(max(len(order) - 1, 0), bool)
    for values in (number, *keys):
        same &= np.diff(values[order]) == 0
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = True
    return repeated


def planned(ids: list, sizes: np.ndarray, code: np.ndarray, keys: list[np.ndarray], turn: np.ndarray) -> Plan:
    """Faults, costs and audits of conversations given row by row; `turn` is NaN-free, with the least value for null."""
    number = np.repeat(np.arange(len(sizes)), sizes)
    blank = (code & BLANK) > 0
    duplicate = _repeated(number, keys) & ~blank
    truncated = ((code & TRUNCATED) > 0) & ~blank & ~duplicate
    code = (code & 3) | np.where(blank | duplicate, BLANK, 0) | np.where(truncated, TRUNCATED, 0)
    costs = least_costs(code, sizes)

    def per_conversation(rows: np.ndarray) -> np.ndarray:
        return np.bincount(number[rows], minlength=len(sizes))

    inside = np.diff(number) == 0
    role = code & 3
    legal = np.isin(4 * role[:-1] + role[1:], [4 * 1 + 2, 4 * 2 + 3, 4 * 3 + 2])
    timed = np.flatnonzero(turn > np.iinfo(np.int64).min)
    gaps = np.zeros(len(sizes), np.int64)
    if len(timed):
        owner, when = number[timed], turn[timed]
        begins = np.flatnonzero(np.append(True, np.diff(owner) != 0))
        ends = np.append(begins[1:], len(timed)) - 1
        changes = np.append(True, (np.diff(owner) != 0) | (np.diff(when) != 0))
        gaps[owner[begins]] = when[ends] - when[begins] + 1 - np.add.reduceat(changes.astype(np.int64), begins)
    counts = {
        "gaps": gaps,
        "blank": per_conversation(blank),
        "duplicate": per_conversation(duplicate),
        "truncated": per_conversation(truncated),
        "illegal": per_conversation(np.flatnonzero(inside & ~legal)),
        "cost": costs[np.cumsum(sizes + 1) - sizes - 1, 0],
    }
    return Plan(ids, sizes, counts, least_audits(code, sizes, costs))


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each task's conversations twice: first without their texts, to plan the repair, then with them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    seen = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.greatest(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0))
    code = (
        F.when(F.col("role") == "", 0).otherwise(initial)
        + F.when(seen == "", BLANK).when(F.right(seen, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    ).cast("int")
    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text")
    ).select(
        "*",
        code.alias("code"),
        F.substring("text", 1, 64).alias("head"),
        F.xxhash64("role", "text").alias("key_a"),
        F.xxhash64("text", "role").alias("key_b"),
    )
    planning = rows.withColumn("text", F.lit(None).cast("string"))
    both = planning.withColumn("texts", F.lit(False)).unionByName(rows.withColumn("texts", F.lit(True)))
    order = ["texts", F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), "role", "head", "key_a"]
    dealt = both.repartition("conv_id").sortWithinPartitions(*order)
    return dealt.select("texts", "conv_id", "turn", "code", "key_a", "key_b", "role", "text")


def _plan(batches: Iterator[pa.RecordBatch]) -> tuple[Plan, Iterator[pa.RecordBatch]]:
    """The plan of all conversations of a task, and the batches of texts that follow."""
    ids, begins, parts, rows, rest = [], [], [], 0, None
    for batch in batches:
        planning = batch.num_rows - batch["texts"].true_count
        head = batch.slice(0, planning)
        for at, conv_id in enumerate(head["conv_id"].to_pylist(), rows):
            if not ids or conv_id != ids[-1]:
                ids.append(conv_id)
                begins.append(at)
        turn = head["turn"].fill_null(np.iinfo(np.int64).min)
        parts.append([head["code"].to_numpy(), head["key_a"].to_numpy(), head["key_b"].to_numpy(), turn.to_numpy()])
        rows += planning
        if planning < batch.num_rows:
            rest = batch.slice(planning)
            break
    code, *keys, turn = (np.concatenate(column) for column in zip(*parts, strict=True)) if parts else [np.zeros(0, np.int64)] * 4
    sizes = np.diff(np.array([*begins, rows], np.int64))

    def texts() -> Iterator[pa.RecordBatch]:
        if rest is not None:
            yield rest
            yield from batches

    return planned(ids, sizes, code.astype(np.int64), keys, turn), texts()


def _edited(plan: Plan, texts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str | None, str | None]]:
    """Number of the conversation, letter, role and text of every edit in order; deleted rows have no role."""
    rows = (row for batch in texts for row in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True))
    for number, audit in enumerate(plan.audits):
        state = 0
        for letter in audit.decode():
            role, text = ("", "") if letter == "I" else next(rows)
            if letter == "D":
                yield number, letter, None, None
                continue
            state = int(KEPT["sua".index(role[0]) + 1][state] if letter == "K" else DUE[state])
            yield number, letter, role if letter == "K" else ROLES[state], text


def _type_of(turns: DataFrame, id_col: str) -> DataType:
    return turns.select(F.col(id_col)).schema[0].dataType


def repaired_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The rows of all repaired conversations: `conv_id`, `turn` counted from 0, `role`, `text` and `edit`.

    Input as in repair_report.  A conversation of which nothing is left has no rows.
    """
    schema = f"conv_id {_type_of(turns, id_col).simpleString()}, turn long, role string, text string, edit string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, texts = _plan(batches)
        rows, size, last, turn = [], 0, -1, 0
        for number, letter, role, text in _edited(plan, texts):
            if role is None:
                continue
            turn = turn + 1 if number == last else 0
            last = number
            rows.append({"conv_id": plan.ids[number], "turn": turn, "role": role, "text": text, "edit": letter})
            size += len(text) + 100
            if size > 16 << 20:
                yield pa.RecordBatch.from_pylist(rows)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return _in_order(turns, id_col, turn_col, role_col, text_col).mapInArrow(repair, schema)


def repair_report(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair and a digest of the repaired text.

    `gaps` counts the turns missing between the first and the last; each row counts as `blank`, `duplicate` (role
    and text seen before) or `truncated` (no `.`, `!` or `?` at its end), whichever comes first; `illegal` counts
    neighbours whose roles can't follow each other.  The digest covers `role:text` of the repaired rows, joined by newlines.

    A null role or text is one space, null turns come first, and rows with the same turn are ordered by role and text.
    Rows without an id form one conversation; an empty table gives no rows; other columns are left out.  A task
    keeps some 100 bytes for each row of its conversations, but only one batch of texts, however long these are.
    """
    schema = ", ".join(
        [f"conv_id {_type_of(turns, id_col).simpleString()}", *(f"{name} long" for name in COUNTS)]
        + ["audit string", "repaired_sha256 string"]
    )

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, texts = _plan(batches)
        if not plan.ids:
            return
        digests = [hashlib.sha256() for _ in plan.ids]
        last = -1
        for number, _, role, text in _edited(plan, texts):
            if role is not None:
                digests[number].update((f"\n{role}:{text}" if number == last else f"{role}:{text}").encode())
                last = number
        columns = {"conv_id": plan.ids} | {name: plan.counts[name].astype(np.int64) for name in COUNTS}
        columns["audit"] = [audit.decode() for audit in plan.audits]
        columns["repaired_sha256"] = [digest.hexdigest() for digest in digests]
        yield pa.RecordBatch.from_pydict(columns)

    return _in_order(turns, id_col, turn_col, role_col, text_col).mapInArrow(report, schema)
