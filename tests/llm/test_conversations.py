"""Repairs of made-up, deliberately damaged conversations against a search over all edits."""

import hashlib
import heapq
import random

import numpy as np
import pytest

from campuslens.llm import conversations

NAMES = {"u": "user", "a": "assistant"}
AFTER = {"u": 2, "a": 3}


def searched(rows):
    """The report of one conversation, its (turn, role, text) in order, by a best-first search on (cost, audit)."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, at, state, out = heapq.heappop(heap)
        if at == len(rows) and state in (0, 3):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        due = "a" if state == 2 else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, AFTER[due], (*out, f"{NAMES[due]}:")))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, out))
        if faults[at] in ("", "truncated"):
            extra = faults[at] == "truncated"
            heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, AFTER[due], (*out, f"{NAMES[due]}:{text}")))
            if role[:1] == due or (role[:1] == "s" and state == 0):
                kept = AFTER[due] if role[:1] == due else 1
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, kept, (*out, f"{role}:{text}")))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def conversation(pick, length):
    roles = ["user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Cut", "", None, " \n", "Long? " * 9, "é."]
    turns = [pick.choice([None, *range(length)]) for _ in range(length)]
    return [(t, pick.choices(roles, [6, 6, 2, 1, 1, 1])[0], pick.choice(texts)) for t in turns]


def in_order(rows):
    filled = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    return sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_equals_a_search_over_all_edits(spark):
    pick = random.Random(8)
    talks = {i: conversation(pick, pick.choice([1, 2, 3, 5, 8, 60])) for i in range(150)}
    talks[None] = conversation(pick, 4)
    rows = [(i, *row, 5, "x") for i, talk in talks.items() for row in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code int, key_a string")
    report = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table).collect()}
    assert report == {i: searched(in_order(talk)) for i, talk in talks.items()}
    repaired = {}
    for row in sorted(conversations.repaired_turns(table).collect(), key=lambda r: r.turn):
        repaired.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert {i: hashlib.sha256("\n".join(repaired.get(i, [])).encode()).hexdigest() for i in talks} == {
        i: values[-1] for i, values in report.items()
    }


@pytest.mark.parametrize("window", [1, 2, 7, 1000])
def test_audits_do_not_depend_on_the_window(monkeypatch, window):
    pick = np.random.default_rng(window)
    sizes = pick.integers(1, 20, 30)
    code = pick.integers(0, 4, sizes.sum()) | pick.choice([0, 0, 4, 8], sizes.sum())
    costs = conversations.least_costs(code, sizes)
    whole = conversations.least_audits(code, sizes, costs)
    monkeypatch.setattr(conversations, "WINDOW", window)
    assert conversations.least_audits(code, sizes, costs) == whole


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversations.repair_report(table).collect() == []
    assert conversations.repaired_turns(table).collect() == []
