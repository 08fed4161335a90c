"""Importance resampling against a direct computation on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from campuslens.llm import resampling

SCHEMA = "doc_id long, text string, weight int, line string, n int"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 10000 for run in runs], len(words)


def expected(texts, target):
    found = [buckets(t) for t in texts]
    source = Counter(b for features, _ in found for b in features)
    wanted = Counter(b for t in target for b in buckets(t)[0])
    s, t = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000)))) for b in range(10000)]
    rows = []
    for i, (features, n) in enumerate(found):
        drawn = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        weight = sum(gain[b] for b in features)
        rows.append([i, len(features), weight, weight + noise, None, n])
    eligible = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[: 5 * len(eligible) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def test_equals_a_direct_computation(spark):
    pick = random.Random(4)
    known = ["the", "The", "ÉCOLE", "x1", "a-b", "日本", "don't", "end."]
    lines = [" ".join(pick.choices(known, k=pick.randint(0, 12))) for _ in range(30)]
    texts = ["\n".join(pick.choices(lines, k=pick.randint(1, 6))) for _ in range(120)]
    texts += [None, "", "\n\n", " one\ntwo\nthree\n\nfour ", "b " * 9000, texts[0], texts[1]]
    target = ["the école of x1", None, "日本\nx1"]
    docs = spark.createDataFrame([(i, t, 1, "l", 2) for i, t in enumerate(texts)], SCHEMA)
    aims = spark.createDataFrame([(t, "other") for t in target], "text string, n string")
    rows = sorted(tuple(r) for r in resampling.resample(docs, aims).collect())
    assert rows == expected(texts, target)
    assert sum(r[4] is not None for r in rows) > 2


def test_repeated_rows_keep_their_own_row(spark):
    docs = spark.createDataFrame([(1, "a b\nc"), (1, "a b\nc"), (1, "d"), (None, None)], "doc_id long, text string")
    rows = resampling.resample(docs, docs.limit(0)).collect()
    assert sorted((r.doc_id or 0, r.n_features) for r in rows) == [(0, 0), (1, 1), (1, 6), (1, 6)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(docs, docs).collect() == []
