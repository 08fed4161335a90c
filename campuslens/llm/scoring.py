"""Score texts with a byte model by partial matching, beside a plain count of their words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import releasing, texts, written
from campuslens.llm.language import rows_of, summed

END = b"\n"
STOP = b"\0"
DEPTH = 5
# Counts of grams this short are few and go to every task; longer ones stay with those that end alike.
SHORT = 3
COUNTED = "word binary, n long"
GRAMS = "gram long, trained long, n long"
CHANCES = "gram long, word binary, n long, chance double"
SCORED = "row long, doc_id long, word binary, n long, tokens long, known long, base double, score double"


def tokens(text: bytes) -> list[bytes]:
    """Words in lower case (A to Z only), then one end."""
    return [*text.lower().split(), END]


def contexts(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and of its stop: the byte with the DEPTH bytes before it; each text's first.

    Blanks are bytes as others, so a context reaches into the words before.  Zeros stand before a text.
    """
    data = np.frombuffer(b"".join(b"\0" * DEPTH + p + STOP for p in parts), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    grams = data.copy()
    for back in range(1, DEPTH + 1):
        grams[back:] |= data[:-back] << np.uint64(8 * back)
    first = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(parts) + 1) * DEPTH, sizes)
    return grams[inside], first


def suffix(grams: np.ndarray, size: int) -> np.ndarray:
    """The last `size` bytes."""
    return grams & np.uint64((1 << 8 * size) - 1)


class ByteModel:
    """A trie of byte contexts in sorted arrays, one pair for each context length.

    `counts` has packed grams and occurrences for each gram length from 1 to DEPTH + 1.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.levels = []
        for size, (grams, times) in enumerate(counts, 1):
            order = np.argsort(grams)
            grams, times = grams[order], times[order].astype(np.float64)
            known, total = summed(grams >> np.uint64(8), times)
            _, kinds = summed(grams >> np.uint64(8), np.ones(len(grams)))
            hidden = np.zeros(len(known))
            if size > 1:  # what the next shorter context has of the bytes seen in this one
                at, found = rows_of(self.levels[-1][0], suffix(grams, size - 1))
                _, hidden = summed(grams >> np.uint64(8), np.where(found, self.levels[-1][1][at], 0.0))
            self.levels.append((grams, times, known, total, kinds, hidden))

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of each gram's last byte after the others.

        From the longest known context down: a byte seen there takes its count less one half; the
        halves of all bytes seen there are left for an escape to the next shorter context, in which the bytes
        already ruled out no longer count.
        """
        result = np.zeros(len(grams))
        open_, hidden, ruled_out = np.arange(len(grams)), np.zeros(len(grams)), np.zeros(len(grams))
        for size in range(len(self.levels), 0, -1):
            keys, times, known, total, kinds, hides = self.levels[size - 1]
            wanted = suffix(grams[open_], size)
            context, exists = rows_of(known, wanted >> np.uint64(8))
            at, seen = rows_of(keys, wanted)
            left = np.where(exists, kinds[context] - ruled_out[open_], 0.0)
            mass = np.where(exists, total[context] - hidden[open_], 0.0)
            useful = left > 0
            share = np.where(seen, times[at] - 0.5, left / 2)
            result[open_[useful]] += np.log10(share[useful] / mass[useful])
            hidden[open_] = np.where(exists, hides[context], 0.0)
            ruled_out[open_] = np.where(exists, kinds[context], 0.0)
            open_ = open_[~(seen & useful)]
        result[open_] -= np.log10(257 - np.minimum(ruled_out[open_], 256))
        return result


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens(text.as_py()))
            if len(counts) > 400_000:
                yield _count_batch(counts)
                counts = Counter()
    yield _count_batch(counts)


def _count_batch(counts: Counter) -> pa.RecordBatch:
    columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n"])


def _grams(training: bool):
    """Counts the distinct grams of texts; `trained` is the count in training text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                waiting.append(contexts([t.lower() for t in batch["text"].slice(at, 500).to_pylist()])[0])
                size += len(waiting[-1])
                if size > 4_000_000:
                    keys, times = _merged(keys, times, waiting)
                    waiting, size = [], 0
                    if len(keys) > 2_000_000:
                        yield _gram_batch(keys, times, training)
                        keys, times = keys[:0], times[:0]
        if waiting:
            keys, times = _merged(keys, times, waiting)
        yield _gram_batch(keys, times, training)

    return releasing(counted)


def _merged(keys: np.ndarray, times: np.ndarray, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    new, n = np.unique(np.concatenate(grams), return_counts=True)
    return summed(np.concatenate([keys, new]), np.concatenate([times, n]))


def _gram_batch(keys: np.ndarray, times: np.ndarray, training: bool) -> pa.RecordBatch:
    columns = [pa.array(keys.view(np.int64)), pa.array(times if training else np.zeros_like(times)), pa.array(times)]
    return pa.RecordBatch.from_arrays(columns, ["gram", "trained", "n"])


def gram_words(grams: np.ndarray) -> pa.Array:
    """Each gram as a binary key that no word can be: a blank and its 8 bytes."""
    data = np.full((len(grams), 9), ord(" "), np.uint8)
    data[:, 1:] = grams.astype("<u8").view(np.uint8).reshape(-1, 8)
    offsets = np.arange(len(grams) + 1, dtype=np.int32) * 9
    return pa.Array.from_buffers(pa.binary(), len(grams), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _chances(shared):
    """The log-probability of each gram, from the counts of all grams that share its last SHORT bytes of context."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        grams, trained, n = (table[c].to_numpy() for c in ("gram", "trained", "n"))
        grams = grams.view(np.uint64)
        seen = trained > 0
        levels = list(shared.value)
        if seen.any():
            levels += [summed(suffix(grams[seen], size), trained[seen]) for size in range(SHORT + 1, DEPTH + 2)]
        model = ByteModel(levels)
        for at in range(0, len(grams), 100_000):
            part = grams[at : at + 100_000]
            columns = [pa.array(part.view(np.int64)), gram_words(part), pa.array(n[at : at + 100_000]), pa.array(model.log10(part))]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "word", "n", "chance"])

    return releasing(scored)


def gram_chances(training: DataFrame, others: DataFrame) -> DataFrame:
    """Every gram of all texts with its occurrences and its log-probability after all training text."""
    counted = training.mapInArrow(_grams(True), GRAMS).unionByName(others.mapInArrow(_grams(False), GRAMS))
    counts = written(counted.groupBy("gram").agg(F.sum("trained").alias("trained"), F.sum("n").alias("n")))
    ends = F.col("gram").bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    short = counts.where("trained > 0").groupBy(ends.alias("gram")).agg(F.sum("trained").alias("n")).toArrow()
    grams, times = short["gram"].to_numpy().view(np.uint64), short["n"].to_numpy()
    levels = [summed(suffix(grams, size), times) for size in range(1, SHORT + 1)] if len(grams) else []
    shared = training.sparkSession.sparkContext.broadcast(levels)
    context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    return written(counts.repartition(context).mapInArrow(_chances(shared), CHANCES))


class CommonGrams:
    """Log-probabilities of common grams, each in the one slot that its hash names.

    Of grams with the same slot the last given one stays; the others are not found here.
    """

    def __init__(self, grams: np.ndarray, chances: np.ndarray):
        self.bits = max(10, int(len(grams)).bit_length() + 1)
        self.grams = np.full(1 << self.bits, ~np.uint64(0))
        self.chances = np.zeros(1 << self.bits)
        slots = self.slots(grams)
        self.grams[slots] = grams
        kept = self.grams[slots] == grams
        self.chances[slots[kept]] = chances[kept]

    def slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-probability of each gram, 0 if it isn't here, and whether it is."""
        slots = self.slots(grams)
        found = self.grams[slots] == grams
        return np.where(found, self.chances[slots], 0.0), found


def commonest(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the largest `n`, at most `most`: all those that reach some power of two."""
    bins = counts.groupBy(F.floor(F.log2("n")).alias("bin")).count().orderBy(F.desc("bin")).collect()
    least, held = 62, 0
    for row in bins:
        held += row["count"]
        if held > most:
            break
        least = row["bin"]
    return counts.where(F.col("n") >= F.lit(2**least))


def score(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_grams: int = 1_500_000,
    common_words: int = 200_000,
) -> DataFrame:
    """One row per document with its log10 probabilities, learnt from the rows where `training` holds.

    `score` is that of the byte model; `base_score` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over the
    tokens, with c the token's count in training, N all tokens there (`train_tokens`) and V distinct ones.
    All training text is counted and every context of the byte model is kept.  Tasks hold the commonest
    grams and words, at most `common_grams` and `common_words`; the others meet their values in a join.
    A null text is empty: one end.  Repeated rows and null ids keep rows.
    """
    training = F.coalesce(training, F.lit(False))
    trained, others = (texts(docs.where(c), id_col, text_col).select("text") for c in (training, ~training))
    counts = trained.mapInArrow(_counted, COUNTED).groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = written(counts)
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    chances = gram_chances(trained, others)
    table = commonest(chances.select("gram", "n", "chance"), common_grams).toArrow().sort_by("n")
    model = CommonGrams(table["gram"].to_numpy().view(np.uint64), table["chance"].to_numpy())
    known = commonest(vocabulary, common_words).toArrow()
    known = dict(zip(known["word"].to_pylist(), known["n"].to_pylist(), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast((model, known))
    size = total + 0.5 * (distinct + 1)
    parts = texts(docs, id_col, text_col).mapInArrow(_scorer(shared, size), SCORED)
    counted = vocabulary.select("word", F.col("n").alias("c"), F.lit(None).cast("double").alias("chance"))
    counted = counted.unionByName(chances.select("word", F.lit(None).cast("long").alias("c"), "chance"))
    joined = parts.join(counted, "word", "left")
    rare = F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(size))
    rare = F.when(F.col("chance").isNull(), rare).otherwise(0.0)
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("tokens").alias("n_tokens"),
            (F.sum("known") + F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0))).alias("n_known"),
            (F.sum("base") + F.sum(rare)).alias("base_score"),
            (F.sum("score") + F.sum(F.coalesce(F.col("n") * F.col("chance"), F.lit(0.0)))).alias("score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def _uncommon(rows: np.ndarray, grams: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """Rows of SCORED for grams that need a join."""
    none = pa.nulls(len(rows), pa.int64())
    counts, sums = pa.array(np.zeros(len(rows), np.int64)), pa.array(np.zeros(len(rows)))
    columns = [pa.array(rows), none, gram_words(grams), pa.array(times), counts, counts, sums, sums]
    return pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in SCORED.split(", ")])


def _scorer(shared, size: float, cache_words: int = 400_000):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value
        place: dict[bytes, int] = {}
        values = np.zeros((0, 2))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                whole = part["text"].to_pylist()
                split = [tokens(text) for text in whole]
                if len(place) > cache_words:
                    place, values = {}, values[:0]
                if new := list(set().union(*split).difference(place)):
                    place.update(zip(new, range(len(place), len(place) + len(new)), strict=True))
                    times = np.fromiter((known.get(w, 0) for w in new), np.float64, len(new))
                    base = np.where(times > 0, np.log10((times + 0.5) / size), 0.0)
                    values = np.concatenate([values, np.column_stack([base, times > 0])])
                grams, first = contexts([text.lower() for text in whole])
                chances, found = model.find(grams)
                missed = np.flatnonzero(~found)
                owner = np.searchsorted(first, missed, "right").astype(np.uint64) - np.uint64(1)
                pairs, times = np.unique(owner << np.uint64(48) | grams[missed], return_counts=True)
                yield _uncommon(row + (pairs >> np.uint64(48)).astype(np.int64), suffix(pairs, DEPTH + 1), times)
                # One row for a document, under a word that no text can hold, and one for each uncommon word.
                rows = []
                scores = np.add.reduceat(chances, first).tolist()
                for doc_id, words, score in zip(part["doc_id"].to_pylist(), split, scores, strict=True):
                    own = values[np.fromiter(map(place.__getitem__, words), np.int64, len(words))]
                    base, common = own.sum(0).tolist()
                    rows.append((row, doc_id, b"  %d" % row, 0, len(words), int(common), base, score))
                    if common < len(words):
                        uncommon = Counter(words[i] for i in np.flatnonzero(own[:, 1] == 0).tolist())
                        rows += [(row, None, word, n, 0, 0, 0.0, 0.0) for word, n in uncommon.items()]
                    row += 1
                types = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.float64(), pa.float64()]
                names = [column.split()[0] for column in SCORED.split(", ")]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return scored
