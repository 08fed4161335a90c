"""Identify the language of texts with interpolated Kneser-Ney character models."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.common import releasing, written

ORDER = 4
LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
# The cross-entropy of a text as short as this says half as much about a bad fit.
SHORT = 20
PREDICTION = "lang string, score double, misfit double, rejected boolean"
PREDICTION_FIELDS = PREDICTION.replace(" ", ":").replace(",:", ",")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    found = LETTERS.findall(text.lower()) if text else []
    if all(map(str.isalpha, found)):
        return found
    # The pattern also takes signs such as fractions and raised digits, which part words.
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def packed_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram of ORDER characters that ends at each character of each word, and each word's first.

    A character takes 16 bits.  Words are padded with zeros before and one zero, their end, after.
    """
    text = "".join("\0" * (ORDER - 1) + w + "\0" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) & np.uint64(0xFFFF)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + ORDER
    grams = codes.copy()
    for back in range(1, ORDER):
        grams[back:] |= codes[:-back] << np.uint64(16 * back)
    inside = np.ones(len(codes), bool)
    begins = np.cumsum(sizes) - sizes
    for pad in range(ORDER - 1):
        inside[begins + pad] = False
    counts = sizes - ORDER + 1
    return grams[inside], np.cumsum(counts) - counts


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their rows of values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(values[order], first, axis=0)


def rows_of(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted `keys` hold each wanted key, and whether they do."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModel:
    """Character models of all languages in shared sorted arrays, one column for each language.

    For every n up to ORDER: the sorted n-grams with the interpolated probability of their last
    character, and the sorted contexts with the share of probability that goes to shorter contexts.
    """

    def __init__(self, counts: pd.DataFrame):
        """`counts` has `lang`, `word` and `n`, the word's occurrences in texts of the language."""
        self.languages = sorted(counts["lang"].unique())
        words, rows = np.unique(counts["word"].to_numpy(object), return_inverse=True)
        weights = np.zeros((len(words), len(self.languages)))
        np.add.at(weights, (rows, np.searchsorted(self.languages, counts["lang"])), counts["n"])
        grams, first = packed_grams(words.tolist())
        owner = np.repeat(np.arange(len(words)), np.diff(np.append(first, len(grams))))
        levels = [summed(grams, weights[owner])]
        for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the distinct characters before them
            keys, count = levels[0]
            levels.insert(0, summed(keys & np.uint64((1 << 16 * n) - 1), (count > 0).astype(float)))
        self.floor = 1 / (len(levels[0][0]) + 1)
        self.levels = []
        for n, (keys, count) in enumerate(levels, 1):
            contexts, total = summed(keys >> np.uint64(16), count)
            _, kinds = summed(keys >> np.uint64(16), (count > 0).astype(float))
            once, twice = (count == 1).sum(0), (count == 2).sum(0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            group, _ = rows_of(contexts, keys >> np.uint64(16))
            own = np.maximum(count - discount, 0) / np.maximum(total[group], 1)
            below = self.probabilities(keys, n - 1)
            self.levels.append((keys, own + backoff[group] * below, contexts, backoff))
        self.limits = np.full(len(self.languages), np.inf)

    def probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of each n-gram's last character in each language, with contexts of up to order - 1."""
        result = np.full((len(grams), len(self.languages)), self.floor)
        for n, (keys, probability, contexts, backoff) in enumerate(self.levels[:order], 1):
            wanted = grams & np.uint64((1 << 16 * n) - 1)
            at, known = rows_of(contexts, wanted >> np.uint64(16))
            result *= np.where(known[:, None], backoff[at], 1.0)
            at, known = rows_of(keys, wanted)
            result[known] = probability[at[known]]
        return result

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, then its number of characters with its end."""
        grams, first = packed_grams(words)
        scores = np.add.reduceat(np.log(self.probabilities(grams)), first, axis=0)
        return np.column_stack([scores, np.diff(np.append(first, len(grams)))])


class Identifier:
    """Scores whole texts, keeping the scores of a bounded number of words."""

    def __init__(self, model: LanguageModel, cache_words: int = 150_000):
        self.model, self.cache_words = model, cache_words
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages) + 1))

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the mean negative log-probability of a character in each language, and characters."""
        if len(self.rows) > self.cache_words:
            self._clear()
        split = [words_of(t) for t in texts]
        if new := list(set().union(*split).difference(self.rows)):
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            parts = [self.model.word_scores(new[at : at + 10_000]) for at in range(0, len(new), 10_000)]
            self.scores = np.concatenate([self.scores, *parts])
        totals = np.array(
            [self.scores[np.fromiter(map(self.rows.__getitem__, w), np.int64, len(w))].sum(0) for w in split]
        ).reshape(len(split), -1)
        length = totals[:, -1]
        return -totals[:, :-1] / np.maximum(length, 1)[:, None], length

    def predict(self, texts: list[str | None], evidence: float = 40.0) -> pd.DataFrame:
        """The language of least cross-entropy, its share of belief, and whether even that fits badly.

        The characters of a text depend on each other, so they count as `evidence` ones at most.
        """
        entropy, length = self.entropies(texts)
        best = entropy.argmin(1)
        least = entropy.min(1)
        belief = np.exp(-(entropy - least[:, None]) * np.minimum(length, evidence)[:, None])
        lettered = length > 0
        misfit = least * length / (length + SHORT)
        return pd.DataFrame(
            {
                "lang": np.where(lettered, np.array(self.model.languages, object)[best], UNDETERMINED),
                "score": np.where(lettered, 1 / belief.sum(1), 0.0),
                "misfit": np.where(lettered, misfit, 0.0),
                "rejected": ~lettered | (misfit > self.model.limits[best]),
            }
        )


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 600,
) -> LanguageModel | None:
    """Learn from at most `sample_docs` whole documents of each language, chosen by a hash of their ids.

    A text is rejected later when its misfit (its cross-entropy, less for short texts) is closer to that
    of random letters than to the largest of the sampled texts in its best language.  Rows without text
    or language are left out; without any labelled letter there is no model.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("text is not null and lang is not null")
    # All but a few hashes beyond the sample are left out before ranking, so that a common language stays small.
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    margin = sample_docs + 10 * sample_docs**0.5 + 100
    place = F.xxhash64("id") / 2.0**64 + 0.5
    chosen = (
        rows.select("id", "lang")
        .join(F.broadcast(sizes), "lang")
        .where(place * F.col("texts") < margin)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")))
        .where(F.col("rank") <= sample_docs)
        .select("id", "lang")
    )
    # The sample's ids are few by construction, so they may go to every task.
    sample = written(rows.join(F.broadcast(chosen), ["id", "lang"], "left_semi"))
    counts = sample.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word")
    counts = counts.agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    model = LanguageModel(counts)
    found = sample.select(predictor(model)("text").alias("p")).where("p.score > 0").groupBy("p.lang")
    for row in found.agg(F.max("p.misfit").alias("most")).collect():
        model.limits[model.languages.index(row["lang"])] = (row["most"] - np.log(model.floor)) / 2
    return model


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            counts.update((lang, w) for w in words_of(text))
        langs, words = zip(*counts, strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())],
            ["lang", "word", "n"],
        )


def predictor(model: LanguageModel):
    """A column function from text to a struct of `lang`, `score` (0 to 1), `misfit` and `rejected`.

    A text that is null or has no letter is `und` with score 0 and rejected.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(shared.value)
        for texts in batches:
            parts = [identifier.predict(texts.iloc[i : i + 500].tolist()) for i in range(0, len(texts), 500)]
            yield pd.concat(parts, ignore_index=True) if parts else identifier.predict([])

    return F.pandas_udf(releasing(predict), PREDICTION)


def identify(
    docs: DataFrame, model: LanguageModel | None, text_col: str | Column = "text", into: str = "language"
) -> DataFrame:
    """`docs` with a struct column `into`: each row is judged on its own whole text alone.

    Without a model every text is `und`, and none is rejected.
    """
    if model is None:
        unknown = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0), F.lit(False)).cast(f"struct<{PREDICTION_FIELDS}>")
        return docs.withColumn(into, unknown)
    return docs.withColumn(into, predictor(model)(text_col))
