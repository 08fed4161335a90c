"""Find benchmark items in documents, small edits included."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import releasing

LEAKS = "array<struct<item_id: long, start: int, end: int, distance: int>>"
# A seed and the character after it fit into 8 bytes, a stretch into the 64 bits of a column of distances.
SEED, STRETCH = 7, 64
# Stretches are compared by so many classes of characters: equal ones always agree.
CLASSES = 64
MARGIN = 2 * STRETCH
HITS_AT_ONCE = 500_000


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


def edit_search(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between `item` and any part of `text`, and where the first such part ends.

    One bit per character of the item holds a column of the distance table.
    """
    size = len(item)
    mask, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = mask, 0, size
    best = size, 0
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise = down | (~(horizontal | up) & mask)
        fall = up & horizontal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & mask, fall << 1 & mask
        up, down = fall | (~(vertical | rise) & mask), rise & vertical
        if distance < best[0]:
            best = distance, end
    return best


def low_bytes(text: str) -> np.ndarray:
    """The low byte of each character, with a margin of zeros around."""
    return np.pad(characters(text).astype(np.uint8), MARGIN)


def eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes that begin at each place as one number, the first byte lowest."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mixed_bits(seeds: np.ndarray) -> np.ndarray:
    return (seeds * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


def one_edit(wanted: np.ndarray, there: np.ndarray, size: int) -> np.ndarray:
    """Whether the first `size` bytes of `wanted` begin `there` with at most one edit."""
    byte, one = np.uint64(8), np.uint64(1)
    mask = np.uint64((1 << 8 * size) - 1)
    differs = (wanted ^ there) & mask
    for shift in (4, 2, 1):
        differs |= differs >> np.uint64(shift)
    differs &= np.uint64(0x0101010101010101)
    rest = ~((differs & -differs) - one) & mask  # from the first differing byte on
    return (
        (differs & (differs - one) == 0)
        | ((wanted ^ there >> byte) & rest == 0)
        | ((wanted >> byte ^ there) & rest & mask >> byte == 0)
    )


class Seeds:
    """Pieces of items whose first `size` characters are looked up, sorted by these.

    An item with at most k edits is cut into k + 1 pieces, and neighbouring pieces form stretches.  Some
    stretch then has fewer edits than pieces, in it some pair of pieces has at most one edit (or a last
    single piece none), and in the pair one piece is intact.  So testing these in turn loses no copy.
    """

    def __init__(self, size: int, items: list[tuple[int, str, int]]):
        self.size = size
        self.mask = np.uint64((1 << 8 * size) - 1)
        rows, stretches = [], []
        for number, text, edits in items:
            data = low_bytes(text)
            words = eights(data)
            cuts = [i * len(text) // (edits + 1) for i in range(edits + 2)]
            together = max(1, STRETCH // (len(text) // (edits + 1) + 1))
            for first in range(0, edits + 1, together):
                last = min(first + together, edits + 1)
                begin, end = cuts[first], min(cuts[last], cuts[first] + STRETCH)
                for piece in range(first, last):
                    # The neighbour after an even piece begins at its end, that before an odd piece ends at its begin.
                    odd = (piece - first) % 2
                    side = -1 if odd else int(piece + 1 < last)
                    near = words[MARGIN + cuts[piece] - 8].byteswap() if odd else words[MARGIN + cuts[piece + 1]]
                    length = cuts[piece + 1] - cuts[piece]
                    rows.append((words[MARGIN + cuts[piece]] & self.mask, near, side, length, number, cuts[piece], len(stretches)))
                stretches.append((data[MARGIN + begin : MARGIN + end] % CLASSES, begin, last - first - 1))
        columns = list(zip(*rows, strict=True))
        order = np.argsort(np.array(columns[0], np.uint64), kind="stable")
        self.seeds, self.near = (np.array(c, np.uint64)[order] for c in columns[:2])
        self.side, self.length, self.number, self.offset, self.stretch = (np.array(c, np.int64)[order] for c in columns[2:])
        self.marks = np.zeros(1 << 20, bool)
        self.marks[mixed_bits(self.seeds)] = True
        self.sizes = np.array([len(s) for s, _, _ in stretches])
        self.begins, self.edits = (np.array([s[i] for s in stretches]) for i in (1, 2))
        self.places = np.zeros((len(stretches), CLASSES), np.uint64)
        for row, (codes, _, _) in enumerate(stretches):
            np.bitwise_or.at(self.places[row], codes, np.uint64(1) << np.arange(len(codes), dtype=np.uint64))

    def found(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of items and where in `data` they may begin, give or take their edits."""
        words = eights(data)
        at = np.flatnonzero(self.marks[mixed_bits(words & self.mask)])
        seeds = words[at] & self.mask
        first = np.searchsorted(self.seeds, seeds)
        times = np.searchsorted(self.seeds, seeds, "right") - first
        at, first, times = at[times > 0], first[times > 0], times[times > 0]
        parts = np.flatnonzero(np.diff(np.cumsum(times) // HITS_AT_ONCE)) + 1
        for at, first, times in zip(*(np.split(a, parts) for a in (at, first, times)), strict=True):
            which = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
            at = np.repeat(at, times)
            side = self.side[which]
            kept = [(at[side == 0], which[side == 0])]
            for way in (1, -1):
                here, row = at[side == way], which[side == way]
                inside = (here >= 8) & (here + self.length[row] < len(words))
                here, row = here[inside], row[inside]
                there = words[here + self.length[row]] if way == 1 else words[here - 8].byteswap()
                close = one_edit(self.near[row], there, self.size)
                kept.append((here[close], row[close]))
            at, which = (np.concatenate(c) for c in zip(*kept, strict=True))
            close = self.stretch_fits(data, at - self.offset[which], self.stretch[which])
            yield self.number[which[close]], (at - self.offset[which])[close]

    def stretch_fits(self, data: np.ndarray, starts: np.ndarray, stretch: np.ndarray) -> np.ndarray:
        """Whether each stretch has few enough edits in the item that may begin there; as edit_search."""
        if not len(starts):
            return np.zeros(0, bool)
        one, edits = np.uint64(1), self.edits[stretch]
        begin = starts + self.begins[stretch] - edits
        last = (self.sizes[stretch] - 1).astype(np.uint64)
        up, down = np.full(len(starts), ~np.uint64(0)), np.zeros(len(starts), np.uint64)
        distance = self.sizes[stretch].copy()
        best = distance.copy()
        for step in range(int((self.sizes[stretch] + 2 * edits).max())):
            equal = self.places[stretch, data[np.clip(begin + step, 0, len(data) - 1)] % CLASSES]
            vertical = equal | down
            horizontal = (((equal & up) + up) ^ up) | equal
            rise, fall = down | ~(horizontal | up), up & horizontal
            distance += (rise >> last & one).astype(np.int64) - (fall >> last & one).astype(np.int64)
            rise, fall = rise << one, fall << one
            up, down = fall | ~(vertical | rise), rise & vertical
            np.minimum(best, distance, out=best)
        return best <= edits


class ItemIndex:
    """Benchmark items ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], edits: float):
        self.items, self.edits = items, edits
        sizes: dict[int, list[tuple[int, str, int]]] = {}
        for number, (_, text) in enumerate(items):
            allowed = int(edits * len(text))
            sizes.setdefault(min(SEED, len(text) // (allowed + 1)), []).append((number, text, allowed))
        self.seeds = [Seeds(size, group) for size, group in sizes.items()]

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """Items in each text with at most `edits` edits per character, each at its best place."""
        leaks: list[list[dict]] = [[] for _ in texts]
        data = low_bytes("\0".join(text or "" for text in texts))
        begins = MARGIN + np.cumsum([0, *(len(text or "") + 1 for text in texts)])
        candidates: dict[tuple[int, int], set[int]] = {}
        for seeds in self.seeds:
            for numbers, starts in seeds.found(data):
                # An item that lost its first characters may seem to begin before its text, so its middle tells the text.
                middles = starts + np.array([len(self.items[n][1]) // 2 for n in numbers.tolist()], np.int64)
                owners = np.clip(np.searchsorted(begins, middles, "right") - 1, 0, len(texts) - 1)
                for owner, number, start in zip(owners.tolist(), numbers.tolist(), (starts - begins[owners]).tolist(), strict=True):
                    candidates.setdefault((owner, number), set()).add(start)
        for (i, number), begin in sorted(candidates.items()):
            if leak := self.verified(texts[i] or "", number, sorted(begin)):
                leaks[i].append(leak)
        return leaks

    def verified(self, text: str, number: int, starts: list[int]) -> dict | None:
        """The item's best place near the proposed ones, if it needs few enough edits there."""
        item_id, item = self.items[number]
        allowed = int(self.edits * len(item))
        best = (allowed + 1, 0, 0)
        reach = -len(item)
        for start in starts:
            if start <= reach:  # the last search went on past this place
                continue
            begin = max(0, start - allowed)
            reach = start + allowed
            part = text[begin : max(0, reach + len(item) + allowed)]
            distance, end = edit_search(item, part)
            if distance < best[0]:
                _, length = edit_search(item[::-1], part[:end][::-1])
                best = distance, begin + end - length, begin + end
        if best[0] <= allowed:
            return {"item_id": item_id, "start": best[1], "end": best[2], "distance": best[0]}
        return None


def item_indexes(
    benchmark: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    edits: float = 0.15,
    block_characters: int = 4_000_000,
) -> Iterator[ItemIndex]:
    """Indexes of at most `block_characters` each, so that what goes to every task stays small.

    Items that are null or shorter than 8 characters are left out: they would stand in any text.
    """
    items = benchmark.select(F.col(id_col).cast("long"), text_col).where(F.length(text_col) >= 8).distinct()
    block, held = [], 0
    for item_id, text in items.toLocalIterator():
        if block and held + len(text) > block_characters:
            yield ItemIndex(sorted(block, key=str), edits)
            block, held = [], 0
        block.append((item_id, text))
        held += len(text)
    if block:
        yield ItemIndex(sorted(block, key=str), edits)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", into: str = "leaks", **settings: float
) -> DataFrame:
    """`docs` with an array column `into` of the benchmark items in each text.

    An entry has `item_id`, `start`, `end` (in characters, exclusive) and `distance`, the edits.  A null or
    empty text has none; all rows and columns stay; without items every array is empty.  `settings` goes
    to item_indexes.
    """
    parts = [F.array().cast(LEAKS)]
    for index in item_indexes(benchmark, **settings):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        parts.append(_searcher(shared)(text_col))
    return docs.withColumn(into, F.concat(*parts))


def _searcher(shared):
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = shared.value
        for texts in batches:
            found = [leak for at in range(0, len(texts), 1000) for leak in index.leaks(texts.iloc[at : at + 1000].tolist())]
            yield pd.Series(found, dtype=object)

    return F.pandas_udf(releasing(search), LEAKS)
