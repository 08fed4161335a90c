"""Pack tokenized documents into fixed-length training sequences of even attention cost."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from campuslens.llm.common import releasing, texts

END_ID = 1
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long"
)
# The tokenizer's own pieces: contractions, runs of letters, single digits, runs of other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Lower-casing these letters depends on their neighbours or makes two characters of one.
CONTEXTUAL_CASE = ("Σ", "İ")
# Small Latin, Greek and Cyrillic letters: words of them are one piece each, and normalizing text leaves them as they are.
LETTERS = "".join(c for c in map(chr, range(ord("a"), 0x530)) if c.isalpha() and c.islower() and normalize("NFC", c) == c)
SIGNS = ".,;:!?*&%$#"


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers, with a bounded cache of words.

    The tokenizer never joins text across blanks, so a text's ids are those of its words in order.
    """

    def __init__(self, path: str, cache_words: int = 200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # the same vocabulary and merges, without the search for pieces
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.cache_words = cache_words
        self.words: dict[str, bytes] = {"": b""}
        self.reused: set[str] = set()
        self.stored: tuple[str, bytes, np.ndarray] | None = None

    def store(self) -> None:
        """Keep words that came up again in three long values until the next text, and free all others.

        Many small objects would keep the memory around them from being returned.
        """
        if self.stored is None:
            kept = [w for w in islice(self.reused, self.cache_words // 2) if w]
            ids = [self.words[w] for w in kept]
            self.stored = " ".join(kept), b"".join(ids), np.fromiter(map(len, ids), np.int32, len(ids))
            self.words, self.reused = {"": b""}, set()

    def _restore(self) -> None:
        if self.stored is not None:
            (words, data, sizes), self.stored = self.stored, None
            ends = np.cumsum(sizes, dtype=np.int64)
            for word, begin, end in zip(words.split(" "), (ends - sizes).tolist(), ends.tolist(), strict=False):
                self.words[word] = data[begin:end]
            self.reused = set(self.words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        self._restore()
        if len(self.words) > self.cache_words:
            # Words that came up again stay, half of the cache at most; most others occur once.
            self.words = {"": b""} | {w: self.words[w] for w in islice(self.reused, self.cache_words // 2)}
            self.reused = set()
        lowered = [(t if any(c in t for c in CONTEXTUAL_CASE) else t.lower()).replace("\n", " ") for t in texts]
        split = pc.split_pattern(pa.array(lowered, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        used = _strings(coded.dictionary)
        ids = list(map(self.words.get, used))
        new = [known is None for known in ids]
        self.reused.update(w for w, known in zip(used, ids, strict=True) if known is not None)
        self._learn(coded.dictionary.filter(pa.array(new, pa.bool_())))
        ids = [known or self.words[w] for w, known in zip(used, ids, strict=True)]
        return self._joined(ids, coded.indices.to_numpy(), split.offsets.to_numpy())

    @staticmethod
    def _joined(ids: list[bytes], words: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The ids of texts of which the words, numbers in ``ids``, lie between ``bounds``."""
        known = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, size = (np.cumsum(sizes) - sizes)[words], sizes[words]
        ends = np.concatenate(([0], np.cumsum(size)))
        joined = known[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], size)]
        ends = ends[bounds - bounds[0]].tolist()
        return [joined[begin:end].tobytes() for begin, end in zip(ends[:-1], ends[1:], strict=True)]

    def _learn(self, words: pa.Array) -> None:
        """Letters and the signs after them are separate pieces, so known letters need no new encoding."""
        letters = pc.utf8_rtrim(words, characters=SIGNS)
        plain = pc.match_substring_regex(letters, f"^[{LETTERS}]+$")
        whole, letters = _strings(words.filter(plain)), _strings(letters.filter(plain))
        ended = [(w, part, w[len(part) :]) for w, part in zip(whole, letters, strict=True) if len(w) > len(part)]
        self._encode_plain([w for w in set(letters) if w not in self.words])
        signs = {sign for _, _, sign in ended}.difference(self.words)
        self._encode_words(list(signs.union(_strings(words.filter(pc.invert(plain))))))
        for word, part, sign in ended:
            self.words[word] = self.words[part] + self.words[sign]

    def _encode_plain(self, words: list[str]) -> None:
        for at in range(0, len(words), 20_000):
            batch = words[at : at + 20_000]
            ids = np.asarray(self._ids(self.plain, " ".join(batch)), "<u4")
            self._keep(batch, ids, np.flatnonzero(self.ends_piece[ids]) + 1)

    def _encode_words(self, words: list[str]) -> None:
        """Encode words in long strings, then cut the ids where each word's last piece ends."""
        for at in range(0, len(words), 20_000):
            batch = words[at : at + 20_000]
            plain = [w for w in batch if "<|" not in w]
            pieces = np.fromiter((1 if w.isalpha() else len(PIECES.findall(w)) for w in plain), np.int64, len(plain))
            ids = np.asarray(self._ids(self.tokenizer, " ".join(plain)), "<u4")
            ends = np.flatnonzero(self.ends_piece[ids]) + 1
            if len(ends) == pieces.sum():
                self._keep(plain, ids, np.concatenate(([0], ends))[np.cumsum(pieces)])
                batch = [w for w in batch if "<|" in w]
            for word in batch:
                self.words[word] = np.asarray(self._ids(self.tokenizer, word), "<u4").tobytes()

    def _keep(self, words: list[str], ids: np.ndarray, stops: np.ndarray) -> None:
        data, begin = ids.tobytes(), 0
        for word, stop in zip(words, (stops * 4).tolist(), strict=True):
            self.words[word] = data[begin:stop]
            begin = stop

    @staticmethod
    def _ids(tokenizer, text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer that this process keeps for its next tasks."""
    return WordTokenizer(path)


def balanced_sequences(
    lengths: list[int], capacity: int, attention_weight: float
) -> list[tuple[int, int, int, int, int]]:
    """Pieces `(document, start, length, sequence, offset)` that fill every sequence exactly.

    The cost of a piece of n tokens is n + attention_weight * n * n.  The longest remaining piece goes
    to the cheapest sequence with room and is cut where the room ends.  Tokens beyond the last full
    sequence go to sequences whose sizes are powers of two, which need no padding.
    """
    cost = lambda n: n + attention_weight * n * n
    total = sum(lengths)
    rooms = [capacity] * (total // capacity)
    rooms += [1 << bit for bit in range(capacity.bit_length()) if total % capacity >> bit & 1]
    # A small sequence starts as if its missing room were taken, so that it fills up last.
    sequences = [(cost(capacity - room), i, room) for i, room in enumerate(rooms)]
    heapq.heapify(sequences)
    documents = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(documents)
    pieces = []
    while documents:
        negative, document, start = heapq.heappop(documents)
        spent, sequence, room = heapq.heappop(sequences)
        length = min(-negative, room)
        pieces.append((document, start, length, sequence, rooms[sequence] - room))
        if length < -negative:
            heapq.heappush(documents, (negative + length, document, start + length))
        if length < room:
            heapq.heappush(sequences, (spent + cost(length), sequence, room - length))
    return pieces


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    attention_weight: float = 1 / 1024,
    chunk_tokens: int = 2_000_000,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most `capacity` tokens.

    Every document is its text's token ids and one end id.  Documents are packed in the partition that
    reads them, about `chunk_tokens` at a time, so nothing is shuffled and memory stays bounded.
    A null or empty text holds the end id alone; repeated rows are packed as documents of their own; a
    null id is kept as null; an empty table gives no rows.  `capacity` must be a power of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        first = TaskContext.get().partitionId() << 40
        ids, chunk, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal first
            views = [memoryview(data) for data in chunk]
            pieces = balanced_sequences([len(v) // 4 for v in views], capacity, attention_weight)
            sizes: dict[int, int] = {}
            for _, _, length, sequence, _ in pieces:
                sizes[sequence] = sizes.get(sequence, 0) + length
            rows = [
                (ids[d], s, n, zlib.crc32(views[d][4 * s : 4 * (s + n)]), len(views[d]) // 4, first + q, o, sizes[q])
                for d, s, n, q, o in pieces
            ]
            first += len(sizes)
            return _batch(rows)

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                strings = [t.decode("utf-8", "replace") for t in part.column(1).to_pylist()]
                for doc_id, encoded in zip(part.column(0).to_pylist(), tokenizer.encode(strings), strict=True):
                    ids.append(doc_id)
                    chunk.append(encoded + END_ID.to_bytes(4, "little"))
                    held += len(chunk[-1]) // 4
                    if held >= chunk_tokens:
                        yield flush()
                        ids, chunk, held = [], [], 0
        if chunk:
            yield flush()
        tokenizer.store()

    return texts(docs, id_col, text_col).mapInArrow(releasing(packed), SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
