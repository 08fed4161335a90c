"""Vectorised hashes of words and of runs of consecutive tokens."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than ASCII white space."""
    return text.split()


def word_hashes(split: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process and version."""
    if not split:
        return np.zeros(0, np.uint64)
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    data = np.frombuffer(b"".join(split), np.uint8).astype(np.uint64) + np.uint64(1)
    begins = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(begins, sizes)
    powers = _powers(int(sizes.max()))
    return mixed(np.add.reduceat(mixed(data * powers[place]), begins) + sizes.astype(np.uint64))


def _powers(count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(count, FACTOR * MIX | np.uint64(1), np.uint64))


def run_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive tokens, joined from runs of doubling length."""
    if len(tokens) < length:
        return np.zeros(0, np.uint64)
    current, width, power = tokens.astype(np.uint64) + np.uint64(1), 1, int(FACTOR)
    result, covered = None, 0
    while True:
        if length & width:
            if result is None:
                result, covered = current, width
            else:
                rest = len(current) - covered
                result = result[:rest] * np.uint64(power) + current[covered:]
                covered += width
        if 2 * width > length:
            return mixed(result[: len(tokens) - length + 1])
        current = current[:-width] * np.uint64(power) + current[width:]
        power = power * power % (1 << 64)
        width *= 2
