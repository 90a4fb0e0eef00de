"""Words, word hashes and shingle sets of UTF-8 texts, for use inside Python tasks.

A word is a run of bytes other than the space and the five ASCII control
characters from tab to carriage return, the characters that ``bytes.split`` cuts at.
"""

from __future__ import annotations

import functools

import numpy as np

BLOCK_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SEPARATOR = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64)


@functools.lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo two to the 64."""
    bases = np.array([int(MULTIPLIER), pow(int(MULTIPLIER), -1, 1 << 64)], np.uint64)
    powers = np.ones((2, count), np.uint64)
    np.multiply.accumulate(np.broadcast_to(bases[:, None], (2, count - 1)), axis=1, out=powers[:, 1:])
    return powers[0], powers[1]


def _hashed_block(block: np.ndarray) -> np.ndarray:
    """Differences of one running polynomial sum, shifted to the start of each word."""
    inside = np.concatenate(([False], ~SEPARATOR[block], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = max(BLOCK_BYTES, 1 << int(len(block)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[block] * powers[: len(block)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order."""
    data, found, start = np.frombuffer(text, np.uint8), [], 0
    while start < len(data):
        size = BLOCK_BYTES
        while start + size < len(data):
            cuts = np.flatnonzero(SEPARATOR[data[start : start + size]])
            if len(cuts):
                size = int(cuts[-1]) + 1
                break
            size *= 2
        found.append(_hashed_block(data[start : start + size]))
        start += size
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive values; none if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for start in range(size):
        mixed = (mixed ^ hashes[start : start + count]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text, ASCII letters lower-cased.

    A text with fewer than ``size`` words has its whole word sequence as its only
    shingle; a text without words, or no text, has none.
    """
    words = word_hashes((text or b"").lower())
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))
