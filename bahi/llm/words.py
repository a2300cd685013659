"""Words of whole texts as numbers: where they lie and a 64-bit hash of each, without a loop over words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20_240_502).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for texts of up to ``length`` bytes."""
    return tuple(np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(length, b, np.uint64))]) for b in (_BASE, _INVERSE))


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with their bits well spread."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def lower_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text with A-Z in lower case."""
    return np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)


def word_hashes(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each maximal run of bytes whose value ``in_word`` (256 booleans) allows."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(16, len(data).bit_length()))
    # A word's hash is a difference of one running polynomial, turned back to the word's start.
    running = np.concatenate([[np.uint64(0)], np.cumsum(_byte_values()[data] * up[:len(data)])])
    return starts, ends, mixed((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` neighbouring words, in their order; none if there are fewer words."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, np.uint64(length))
    for k in range(length):
        total = mixed(total * np.uint64(_BASE) + words[k:k + count])
    return total
