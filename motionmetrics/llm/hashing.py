"""64-bit hashes of all words of a text in a few array operations, the same in every process."""

from __future__ import annotations

import numpy as np

# Bytes that words consist of: digits, small letters and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[ord("0") : ord("9") + 1] = WORD_BYTES[ord("a") : ord("z") + 1] = WORD_BYTES[128:] = True

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd BASE and of its inverse modulo 2 ** 64, at least ``size`` of each."""
    global _powers, _inverses
    while len(_powers) < size:
        n = len(_powers)
        _powers = np.concatenate([_powers, _powers * np.uint64(pow(BASE, n, 1 << 64))])
        _inverses = np.concatenate([_inverses, _inverses * np.uint64(pow(BASE, -n, 1 << 64))])
    return _powers, _inverses


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the words in the bytes of a lower-cased text."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = WORD_BYTES[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of the lower-cased text, in order.

    A word's hash is a polynomial of its bytes, taken from running sums over
    the text, so the words themselves are never made.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    starts, ends = word_spans(data)
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])
