"""Many texts as one stream of bytes, so that array operations run over thousands of them at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .hashing import _tables, mix

# Ends every text. No UTF-8 text holds this byte.
END = 0xFF
# Bytes handled at a time, about.
BLOCK = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[*range(0x09, 0x0E), 0x20, END]] = False


def _slices(data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """A long text in parts of about ``size`` bytes that end after white space, so no word is cut."""
    start = 0
    while len(data) - start > size:
        gaps = np.flatnonzero(~IN_WORD[data[start : start + size]])
        if len(gaps):
            stop = start + int(gaps[-1]) + 1
        else:  # a word longer than a part
            stop = start + size
            while stop < len(data) and IN_WORD[data[stop - 1]]:
                more = np.flatnonzero(~IN_WORD[data[stop : stop + size]])
                stop = stop + int(more[0]) + 1 if len(more) else min(len(data), stop + size)
        yield data[start:stop]
        start = stop
    if start < len(data):
        yield data[start:]


def streams(texts: pa.Array, lead: int, size: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, starts, rows): texts with A-Z in lower case (null: empty), each followed by END.

    The first ``lead`` bytes are what stood before: END, or the bytes before a
    later part of a long text. ``starts`` are the places, after the lead, where
    the texts of ``rows`` begin. A long text comes in several streams.
    """
    before = np.full(lead, END, np.uint8)
    parts, rows, held = [before], [], 0
    end = np.full(1, END, np.uint8)

    def stream() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = [len(p) for p in parts[1::2]]
        return LOWER[np.concatenate(parts)], np.cumsum([0, *[n + 1 for n in sizes[:-1]]]), np.array(rows)

    for row, value in enumerate(texts):
        data = np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid else end[:0]
        if len(data) > size:
            if rows:
                yield stream()
                parts, rows, held = [before], [], 0
            last = before
            done = 0
            for part in _slices(data, size):
                done += len(part)
                whole = np.concatenate([last, part, end[: done == len(data)]])
                yield LOWER[whole], np.zeros(1, np.int64), np.array([row])
                last = whole[len(whole) - lead :]
            continue
        parts += [data, end]
        rows.append(row)
        held += len(data) + 1
        if held >= size:
            yield stream()
            parts, rows, held = [before], [], 0
    if rows:
        yield stream()


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and 64-bit hashes of the words, the longest runs of bytes that are neither white space nor END."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = IN_WORD[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts]).view(np.int64)
