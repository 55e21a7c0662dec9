"""Distinct-chunk tables: segment every distinct piece of text once, then join the results back by position.

Prose repeats its words.  A tokenizer whose tokens never cross a chunk border
(white space followed by a word) gives the same ids for a chunk wherever it
stands, so a task segments each distinct chunk once and looks the rest up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Chunks that a task keeps at a time. A fuller table starts anew, which costs time but changes no result.
TABLE_CHUNKS = 100_000
# Characters of text that are joined back at a time, so that memory doesn't follow the batch size.
BLOCK_CHARS = 1_000_000


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``flat[starts[i] : starts[i] + lengths[i]]`` over all i."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(total)]


class ChunkTable:
    """Ids of the distinct chunks seen so far by this Python worker."""

    def __init__(self, split: Callable[[str], list[str]], segment: Callable[[list[str]], Sequence[Sequence[int]]],
                 max_chunks: int = TABLE_CHUNKS):
        self.split, self.segment, self.max_chunks = split, segment, max_chunks
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.flat = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)

    def _add(self, chunks: list[str]) -> None:
        segments = self.segment(chunks)
        lengths = np.fromiter(map(len, segments), np.int64, len(chunks))
        ids = np.fromiter((i for s in segments for i in s), np.int32, int(lengths.sum()))
        first = len(self.rows)
        self.flat = _grown(self.flat, self.used, len(ids))
        self.flat[self.used : self.used + len(ids)] = ids
        self.starts = _grown(self.starts, first, len(chunks))
        self.lengths = _grown(self.lengths, first, len(chunks))
        self.starts[first : first + len(chunks)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(chunks)] = lengths
        self.used += len(ids)
        self.rows.update(zip(chunks, range(first, first + len(chunks))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        chunks: list[str] = []
        ends = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            chunks += self.split(text)
            ends[i] = len(chunks)
        if len(self.rows) > self.max_chunks:
            self._clear()
        if new := [c for c in dict.fromkeys(chunks) if c not in self.rows]:
            self._add(new)
        rows = np.fromiter(map(self.rows.__getitem__, chunks), np.int64, len(chunks))
        lengths = self.lengths[rows]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        return ragged_take(self.flat, self.starts[rows], lengths), np.diff(sums[ends], prepend=0)


def _grown(array: np.ndarray, used: int, more: int) -> np.ndarray:
    if used + more <= len(array):
        return array
    larger = np.zeros(max(2 * len(array), used + more), array.dtype)
    larger[:used] = array[:used]
    return larger


def blocks(texts: pa.Array, max_chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts in order (null: empty), in lists of about ``max_chars`` characters."""
    block, size = [], 0
    for value in texts:
        block.append(text := value.as_py() or "")
        size += len(text)
        if size >= max_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def id_lists(table: ChunkTable, texts: pa.Array) -> pa.Array:
    """One list of ids per text."""
    parts = []
    for block in blocks(texts):
        ids, counts = table.encode(block)
        offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
