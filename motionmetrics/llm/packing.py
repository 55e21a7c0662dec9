"""Packing documents into fixed windows by non-negative least squares over their length histogram.

Documents are cut into full windows and one remainder.  How often each short
combination of remainder lengths that exactly fills a window should be used is
a least-squares fit of the combinations' lengths to the histogram; the repeat
counts are rounded, and what they leave over is packed greedily.  Only the
histogram (one count per length) and the resulting plan reach the driver;
pieces are numbered within their length and looked up in the plan by Spark.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import small_batches
from ..sources.tables import read_table, stage_table
from .byte_pairs import byte_pair_encoder
from .settings import tokenizer_file

WINDOW = 1024
# Groups in which the pieces of one length are numbered, so that a frequent length is not one task's work.
NUMBERING_GROUPS = 256
STEPS = 300


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows (a, b, c) with a >= b >= c, a > 0 and a + b + c = window over the given lengths; 0 stands for no piece."""
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    present[0] = True
    b, c = (x.ravel() for x in np.meshgrid(np.arange(window + 1), np.arange(window + 1), indexing="ij"))
    a = window - b - c
    keep = (a >= b) & (b >= c) & present[np.maximum(a, 0)] & present[b] & present[c]
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative x minimising the squared distance of the lengths used by ``combos`` to ``histogram``.

    Accelerated projected gradient; each combination touches at most three
    lengths, so a step is a gather and a weighted count.
    """
    if not len(combos):
        return np.zeros(0)
    size = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(combos[:, i], x, size) for i in range(3))
        total[0] = 0
        return total

    probe = np.ones(len(combos))  # power iteration for the step length
    for _ in range(20):
        u = used(probe)
        probe = u[combos].sum(1)
        norm = np.linalg.norm(probe)
        probe /= norm
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        rest = used(y) - histogram
        rest[0] = 0
        following = np.maximum(0, y - rest[combos].sum(1) / (1.05 * norm))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        y = following + (before - 1) / t * (following - x)
        x = following
    return x


def packing_plan(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[list[int], int]]:
    """(lengths of a sequence, how many such sequences) using every piece of ``histogram`` (count by length) once."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[list[int], int]] = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    combos = combinations(np.flatnonzero(left), window)
    wanted = repeat_counts(combos, left.astype(float))
    for i in np.argsort(-wanted, kind="stable"):
        if wanted[i] < 0.05:
            break
        parts = [int(n) for n in combos[i] if n]
        n = min(int(np.ceil(wanted[i] - 0.5)) or 1, *(int(left[p]) // parts.count(p) for p in parts))
        if n > 0:
            plan.append((parts, n))
            for p in parts:
                left[p] -= n
    while left.any():  # longest first, then always the longest that still fits
        parts, free, rest = [], window, left.copy()
        while free and len(fits := np.flatnonzero(rest[: free + 1])):
            parts.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            free -= parts[-1]
        n = min(int(left[p]) // parts.count(p) for p in set(parts))
        plan.append((parts, n))
        for p in parts:
            left[p] -= n
    return plan


def cut_pieces(text: Column, tokenizer: str, end_id: int, window: int) -> Column:
    """Full windows of a text's ids (``end_id`` is added at the end) and the remainder, with each piece's CRC-32."""

    @F.arrow_udf("array<struct<start: long, length: long, ids_crc32: long, doc_tokens: long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encode, rows, ends = byte_pair_encoder(tokenizer).encode, [], [0]
        for value in texts:
            ids = np.append(encode(value.as_py()), np.uint32(end_id)).astype("<u4")
            rows += [(s, len(p := ids[s : s + window]), zlib.crc32(p.tobytes()), len(ids)) for s in range(0, len(ids), window)]
            ends.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c) for c in columns], ["start", "length", "ids_crc32", "doc_tokens"]))

    return pieces(text)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = WINDOW) -> DataFrame:
    """Place every id of every document (columns doc_id and text; others are ignored) in a sequence of up to ``window``.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. Null and empty texts have one id, ``end_id``.
    Repeated rows are packed each by itself; no rows give no sequences.
    """
    cut = docs.select("doc_id", F.explode(cut_pieces(F.col("text"), tokenizer, end_id, window)).alias("p"))
    with small_batches(docs.sparkSession):
        pieces = stage_table(
            cut.select("doc_id", "p.*").withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(NUMBERING_GROUPS))),
            "pieces")
    # At most window * NUMBERING_GROUPS rows, however many documents there are.
    groups = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = groups.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    histogram = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n

    slots, used, sequence = [], np.zeros(window + 1, np.int64), 0
    for parts, n in packing_plan(histogram, window):
        offset = 0
        for p in parts:
            slots.append((p, int(used[p]), int(used[p]) + n, sequence, offset))
            used[p] += n
            offset += p
        sequence += n
    # A plan has a few rows per length, however many documents there are.
    plan = docs.sparkSession.createDataFrame(slots, "length long, first long, until long, sequence long, offset long")
    numbered = pieces.join(F.broadcast(before), ["length", "part"]).withColumn("number", F.col("before") + F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "start")) - 1)
    placed = (F.col("number") >= F.col("first")) & (F.col("number") < F.col("until"))
    return numbered.alias("p").join(F.broadcast(plan).alias("s"), (F.col("p.length") == F.col("s.length")) & placed).select(
        "doc_id", "start", "p.length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Lay a corpus out in training sequences of 1024 tokens with hardly any padding."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
