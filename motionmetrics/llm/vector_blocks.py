"""Vectors packed into matrices of a few megabytes, for algorithms that pass over all of them many times."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stage_table
from .vectors import matrix

BLOCK_BYTES = 4 << 20


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component x, taken as a double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def packed(vectors: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray] = lambda m: m) -> DataFrame:
    """Store the only column of ``vectors`` (arrays of whole numbers) as rows of a whole matrix each, after ``change``."""
    rows = max(1, BLOCK_BYTES // (8 * max(width, 1)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = matrix(batch.column(0).slice(start, rows), width).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([change(part).tobytes()], pa.binary())], ["vectors"])

    return stage_table(vectors.mapInArrow(pack, "vectors binary"), "vector_blocks")


def totals(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """The sum over all blocks of what ``measure`` returns for each: an array of one fixed length (empty without blocks).

    Each task adds up its own blocks, and Spark the tasks' sums place by place,
    so the driver gets one number per place however many tasks there are.
    """
    kind = "long" if whole else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                own = measure(np.frombuffer(value.as_buffer(), np.int64).reshape(-1, width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.astype(np.int64 if whole else np.float64))],
                ["place", "value"])

    sums = blocks.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("place")["value"].to_numpy()
