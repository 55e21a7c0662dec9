"""Helpers for searches among vectors: usable rows, matrices, and comparing two tables block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of each side that one comparison holds, about.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of the rows whose vector is there and has only finite components."""
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return doubles.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd)


def dimensions(vectors: DataFrame) -> int:
    """Length of the longest vector; shorter ones count as ending in zeros."""
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 0


def first_copies(vectors: DataFrame, copies: int) -> DataFrame:
    """Of equal vectors the rows with the smallest ids.

    Equal vectors have equal scores and ties go to smaller ids, so with one
    more copy than results wanted (a query may be among them) no result is lost,
    and a vector that a large part of the rows share weighs no more than others.
    """
    number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return vectors.withColumn("copy", number).where(F.col("copy") <= copies).drop("copy")


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row per list of doubles, filled up with zeros."""
    flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    if (sizes == width).all():
        return flat.reshape(len(lists), width)
    out = np.zeros((len(lists), width))
    rows = np.repeat(np.arange(len(lists)), sizes)
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def stacked(rows: pd.Series, width: int) -> np.ndarray:
    """The matrix of a column whose values are the bytes of rows of doubles."""
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), width)


def compare_in_blocks(queries: DataFrame, candidates: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                      schema: str, query_sizes: dict[tuple[int, int], int], candidate_sizes: dict[int, int]) -> DataFrame:
    """Run ``search`` on all queries and candidates with the same cell, a block of each at a time.

    ``queries`` have columns home and cell (a query may be sent to several
    cells), ``candidates`` a cell. The sizes, by (home, cell) and by cell, say
    into how many blocks each is cut, so no task holds a whole frequent cell.
    """
    def parts(n: int, block: int) -> int:
        return max(1, math.ceil(n / block))

    by_cell: dict[int, int] = {}
    for (_, cell), n in query_sizes.items():
        by_cell[cell] = by_cell.get(cell, 0) + n
    spark = queries.sparkSession
    # One row per cell; the number of cells is a parameter of the search.
    cells = F.broadcast(spark.createDataFrame(
        [(cell, parts(n, QUERY_BLOCK), parts(candidate_sizes[cell], CANDIDATE_BLOCK)) for cell, n in by_cell.items()
         if cell in candidate_sizes], "cell int, query_blocks int, candidate_blocks int"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block: Column = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.join(cells, "cell").withColumn(own[:-1], block).withColumn(other[:-1], every).drop(own, other)

    keys = ["cell", "query_block", "candidate_block"]
    left = dealt(queries, "query_blocks", "candidate_blocks").groupBy(*keys)
    right = dealt(candidates, "candidate_blocks", "query_blocks").groupBy(*keys)
    return left.cogroup(right).applyInPandas(search, schema)


def best_ranked(found: DataFrame, k: int, best_first: Column) -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows of each query, ties to smaller ids."""
    order = Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
