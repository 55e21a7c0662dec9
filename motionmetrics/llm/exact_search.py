"""Exact top-k search by inner product with cover trees over queries and data.

The trees' top level is shared: centers spread over a sample split all vectors
into cells with measured covering radii.  Each cell's queries first search the
most promising cells; the worst kth score they reach then rules out cells whose
largest possible product is below it.  The rest is searched block by block,
each pair of blocks with a dual-tree traversal of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, stage_table
from .cover_tree import dual_tree_search, largest_product, nearest, spread_centers
from .vectors import best_ranked, compare_in_blocks, dimensions, first_copies, matrix, stacked, usable

K = 20
QUERY_EVERY = 20
SCALE = 64
CELLS = 32
# Vectors from which the centers are chosen.
SAMPLE = 2000

FOUND = "query_id long, vec_id long, score double, home int"


def placed(embedding: Column, centers: np.ndarray) -> Column:
    """Per vector its nearest center, the distance to it, and the vector as the bytes of doubles."""

    @F.arrow_udf("struct<home: int, distance: double, vector: binary>")
    def place(lists: pa.Array) -> pa.Array:
        points = matrix(lists, centers.shape[1])
        home, distance = nearest(points, centers)
        return pa.StructArray.from_arrays(
            [pa.array(home.astype(np.int32)), pa.array(distance), pa.array([p.tobytes() for p in points], pa.binary())],
            ["home", "distance", "vector"])

    return place(embedding)


def _search(k: int, width: int, floors: dict[int, float]):
    """A search of one block: the floor of a query's home is a score that its k results reach for certain."""

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates):
            points, ids = stacked(candidates["vector"], width), candidates["vec_id"].to_numpy()
            for home, own in queries.groupby("home"):
                query_ids = own["vec_id"].to_numpy()
                best = dual_tree_search(stacked(own["vector"], width), query_ids, points, ids, k, floors.get(home, -np.inf))
                row, rank = np.nonzero(best.scores > -np.inf)
                out.append(pd.DataFrame({"query_id": query_ids[row], "vec_id": best.ids[row, rank],
                                         "score": best.scores[row, rank], "home": home}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query_id", "vec_id", "score", "home"])

    return search


def exact_top_k(vectors: DataFrame, queries: Column, k: int = K, cells: int = CELLS) -> DataFrame:
    """The k other rows with the largest inner product for each row where ``queries`` holds.

    ``vectors`` has the columns vec_id and embedding; others are ignored.
    Vectors that are null or have null or non-finite components take no part,
    shorter vectors count as ending in zeros. Scores are exact while whole and
    below 2 ** 53. Returns query_id, rank, vec_id and score.
    """
    vectors = usable(vectors)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"]
    width = dimensions(vectors)
    if not width or not len(sample):
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    points = matrix(sample.combine_chunks(), width)
    centers = points[spread_centers(points, cells)]

    place = lambda rows: stage_table(rows.select("vec_id", placed(F.col("embedding"), centers).alias("p")).select("vec_id", "p.*"), "cells")
    asked, data = place(vectors.where(queries)), place(first_copies(vectors, k + 1))
    sizes = lambda rows: {r[0]: r[1:] for r in rows.groupBy("home").agg(F.count("*"), F.max("distance")).collect()}
    query_cells, data_cells = sizes(asked), sizes(data)  # a row per cell

    def search(pairs: list[tuple[int, int]], floors: dict[int, float]) -> DataFrame:
        sent = asked.sparkSession.createDataFrame(pairs, "home int, cell int")
        return compare_in_blocks(
            asked.drop("distance").join(F.broadcast(sent), "home"), data.select("vec_id", "vector", F.col("home").alias("cell")),
            _search(k, width, floors), FOUND, {(q, c): query_cells[q][0] for q, c in pairs}, {c: n for c, (n, _) in data_cells.items()})

    bounds = {(q, c): largest_product(centers[q], query_cells[q][1], centers[c], data_cells[c][1])
              for q in query_cells for c in data_cells}
    promising = []
    for q in query_cells:  # cells with the best centers, until they hold enough candidates
        held = 0
        for c in sorted(data_cells, key=lambda c: -centers[q] @ centers[c]):
            if held <= k:
                promising.append((q, c))
                held += data_cells[c][0]
    first = stage_table(search(promising, {}), "first_scores")
    kth = best_ranked(first, k, F.desc("score")).where(F.col("rank") == k).select("query_id", "score")
    worst = first.select("query_id", "home").distinct().join(kth, "query_id", "left").groupBy("home").agg(
        F.min("score"), F.count("*"), F.count("score"))
    floors = {home: score for home, score, n, full in worst.collect() if n == full == query_cells[home][0]}
    rest = [(q, c) for (q, c), bound in bounds.items()
            if (q, c) not in promising and bound >= floors.get(q, -np.inf)]
    found = first.union(search(rest, floors)) if rest else first
    return best_ranked(found, k, F.desc("score"))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar vectors in whole numbers, exactly, as the truth that approximate searches are measured by."""
    vectors = usable(read_table(spark, data_dir, "embeddings"))
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double")).alias("embedding"))
    found = exact_top_k(whole, F.col("vec_id") % QUERY_EVERY == 0)
    return found.withColumn("score", F.col("score").cast("long"))
