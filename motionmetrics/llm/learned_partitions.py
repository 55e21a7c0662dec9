"""Approximate nearest neighbours by learned partitions.

A sample's neighbour graph is cut into equal parts that keep neighbours
together, and a small network learns which parts a vector's neighbours lie in.
It files every vector under its most probable part and sends each query to
several, whose vectors are ranked by their exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, stage_table
from .vectors import best_ranked, compare_in_blocks, dimensions, first_copies, matrix, stacked, usable

K = 10
QUERY_EVERY = 100
PARTS = 16
# Vectors that the partition is learned from, and the recall on some of them that sets the number of parts searched.
SAMPLE = 6000
RECALL = 0.96
GRAPH_NEIGHBOURS = 10
HIDDEN = 128

FOUND = "query_id long, vec_id long, score double"


def neighbours(queries: np.ndarray, points: np.ndarray, k: int, skip: np.ndarray) -> np.ndarray:
    """Rows of the k points nearest to each query, without the point in ``skip``."""
    out = []
    for start in range(0, len(queries), 1000):
        own = queries[start : start + 1000]
        distance = (points**2).sum(1) - 2 * own @ points.T
        distance[np.arange(len(own)), skip[start : start + 1000]] = np.inf
        out.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
    """Split a neighbour graph (a row of neighbours per node) into 2 ** depth equal parts with few links between them.

    Each halving smooths random values along the links, which leaves the
    slowest-changing pattern, and cuts at the median.
    """
    part = np.zeros(len(graph), np.int64)
    for _ in range(depth):
        value = rng.normal(size=len(graph))
        same = part[graph] == part[:, None]
        degree = np.bincount(graph[same], minlength=len(graph)) + same.sum(1) + 1
        members = np.bincount(part)
        for _ in range(60):
            flow = np.bincount(graph[same], np.broadcast_to(value[:, None], graph.shape)[same], len(graph))
            value = (value + flow + (value[graph] * same).sum(1)) / degree
            value -= (np.bincount(part, value) / members)[part]
            value /= np.sqrt(np.bincount(part, value**2) / members + 1e-300)[part]
        order = np.lexsort((value, part))
        rank = np.empty(len(part), np.int64)
        rank[order] = np.arange(len(part)) - np.repeat(np.cumsum(members) - members, members)
        part = 2 * part + (rank >= members[part] / 2)
    return part


@dataclass
class Router:
    """A network with one hidden layer that scores the parts for a vector."""

    mean: np.ndarray
    scale: float
    weights: list[np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2


def fit_router(x: np.ndarray, target: np.ndarray, rng: np.random.Generator, epochs: int = 30) -> Router:
    """Fit the shares of each vector's neighbours per part by cross-entropy (Adam, batches of 128)."""
    mean, scale = x.mean(0), float(x.std()) or 1.0
    weights = [rng.normal(size=(x.shape[1], HIDDEN)) * np.sqrt(2 / x.shape[1]), np.zeros(HIDDEN),
               rng.normal(size=(HIDDEN, target.shape[1])) * np.sqrt(1 / HIDDEN), np.zeros(target.shape[1])]
    router = Router(mean, scale, weights)
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    z = (x - mean) / scale
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            hidden = np.maximum(z[batch] @ weights[0] + weights[1], 0)
            out = hidden @ weights[2] + weights[3]
            p = np.exp(out - out.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target[batch]) / len(batch)
            back = (error @ weights[2].T) * (hidden > 0)
            step += 1
            for w, m, v, g in zip(weights, first, second, (z[batch].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.002 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return router


def learn_partition(points: np.ndarray, k: int, parts: int, recall: float) -> tuple[Router, int]:
    """A router and how many parts a query must visit for ``recall`` among the sample's own neighbours.

    Neighbours in a sample are farther apart than in all the data, so the
    recall there is usually higher.
    """
    rng = np.random.default_rng(0)
    held = np.arange(len(points)) % 10 == 0
    if (~held).sum() <= GRAPH_NEIGHBOURS + k or not held.any():
        width = points.shape[1]
        return Router(np.zeros(width), 1.0, [np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)]), 1
    x = points[~held]
    graph = neighbours(x, x, GRAPH_NEIGHBOURS, np.arange(len(x)))
    depth = max(0, min(int(np.log2(parts)), int(np.log2(len(x) / 20))))
    part = balanced_parts(graph, depth, rng)
    shares = np.zeros((len(x), 1 << depth))
    np.add.at(shares, (np.arange(len(x))[:, None], part[graph]), 1 / (GRAPH_NEIGHBOURS + 1))
    shares[np.arange(len(x)), part] += 1 / (GRAPH_NEIGHBOURS + 1)
    router = fit_router(x, shares, rng)
    filed = router.scores(points).argmax(1)
    near = neighbours(points[held], points, k, np.flatnonzero(held))
    order = np.argsort(np.argsort(-router.scores(points[held]), axis=1), axis=1)
    needed = np.sort(order[np.arange(len(near))[:, None], filed[near]].ravel()) + 1
    return router, int(needed[int(np.ceil(recall * len(needed))) - 1])


def routed(embedding: Column, router: Router, visits: int) -> Column:
    """Per vector its most probable parts, best first, and the vector as the bytes of doubles."""

    @F.arrow_udf("struct<cells: array<int>, vector: binary>")
    def route(lists: pa.Array) -> pa.Array:
        points = matrix(lists, len(router.mean))
        best = np.argsort(-router.scores(points), axis=1, kind="stable")[:, :visits].astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(list(best), pa.list_(pa.int32())), pa.array([p.tobytes() for p in points], pa.binary())], ["cells", "vector"])

    return route(embedding)


def _nearest_in_block(k: int, width: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("vec_id")
            points, ids = stacked(candidates["vector"], width), candidates["vec_id"].to_numpy()
            norms = (points**2).sum(1)
            for query_id, q in zip(queries["vec_id"], stacked(queries["vector"], width)):
                rough = norms - 2 * points @ q + q @ q
                rough[ids == query_id] = np.inf
                # Rounding may swap close candidates, so a margin around the kth is measured exactly.
                limit = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
                close = np.flatnonzero((rough <= limit + 1e-9 * (norms.max() + q @ q)) & (rough < np.inf))
                distance = np.sqrt(((points[close] - q) ** 2).sum(1))
                best = np.argsort(distance, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close[best]], "score": distance[best]}))
        return pd.concat(out[1:] or out)

    return search


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = K, parts: int = PARTS, recall: float = RECALL) -> DataFrame:
    """About the k nearest other rows by Euclidean distance for each row where ``queries`` holds.

    ``vectors`` has the columns vec_id and embedding; others are ignored.
    Vectors that are null, all zero or have null or non-finite components take
    no part, shorter vectors count as ending in zeros. Every row is indexed;
    ``parts`` should grow with the data, to keep the searched share small.
    Returns query_id, rank, vec_id and score, the exact distance.
    """
    vectors = usable(vectors).where(F.exists("embedding", lambda x: x != 0))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"]
    width = dimensions(vectors)
    if not width or not len(sample):
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    # Copies teach nothing about the space and would fill the graph.
    router, visits = learn_partition(np.unique(matrix(sample.combine_chunks(), width), axis=0), k, parts, recall)

    filed = lambda rows, n: rows.select("vec_id", routed(F.col("embedding"), router, n).alias("r")).select(
        "vec_id", "r.vector", F.explode("r.cells").alias("cell"))
    data = stage_table(filed(first_copies(vectors, k + 1), 1), "filed")
    asked = stage_table(filed(vectors.where(queries), visits), "asked").withColumn("home", F.lit(0))
    counts = lambda rows: dict(map(tuple, rows.groupBy("cell").count().collect()))  # a row per part
    found = compare_in_blocks(asked, data, _nearest_in_block(k, width), FOUND,
                              {(0, cell): n for cell, n in counts(asked).items()}, counts(data))
    return best_ranked(found, k, F.asc("score"))


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close vectors for every hundredth one, as a retrieval service would answer."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
