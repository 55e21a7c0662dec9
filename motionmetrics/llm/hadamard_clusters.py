"""Clustering vectors of whole numbers around centroids, with a progressive search for the nearest one.

The Walsh-Hadamard transform of a difference has the same length as the
difference (times 8, for 64 components), and its first coefficients describe
the coarse shape.  A centroid whose first few coefficients already differ by
more than the whole of another one's is out; only close ones are compared in
all 64.  All arithmetic is in whole numbers, so ties are real ties.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, stage_table
from .vector_blocks import finite, packed, totals, whole_numbers
from .vectors import matrix

WIDTH = 64
SCALE = 1024
CENTROIDS = 8
ROUNDS = 10
# Coefficients compared before centroids are ruled out, again and again.
LEVELS = (4, 8, 16, 32, 64)
# Larger components would give squared distances beyond 64 bits.
LARGEST = 1 << 20


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of rows of 64 whole numbers, coarse to fine.

    Each step replaces halves by their sum and difference; the differences of
    the two halves of a row come before those within the halves.
    """
    out = rows.reshape(len(rows), 1, WIDTH)
    while out.shape[2] > 1:
        half = out.shape[2] // 2
        first, second = out[:, :, :half], out[:, :, half:]
        out = np.concatenate([first + second, first - second], axis=1)
    return out[:, :, 0]


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For transformed rows, the number of the nearest transformed centroid (ties: smaller) and the squared distance times 64."""
    n = len(rows)
    partial = np.zeros((n, len(centroids)), np.int64)
    done = 0
    alive = np.ones(partial.shape, bool)
    for level in LEVELS:
        for c, centroid in enumerate(centroids):
            open_rows = np.flatnonzero(alive[:, c])
            if len(open_rows):
                difference = rows[open_rows, done:level] - centroid[done:level]
                partial[open_rows, c] += np.einsum("ij,ij->i", difference, difference)
        if not done:  # the most promising centroid's whole distance is what others must stay within
            guess = partial.argmin(1)
            difference = rows - centroids[guess]
            limit = np.einsum("ij,ij->i", difference, difference)
        done = level
        alive &= partial <= limit[:, None]
    partial[~alive] = np.iinfo(np.int64).max
    best = partial.argmin(1)
    return best, partial[np.arange(n), best]


def clusters(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 3) -> DataFrame:
    """Assign every vector to one of ``centroids`` clusters by ``rounds`` of Lloyd's algorithm in whole numbers.

    ``vectors`` has the columns vec_id and embedding; others are ignored. A
    component x counts as floor(scale * x). Vectors without exactly 64
    components, with null or non-finite ones, or with any of a million or more
    once scaled take no part. The first centroids are the vectors with the
    smallest SHA-256 of "<seed>:<vec_id>" (all vectors, if there are fewer;
    among repeated ids the smaller vector comes first). Repeated rows are rows
    like any other. Returns vec_id, cluster (from 0), distance (squared),
    cluster_inertia, inertia, and centroid_sha256 of the final centroid.
    """
    kept = vectors.where(finite(F.col("embedding")) & (F.size("embedding") == WIDTH)).select(
        "vec_id", whole_numbers(F.col("embedding"), scale).alias("x")).where(F.forall("x", lambda x: F.abs(x) < LARGEST))
    blocks = packed(kept.select("x"), WIDTH, transform)
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "x").limit(centroids)
    middle = np.array([r.x for r in first.select("x").collect()], np.int64).reshape(-1, WIDTH)
    k = len(middle)

    def moved(places: np.ndarray) -> np.ndarray:
        """Centroids after one round: floor(sum / count) of their vectors."""
        there = transform(places)

        def sums(rows: np.ndarray) -> np.ndarray:
            cluster, _ = nearest_centroids(rows, there)
            return np.array([np.append(own.sum(0), len(own)) for own in (rows[cluster == c] for c in range(k))]).ravel()

        found = totals(blocks, WIDTH, sums, whole=True).reshape(k, WIDTH + 1)
        # The transform undoes itself, up to a factor of 64 and the order of the coefficients.
        back = transform(np.eye(WIDTH, dtype=np.int64))
        sums_there = found[:, :WIDTH] @ back.T // WIDTH
        return np.where(found[:, WIDTH:] > 0, sums_there // np.maximum(found[:, WIDTH:], 1), places)

    for _ in range(rounds if k else 0):
        middle = moved(middle)
    final = transform(middle)

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assigned(lists: pa.Array) -> pa.Array:
        cluster, distance = nearest_centroids(transform(matrix(lists, WIDTH).astype(np.int64)), final)
        return pa.StructArray.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(distance // WIDTH)], ["cluster", "distance"])

    placed = stage_table(kept.select("vec_id", assigned("x").alias("p")).select("vec_id", "p.*"), "clusters")
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in middle.tolist()]
    inertia = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}  # a row per cluster
    # As many rows as there are centroids.
    summary = vectors.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings around eight centroids, to balance a training mix by subject."""
    return clusters(read_table(spark, data_dir, "embeddings"))
