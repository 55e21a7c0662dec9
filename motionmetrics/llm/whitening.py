"""Whitening vectors by Golub-Kahan-Lanczos bidiagonalisation.

The singular vectors of the centred rows X are the components of their
covariance.  Each step multiplies X by a vector and the result by the
transpose of X, both in one pass over the rows, where the product with X stays
on the executors.  The small bidiagonal matrix that the steps build up has the
wanted singular values and vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .vector_blocks import finite, packed, totals, whole_numbers
from .vectors import matrix

COMPONENTS = 4
SCALE = 256
# Larger whole numbers would give squared lengths beyond 64 bits.
LARGEST = 1 << 24
# Relative size of what counts as zero: rounding errors of the products.
TOLERANCE = 1e-13


def _without(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` made orthogonal to ``others``, twice against rounding errors."""
    for _ in range(2 if others else 0):
        basis = np.array(others)
        vector = vector - (basis @ vector) @ basis
    return vector


def leading_components(product: Callable[[np.ndarray], np.ndarray], width: int, k: int, trace: float) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of A = XᵀX, falling, and their unit vectors as rows; fewer if A's rank is lower.

    ``product(v)`` returns Xᵀ(Xv), ``trace`` is that of A. A left vector p of
    the bidiagonalisation is one row longer than the data, so it is kept as w
    with p = Xw, which is enough to make it orthogonal to all earlier ones.
    The steps end when the wanted values have settled and the variance not yet
    covered is too small to hide a larger one, such as a second copy of an
    eigenvalue; at the latest when they span the whole space.
    """
    random = np.random.default_rng(0)
    right: list[np.ndarray] = []
    left: list[np.ndarray] = []  # w of each p = Xw
    images: list[np.ndarray] = []  # Xᵀp
    diagonal, above = [], []
    size = np.sqrt(max(trace, 0.0))
    following, link = random.normal(size=width), 0.0
    while trace > 0 and len(right) < width:
        q = _without(following, right)
        right.append(q / np.linalg.norm(q))
        w = right[-1] - link * left[-1] if link else right[-1]
        image = product(w)
        for _ in range(2):
            for other, its_image in zip(left, images):
                shared = other @ image
                w, image = w - shared * other, image - shared * its_image
        alpha = np.sqrt(max(w @ image, 0.0))
        if alpha <= TOLERANCE * size:  # q adds nothing to the rows' span
            alpha, w, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            w, image = w / alpha, image / alpha
        left.append(w)
        images.append(image)
        diagonal.append(alpha)
        rest = _without(image, right)
        link = float(np.linalg.norm(rest))
        if link <= TOLERANCE * size:  # nothing new can be reached from here: go on from elsewhere
            link, rest = 0.0, random.normal(size=width)
        following = rest
        small = np.diag(diagonal) + np.diag(above, 1)
        above.append(link)
        outer, values, inner = np.linalg.svd(small)
        covered = float(values @ values)
        settled = len(values) >= k and link * np.abs(outer[-1, :k]).max() <= 10 * TOLERANCE * size
        if settled and trace - covered < values[k - 1] ** 2:
            break
    if not right:
        return np.zeros(0), np.zeros((0, width))
    kept = min(k, int((values > 1e-7 * values[0]).sum())) if values[0] > 0 else 0
    vectors = inner[:kept] @ np.array(right)
    return values[:kept] ** 2, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Project every vector on the leading components of all distinct ones, each scaled to variance 1.

    ``vectors`` has the columns vec_id and embedding; others are ignored. An
    entry c counts as the whole number floor(scale * c). Vectors that are null
    or hold null or non-finite entries, or whole numbers of 2 ** 24 or more, are left out, shorter ones count as
    ending in zeros, and repeated rows are whitened each by itself but weigh as
    one in the fit. One row per vector and component (from 1; as many as the
    vectors' rank allows, so none if all vectors are equal): vec_id, component,
    n (distinct vectors), deviation (squared distance from the mean times n,
    exact), whitened, explained (share of all variance) and identity_error
    (how far the whitened fit vectors are from having covariance 1).
    """
    rows = vectors.where(finite(F.col("embedding"))).select("vec_id", whole_numbers(F.col("embedding"), scale).alias("x")).where(
        F.forall("x", lambda x: F.abs(x) < LARGEST))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
    rows = rows.withColumn("x", F.when(F.size("x") == width, F.col("x")).otherwise(F.concat("x", missing)))
    blocks = packed(rows.select("x").distinct(), width)

    sums = totals(blocks, width, lambda m: np.append(m.sum(0), len(m)), whole=True) if width else np.zeros(1, np.int64)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / max(n, 1)
    spread = totals(blocks, width, lambda m: np.array([((m - mean) ** 2).sum()]))[0] if width else 0.0

    def product(v: np.ndarray) -> np.ndarray:
        def both(m: np.ndarray) -> np.ndarray:
            centred = m - mean
            return (centred @ v) @ centred

        return totals(blocks, width, both)

    values, directions = leading_components(product, width, components, spread)
    k = len(values)
    scaled = directions / np.sqrt(values / max(n, 1))[:, None]

    def squares(m: np.ndarray) -> np.ndarray:
        white = (m - mean) @ scaled.T
        return (white.T @ white).ravel()

    error = float(np.abs(totals(blocks, width, squares).reshape(k, k) / n - np.eye(k)).max()) if k else 0.0

    @F.arrow_udf("struct<squares: long, shared: long, white: array<double>>")
    def projected(lists: pa.Array) -> pa.Array:
        m = matrix(lists, width).astype(np.int64)
        white = ((m - mean) @ scaled.T).ravel()
        return pa.StructArray.from_arrays(
            [pa.array((m * m).sum(1)), pa.array(m @ sums),
             pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1, dtype=np.int32) * k), pa.array(white))],
            ["squares", "shared", "white"])

    # |n x - S|² from whole numbers of any size.
    number = lambda i: F.lit(Decimal(i)).cast("decimal(38,0)")
    total = sum(int(s) ** 2 for s in sums)
    deviation = number(n * n) * F.col("p.squares") - number(2 * n) * F.col("p.shared") + number(total)
    share = F.get(F.lit((values / spread).tolist()), F.col("place")) if k else F.lit(None)
    placed = rows.select("vec_id", projected("x").alias("p"))
    return placed.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("p.white").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", share.cast("double").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four decorrelated features of unit variance per vector, for clustering and outlier checks.

    ``deviation`` is null where it is too large for a whole number of 64 bits.
    """
    white = whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
