"""Toxicity by a classifier chain over word and word-beginning features.

The categories are predicted one after another by linear models.  Each model
also sees the probabilities of the categories before it; for training these
come from models that had not seen the row (out of fold), so that later models
learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .hashing import BASE, mix, word_spans, _tables

# Labelled documents that the chain is fitted on, at most; all documents are scored.
SAMPLE = 12_000
FEATURES = 1 << 17
# Bytes of a word's beginnings that are features besides the whole word.
BEGINNINGS = (5, 7)
FOLDS = 3
# Documents a feature must occur in, and how many of the most telling features a model keeps.
MIN_DOCUMENTS = 4
KEPT_FEATURES = 6000
STEPS = 120
# Entries of the sparse rows that are counted at a time.
PART = 1 << 18


def word_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their values, which grow with their share of the words."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    parts = [(sums[ends] - sums[starts]) * inverses[starts]]
    for n in BEGINNINGS:
        long = ends - starts > n
        parts.append((sums[starts[long] + n] - sums[starts[long]]) * inverses[starts[long]] + np.uint64(BASE))
    numbers, counts = np.unique(mix(np.concatenate(parts)) % np.uint64(FEATURES), return_counts=True)
    return numbers.astype(np.int32), np.log1p(200 * counts / (len(starts) + 50)).astype(np.float32)


@dataclass
class Rows:
    """Sparse rows: feature numbers and values one after another, and where each row starts."""

    numbers: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> "Rows":
        sizes = np.array([len(n) for n, _ in rows], np.int64)
        empty = np.zeros(0)
        return cls(np.concatenate([n for n, _ in rows] or [empty.astype(np.int32)]),
                   np.concatenate([v for _, v in rows] or [empty]), np.cumsum(sizes) - sizes)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts), dtype=np.int32), np.diff(np.append(self.starts, len(self.numbers))))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner(), weights[self.numbers] * self.values, len(self.starts))


@dataclass
class LinearModel:
    """Logistic regression on sparse features and the probabilities of earlier categories."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows.scores(self.weights) + earlier @ self.earlier + self.bias, -30, 30)))


def fit_linear(rows: Rows, earlier: np.ndarray, y: np.ndarray, use: np.ndarray) -> LinearModel:
    """Fit the rows in ``use`` (a mask) by accelerated gradient steps on the most telling features."""
    owner = rows.owner()
    seen = use[owner]
    with_positive, documents = np.zeros(FEATURES), np.zeros(FEATURES)
    for start in range(0, len(owner), PART):  # what is made of all entries at once would take several times their room
        part = slice(start, start + PART)
        numbers, own = rows.numbers[part][seen[part]], owner[part][seen[part]]
        with_positive += np.bincount(numbers, y[own], FEATURES)
        documents += np.bincount(numbers, minlength=FEATURES)
    share, n = (y[use].sum() + 0.5) / (use.sum() + 1), use.sum()
    telling = np.abs(with_positive - documents * share) / np.sqrt(documents * share * (1 - share) + 1)
    telling[documents < MIN_DOCUMENTS] = 0
    kept = np.zeros(FEATURES, bool)
    kept[np.argsort(-telling, kind="stable")[:KEPT_FEATURES]] = True
    kept &= telling > 1
    seen &= kept[rows.numbers]
    place, values, own = rows.numbers[seen], rows.values[seen], owner[seen]
    del owner, seen
    numbers = np.flatnonzero(np.bincount(place, minlength=FEATURES))
    places = np.zeros(FEATURES, np.int32)
    places[numbers] = np.arange(len(numbers))
    place = places[place]

    weights, extra, bias = np.zeros(len(numbers)), np.zeros(earlier.shape[1]), np.log(share / (1 - share))
    speed = [np.zeros_like(weights), np.zeros_like(extra), 0.0]
    total = np.full(len(weights), 1e-6)
    for _ in range(STEPS):
        score = np.bincount(own, weights[place] * values, len(y)) + earlier @ extra + bias
        error = np.where(use, 1 / (1 + np.exp(-np.clip(score, -30, 30))) - y, 0)
        slopes = np.bincount(place, error[own] * values, len(weights)) / n + 2e-5 * weights, earlier.T @ error / n, error.sum() / n
        total = np.maximum(total, slopes[0] ** 2)
        speed = [0.9 * s - r * g for s, r, g in zip(speed, (0.05 / np.sqrt(total), 0.5, 0.5), slopes)]
        weights, extra, bias = weights + speed[0], extra + speed[1], bias + speed[2]
    full = np.zeros(FEATURES)
    full[numbers] = weights
    return LinearModel(full, extra, float(bias))


def fit_chain(rows: Rows, labels: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels`` (0, 1, or NaN where unknown), each fed by the columns before it."""
    models, fold = [], np.arange(len(labels)) % FOLDS
    earlier = np.zeros((len(labels), 0))
    for y in labels.T:
        known, y = ~np.isnan(y), np.nan_to_num(y)
        models.append(fit_linear(rows, earlier, y, known))
        if len(models) < labels.shape[1]:
            unseen = np.zeros(len(y))
            for f in range(FOLDS):
                unseen[fold == f] = fit_linear(rows, earlier, y, known & (fold != f)).predict(rows, earlier)[fold == f]
            earlier = np.column_stack([earlier, unseen])
    return models


def predict_chain(models: list[LinearModel], rows: Rows) -> np.ndarray:
    """The probability of each category for each row."""
    earlier = np.zeros((len(rows.starts), 0))
    for model in models:
        earlier = np.column_stack([earlier, model.predict(rows, earlier)])
    return earlier


def toxicity_scores(text: Column, models: list[LinearModel]) -> Column:
    """Probabilities of the categories for a text column as ``array<double>``; null counts as empty."""
    models = [LinearModel(m.weights.astype(np.float32), m.earlier, m.bias) for m in models]

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros((0, len(models)))]
        for start in range(0, len(texts), 500):
            out.append(predict_chain(models, Rows.of([word_features(t.as_py() or "") for t in texts[start : start + 500]])))
        return pa.array(list(np.concatenate(out)), pa.list_(pa.float64()))

    return score(text)


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> list[LinearModel]:
    """Fit the chain to a sample of labelled documents, the same at every call; empty without labelled documents.

    ``labels`` has doc_id and a column of 0, 1 or null per category, in the order of the chain.
    """
    chosen = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(*[F.max(c).cast("double").alias(c) for c in categories]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    @F.arrow_udf("struct<numbers: binary, values: binary>")
    def features(texts: pa.Array) -> pa.Array:
        rows = [word_features(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[i].tobytes() for x in rows], pa.binary()) for i in (0, 1)], ["numbers", "values"])

    # At most ``sample`` ids are broadcast and as many rows come back.
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", *categories, features(F.col("text")).alias("f")).toArrow().sort_by("doc_id")
    if not len(table):
        return []
    f = table["f"].combine_chunks()
    rows = Rows.of([(np.frombuffer(a.as_py(), np.int32), np.frombuffer(b.as_py(), np.float32)) for a, b in zip(f.field("numbers"), f.field("values"))])
    known = np.column_stack([table[c].to_numpy().astype(float) for c in categories])
    del table, f  # fitting needs the memory
    return fit_chain(rows, known)


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the probabilities of an unfit and of a toxic text, and the verdict, for each row of ``docs``.

    The chain goes from low quality to toxicity. Null and empty texts are
    never toxic, and nothing is without labelled documents.
    """
    known = labels.select("doc_id", (1 - F.col("quality")).alias("unfit"), "toxic")
    models = train_toxicity(docs, known, ["unfit", "toxic"])
    if not models:
        return docs.select("doc_id", F.lit(0.0).alias("p_unfit"), F.lit(0.0).alias("p_toxic"), F.lit(False).alias("toxic"))
    scored = docs.select("doc_id", toxicity_scores(F.col("text"), models).alias("p"), (F.trim(F.coalesce("text", F.lit(""))) != "").alias("full"))
    return scored.select("doc_id", F.col("p")[0].alias("p_unfit"), F.col("p")[1].alias("p_toxic"),
                         ((F.col("p")[1] >= 0.5) & F.col("full")).alias("toxic"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document's toxicity, to keep toxic text out of training."""
    return judge_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
