"""Small linear classifiers fitted on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One example: the numbers of its features and their values.
Row = tuple[np.ndarray, np.ndarray]


@dataclass
class Sample:
    """Labelled texts, and each one's weight that restores the shares of the two classes."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray

    @property
    def usable(self) -> bool:
        return len(set(self.labels.tolist())) == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, per_class: int) -> Sample:
    """At most ``per_class`` documents of either value of ``label``, chosen by a hash of the
    id among the labelled documents that ``use`` admits.  Where a document has several
    labels the largest counts; null labels and null ids are left out."""
    known = (
        labels.where(use & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).cast("int").alias("label"))
    )
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    # At most 2 * per_class short rows are broadcast.
    found = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    y = found["label"].to_numpy(np.int64)
    taken = np.maximum(np.bincount(y, minlength=2), 1)
    share = np.array([sizes.get(0, 0), sizes.get(1, 0)], float) / taken
    return Sample(found["text"].tolist(), y, share[y])


def fit_hinge(rows: list[Row], y: np.ndarray, dim: int, cost: np.ndarray, epochs: int = 30, seed: int = 7) -> np.ndarray:
    """Weights of a linear hinge-loss classifier (the last is the bias), by coordinate
    descent on the dual: each step solves one example's multiplier exactly."""
    sign, weights, alpha = np.where(y == 1, 1.0, -1.0), np.zeros(dim + 1), np.zeros(len(rows))
    norm = np.array([v @ v + 1.0 for _, v in rows])
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        change = 0.0
        for i in order.permutation(len(rows)):
            index, value = rows[i]
            slope = sign[i] * (weights[index] @ value + weights[-1]) - 1.0
            step = min(max(alpha[i] - slope / norm[i], 0.0), cost[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[index] += step * sign[i] * value
                weights[-1] += step * sign[i]
                change = max(change, abs(step) / cost[i])
        if change < 1e-3:
            break
    return weights


def margins(rows: list[Row], weights: np.ndarray) -> np.ndarray:
    return np.array([weights[index] @ value + weights[-1] for index, value in rows])


def fit_sigmoid(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """``(a, b)`` such that ``1 / (1 + exp(-(a * margin + b)))`` is the probability of label 1
    (weighted logistic regression with a slight pull to a = 1, by Newton's method)."""
    x, theta, prior = np.c_[margin, np.ones(len(margin))], np.array([1.0, 0.0]), np.array([1.0, 0.0])
    weight = weight / weight.mean()
    for _ in range(50):
        p = probability(x @ theta)
        slope = x.T @ (weight * (p - y)) + 0.1 * (theta - prior)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        theta = theta - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(theta[0]), 1e-3), float(theta[1])


def probability(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def fit_scored(rows: list[Row], sample: Sample, dim: int, strength: float) -> tuple[np.ndarray, float, float]:
    """A classifier with its sigmoid.  The sigmoid is fitted on margins of examples that a
    classifier trained on the other four fifths has not seen."""
    y, fold = sample.labels, np.arange(len(rows)) % 5
    balance = strength * len(y) / (2.0 * np.bincount(y, minlength=2)[y])
    unseen = np.zeros(len(y))
    for k in range(5):
        train, rest = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        part = fit_hinge([rows[i] for i in train], y[train], dim, balance[train])
        unseen[rest] = margins([rows[i] for i in rest], part)
    return fit_hinge(rows, y, dim, balance), *fit_sigmoid(unseen, y, sample.weights)


def in_groups(texts: pa.Array, size: int = 256) -> Iterator[list[str]]:
    """A column of texts in small lists, nulls as empty texts.  Only one list at a time is held
    as Python strings."""
    for start in range(0, len(texts), size):
        yield [text or "" for text in texts.slice(start, size).to_pylist()]
