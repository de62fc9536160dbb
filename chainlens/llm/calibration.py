"""Labelled samples and the logistic curve that turns raw scores into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document's labels are set aside for measuring: crc32 of its id as text, modulo `parts`."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, at_most: int) -> DataFrame:
    """Texts of at most `at_most` usable labelled documents: text, label (0 or 1), fold (0 to 3).

    The sample is the labelled rows with the least id hashes, so it does not
    depend on partitioning.  Its ids are few by construction and are sent to
    the tasks that read the documents.
    """
    chosen = (
        labels.filter(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("rank"))
        .orderBy("rank", "doc_id", "label")
        .limit(at_most)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "label", F.pmod(F.shiftright("rank", 8), F.lit(4)).cast("int").alias("fold")
    )


class Logistic:
    """Logistic regression on a few features, fitted by Newton steps with a light penalty."""

    def __init__(self, features: np.ndarray, labels: np.ndarray) -> None:
        x = np.asarray(features, float).reshape(len(labels), -1)
        y = np.asarray(labels, float)
        self.mean = x.mean(0) if len(x) else np.zeros(x.shape[1])
        self.scale = (x.std(0) if len(x) else np.ones(x.shape[1])) + 1e-9
        # One pseudo-row of either label keeps the curve finite when a label is missing.
        a = np.vstack([self._design(x), np.eye(1, x.shape[1] + 1), np.eye(1, x.shape[1] + 1)])
        y = np.concatenate([y, [0.0, 1.0]])
        penalty = np.full(a.shape[1], 1.0)

        def loss(w: np.ndarray) -> float:
            z = a @ w
            return float((np.logaddexp(0, z) - y * z).sum() + (penalty * w * w).sum() / 2)

        w = np.zeros(a.shape[1])
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
            slope = a.T @ (p - y) + penalty * w
            step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.diag(penalty), slope)
            while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
                step /= 2  # a full step can overshoot where the labels are well separated
            w -= step
            if np.abs(step).max() < 1e-7:
                break
        self.weights = w

    def _design(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.ones((len(x), 1)), (x - self.mean) / self.scale])

    def __call__(self, features: np.ndarray) -> np.ndarray:
        x = np.asarray(features, float).reshape(-1, len(self.mean))
        return 1 / (1 + np.exp(-np.clip(self._design(x) @ self.weights, -30, 30)))
