"""Labelled rows for classifiers: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str | Column) -> Column:
    """Fold 0 to 4 of a document, from the CRC-32 of its id as text; NULL ids are in fold 0."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % FOLDS, F.lit(0)).cast("int")


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from all learning (fold 0)."""
    return fold(doc_id) == 0


def training_labels(labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """At most ``most_rows`` labelled documents outside the held-out fold, as ``doc_id, target``.

    The choice follows a hash of the id, so it is random, and reruns agree.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("target"))
    return (
        usable.filter(F.col("target").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "target")
        .limit(most_rows)
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, wrong: float = 0.02, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression in which a share of labels may be ``wrong``.

    A few wrong labels far from the border would flatten a plain fit and move its border. So each pass
    first weighs how likely each label is right, given the last fit, and then fits those
    chances by Newton's method. Two made-up rows, one of each class, keep the fit
    finite where a class is missing or the classes don't overlap.
    """
    middle, width = (float(x.mean()), float(x.std()) or 1.0) if len(x) else (0.0, 1.0)
    design = np.column_stack([np.append((x - middle) / width, [0, 0]), np.ones(len(x) + 2)])
    label, weights = np.append(y, [0, 1]), np.zeros(2)
    target = label.astype(float)
    for _ in range(30):
        for _ in range(50):
            p = sigmoid(design @ weights)
            slope = design.T @ (p - target) + ridge * weights
            curve = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
            step = np.clip(np.linalg.solve(curve, slope), -1, 1)
            weights -= step
            if np.abs(step).max() < 1e-8:
                break
        p = sigmoid(design @ weights)
        given = np.where(label == 1, 1 - wrong, wrong)
        target = given * p / (given * p + (1 - given) * (1 - p))
    return float(weights[0] / width), float(weights[1] - weights[0] * middle / width)
