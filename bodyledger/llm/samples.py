"""Held-out folds and bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the crc32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def sample_by_label(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all of them if there are fewer), chosen by a hash of their ids.

    ``rows`` has doc_id and the label. The labels are few: classes of a model.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (chance < int(1_000_000 * min(1.0, per_label / count)) + 1))
    return rows.where(chosen)


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, text: str) -> DataFrame:
    """doc_id, text and label (0 or 1) of about ``per_label`` documents of each label.

    The labels are sampled before their texts are looked up, so what is
    broadcast to the documents is bounded by ``per_label``.
    """
    chosen = sample_by_label(labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int")), "label", per_label)
    return docs.select("doc_id", F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: np.ndarray | float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; ``ridge`` is a penalty matrix or one number for all weights."""
    size = features.shape[1]
    penalty = ridge if isinstance(ridge, np.ndarray) else np.eye(size) * ridge
    weights = np.zeros(size)
    for _ in range(steps):
        chance = logistic(features @ weights)
        slope = features.T @ (chance - labels) + penalty @ weights
        curve = (features * np.maximum(chance * (1 - chance), 1e-6)[:, None]).T @ features + penalty + np.eye(size) * 1e-9
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))
