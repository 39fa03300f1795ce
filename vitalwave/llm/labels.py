"""Bounded samples of labelled documents, and how their scores become chances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """At most rows labelled documents of each class: doc_id, text, label.

    Held-out documents and missing labels are left out. Documents are taken in
    the order of a hash of their id, so the same tables give the same sample.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.filter(~held_out(F.col("doc_id")) & F.col("label").isin(0, 1)).dropDuplicates(["doc_id"])
    picked = None
    for value in (0, 1):
        some = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        picked = some if picked is None else picked.union(some)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # At most 2 * rows short rows.
    return texts.join(F.broadcast(picked), "doc_id")


def label_counts(labels: DataFrame, label: str) -> dict[int, int]:
    """How many documents have each label, those held out aside."""
    known = labels.filter(~held_out(F.col("doc_id").cast("long")))
    return {r["label"]: r["count"] for r in known.groupBy(F.col(label).cast("int").alias("label")).count().collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Coefficients of a logistic regression; x has a column of ones."""
    weights = np.ones(len(y)) if weights is None else weights
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = chance(x @ beta)
        curve = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(curve, x.T @ (weights * (y - p)) - ridge * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
