"""Bounded samples of labelled documents, and the calibration of scores fitted on them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.plans.output import write_table

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that models never learn from; null ids are in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` documents of either label outside the held-out fold: doc_id, text, label, turn.

    Which documents are taken depends on a hash of doc_id only; ``turn`` is another hash that
    splits the sample. Labels other than 0 and 1 are skipped, and a document labelled both
    ways counts as 1. The sample is written as a table, as fits pass over it repeatedly.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    picks = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(picks[0].unionByName(picks[1]))  # at most 2 * per_class pairs of numbers
    turn = F.pmod(F.xxhash64(F.lit("turn"), "doc_id"), F.lit(1000)).cast("int").alias("turn")
    return write_table(documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label", turn), f"labelled_{label}")


@dataclass
class Calibration:
    """A logistic curve over standardised features; its scores are probabilities of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((features - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def calibrate(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> Calibration:
    """Fit the curve by Newton's method. With one class only, every score is near its share."""
    width = features.shape[1]
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Calibration(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(share / (1 - share))))
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    w = np.zeros(width + 1)
    ridge = penalty * np.diag([*[1.0] * width, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
    return Calibration(mean, scale, w[:-1], float(w[-1]))
