"""Shared classifier training utilities: a holdout split, bounded sampling of labelled texts, and an optimiser."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, length, xxhash64

from haulbook.llm.batches import sanitize_text

Weights = dict[str, np.ndarray]


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set, based on a checksum of its ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


@dataclass(frozen=True)
class Sample:
    """Deduplicated labelled texts. ``prior`` is the positive rate over all labelled documents, if there are any."""

    texts: pa.Array
    labels: np.ndarray
    prior: float | None

    @property
    def has_both_labels(self) -> bool:
        return len(np.unique(self.labels)) == 2


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_label: int,
    max_chars: int,
) -> Sample:
    """Sample up to ``rows_per_label`` documents per label by ID hash, then drop those longer than ``max_chars``.

    At most ``2 * rows_per_label * max_chars`` characters are collected to the driver, and no text is truncated. Labels
    other than 0 and 1 and labels without a matching document are ignored. Conflicting labels for the same ID or text
    resolve to 1.
    """
    doc_labels = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    prior = doc_labels.agg(avg("label")).first()[0]
    negative, positive = (
        doc_labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(rows_per_label)
        for label in (0, 1)
    )
    sampled = (
        docs.select("doc_id", "text")
        .join(broadcast(negative.union(positive)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitize_text()).alias("text"))
        .where(length("text") <= max_chars)
        .groupBy("text")
        .agg(
            F.max("label").alias("label"),
            F.min(xxhash64("doc_id", "label")).alias("draw"),
        )
        .toArrow()
        .sort_by("draw")
    )
    return Sample(sampled["text"].combine_chunks(), sampled["label"].to_numpy(), prior)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_odds(probability: ArrayLike) -> np.ndarray:
    """Compute the inverse of `sigmoid`, clipping the input to keep the result finite."""
    clipped = np.clip(probability, 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the arrays in ``weights`` in place."""

    def __init__(self, weights: Weights, epsilon: float = 1e-8):
        self._weights = weights
        self._epsilon = epsilon
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - 0.99**self._steps)) + self._epsilon
            )
            self._weights[name] -= (
                learning_rate / (1 - 0.9**self._steps) * first_moment / denominator
            )
