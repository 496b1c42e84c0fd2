"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from pitchwork.sources.scratch import staged


@dataclass(frozen=True)
class Examples:
    """Full texts with 0/1 labels. `weights` sum to 1 and restore the original class balance."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present."""
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior_logit(self) -> float:
        """The log odds of label 1, smoothed with a pseudocount of 0.5 per class."""
        positives = len(self.labels) * float(self.weights @ self.labels)
        return float(np.log((positives + 0.5) / (len(self.labels) - positives + 0.5)))


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    max_rows: int = 6_000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Examples:
    """Collect a stratified training sample of at most `max_rows` documents and `max_bytes` total.

    Each class gets half of both limits, so a minority class stays represented. Texts larger than
    `max_bytes / 16` are skipped. The sample depends on the ids and `seed`, not on partitioning.
    Null ids and labels other than 0 and 1 are ignored, and null text is treated as empty. Rows
    are deduplicated by id, keeping the maximum label and text.
    """
    texts = documents.select(
        col(id_column).alias("id"), coalesce(text_column, lit("")).alias("text")
    )
    valid_labels = (
        labels.select(
            col(id_column).alias("id"),
            col(label_column).try_cast("double").alias("label"),
        )
        .where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(texts, "id", "left_semi")
        .withColumn("ticket", xxhash64(lit(seed), "id"))
    )
    with staged(valid_labels) as staged_labels:
        class_counts = dict(staged_labels.groupBy("label").count().collect())
        negatives, positives = (
            staged_labels.where(col("label") == label)
            .orderBy("ticket", "id")
            .limit(max_rows // 2)
            for label in (0, 1)
        )
        text_bytes = octet_length("text")
        sample = (
            texts.join(broadcast(negatives.union(positives)), "id")
            .where(text_bytes <= max_bytes // 16)
            .groupBy("id", "label", "ticket")
            .agg(make_valid_utf8(F.max("text")).alias("text"))
            .withColumn(
                "used",
                F.sum(text_bytes).over(Window.partitionBy("label").orderBy("ticket")),
            )
            .where(col("used") <= max_bytes // 2)
            .toArrow()
            .sort_by([("ticket", "ascending"), ("id", "ascending")])
        )
    targets = sample["label"].to_numpy()
    weights = (
        np.array([class_counts[label] for label in targets])
        / np.bincount(targets)[targets]
    )
    return Examples(
        sample["text"].combine_chunks(), targets, weights / (weights.sum() or 1)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable sigmoid in double precision."""
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


class Adam:
    """The Adam optimiser (Kingma and Ba), with the learning rate decaying linearly to zero."""

    def __init__(self, weights: Mapping[str, np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one optimisation step, updating the weights in place."""
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._done)) + 1e-8
            self._weights[name][...] -= (
                rate * first_moment / (1 - 0.9**self._done) / denominator
            )
