"""A ridge classifier on unit vectors, fitted in one pass and evaluated by exact leave-one-out cross-validation.

Least squares needs only sums over the training examples. It also has a closed form for leave-one-out
predictions, so every example can be held out without refitting the model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.errors import JobError
from tillwright.functions.vectors import vector_sum
from tillwright.operators.kernels import (
    sum_by_group,
    to_list_array,
    to_normalized_matrix,
)


class RidgeModel(NamedTuple):
    """``weights`` has one row per label, with the intercept last. The last two fields are for leave-one-out scoring."""

    labels: np.ndarray
    weights: np.ndarray
    n_examples: np.ndarray | None = None
    inverse_gram: np.ndarray | None = None


def fit_ridge(
    examples: DataFrame, dimensions: int, penalty: float = 1.0, max_labels: int = 10_000
) -> RidgeModel:
    """Fit a ridge classifier to the rows with a ``vector`` and a non-null bigint ``label``.

    Raises JobError if there are more than ``max_labels`` labels, as the model holds a row of weights for each in memory.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = ["is_label", "key", "n", "total"]
        gram_indices = np.arange(dimensions + 1)
        for batch in filter(len, batches):
            features = np.pad(
                to_normalized_matrix(batch["vector"]),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            labels, counts, sums = sum_by_group(features, batch["label"].to_numpy())
            yield pa.record_batch(
                [np.full(len(labels), True), labels, counts, to_list_array(sums)],
                column_names,
            )
            yield pa.record_batch(
                [
                    gram_indices < 0,
                    gram_indices,
                    gram_indices * 0,
                    to_list_array(features.T @ features),
                ],
                column_names,
            )

    max_rows = max_labels + dimensions + 1
    totals = (
        examples.filter(F.col("label").isNotNull())
        .select("vector", "label")
        .mapInArrow(
            compute_partial_sums,
            "is_label boolean, key bigint, n bigint, total array<double>",
        )
        .groupBy("is_label", "key")
        .agg(F.sum("n").alias("n"), vector_sum("total", dimensions + 1).alias("total"))
        .orderBy("is_label", "key")
        .take(max_rows + 1)
    )
    if len(totals) > max_rows:
        raise JobError(f"cannot learn more than {max_labels} different labels")
    gram_rows = totals[: dimensions + 1]
    label_rows = totals[dimensions + 1 :]
    if not label_rows:
        return RidgeModel(np.empty(0, dtype=np.int64), np.empty((0, dimensions + 1)))
    inverse_gram = np.linalg.inv(
        np.array([row.total for row in gram_rows]) + penalty * np.eye(dimensions + 1)
    )
    labels, counts, sums = (
        np.array([row[name] for row in label_rows]) for name in ("key", "n", "total")
    )
    return RidgeModel(labels, sums @ inverse_gram, counts, inverse_gram)


def predict(df: DataFrame, model: RidgeModel, leave_out: bool = False) -> DataFrame:
    """Replace ``vector`` with the ``predicted`` label and its ``confidence`` (its share of the positive scores).

    With ``leave_out``, a row with a ``label`` is treated as a training example and scored as if the model
    had been fitted without it. Both outputs are null if there are no other training examples.
    """
    labels, weights, n_examples, inverse_gram = model
    unscored = df.drop("vector").withColumns(
        {
            "predicted": F.lit(None).cast("long"),
            "confidence": F.lit(None).cast("double"),
        }
    )
    if len(labels) == 0:
        return unscored

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = np.pad(
                to_normalized_matrix(batch["vector"]),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            scores = features @ weights.T
            if leave_out:
                one_hot = batch["label"].fill_null(0).to_numpy()[:, None] == labels
                one_hot &= (
                    batch["label"].is_valid().to_numpy(zero_copy_only=False)[:, None]
                )
                leverage = ((features @ inverse_gram) * features).sum(
                    axis=1, keepdims=True
                )
                leverage *= one_hot.any(axis=1, keepdims=True)
                scores = (scores - leverage * one_hot) / (1 - leverage)
                scores[one_hot & (n_examples == 1)] = -np.inf
            clipped_scores = np.where(np.isfinite(scores), scores.clip(min=1e-9), 0)
            null_mask = ~clipped_scores.any(axis=1)
            confidence = clipped_scores.max(axis=1) / np.where(
                null_mask, 1, clipped_scores.sum(axis=1)
            )
            yield (
                batch.drop_columns("vector")
                .append_column(
                    "predicted", pa.array(labels[scores.argmax(axis=1)], mask=null_mask)
                )
                .append_column("confidence", pa.array(confidence, mask=null_mask))
            )

    return df.mapInArrow(score_batches, unscored.schema)
