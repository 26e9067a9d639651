"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Bags are labelled, but their instances are not. The model encodes each instance, pools the encodings of a
bag into a mean weighted by gated attention, and classifies the result. All three stages are trained on
bag labels only.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillwright.llm.arrays import lengths_to_offsets, concat_ranges

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.001


class Bags(NamedTuple):
    """A batch of bags: one feature row per instance, and the instance count (at least 1) of each bag in order."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        return Bags(
            self.features[
                concat_ranges(
                    lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
                )
            ],
            self.sizes[indices],
        )

    def totals(self, values: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        return operation.reduceat(values, lengths_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        return values.repeat(self.sizes, axis=0)


class Activations(NamedTuple):
    """Forward-pass activations. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Gated attention model with ``centre`` and ``scale`` for feature standardization and ``weights`` by layer."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, n_steps: int = 600, seed: int = 0
    ) -> AttentionModel:
        """Train with Adam to minimize cross-entropy on ``labels`` in [0, 1]. With no bags, every score is 0.5."""
        rng = np.random.default_rng(seed)
        n_features = bags.features.shape[1]
        shapes = {
            "encoder": (n_features, ENCODING_SIZE),
            "content": (ENCODING_SIZE, ATTENTION_SIZE),
            "gate": (ENCODING_SIZE, ATTENTION_SIZE),
            "attention": (ATTENTION_SIZE,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(ENCODING_SIZE),
            "output": np.zeros(ENCODING_SIZE),
            "bias": np.zeros(1),
        }
        if len(labels) == 0:
            return cls(np.zeros(n_features), np.ones(n_features), weights)

        # With zero initialization, all units would learn the majority class and none would detect the minority class.
        weights["output"] += np.resize([1, -1], ENCODING_SIZE) / ENCODING_SIZE**0.5
        # The floor on the scale stops a feature with low training variance from dominating at inference time.
        model = cls(
            bags.features.mean(axis=0), bags.features.std(axis=0) + 0.05, weights
        )
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in weights.items()}
            for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(
                len(labels), size=min(BAGS_PER_STEP, len(labels))
            )
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / n_steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                gradient = gradient + WEIGHT_DECAY * weights[name]
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def forward(self, bags: Bags) -> Activations:
        weights = self.weights
        inputs = (bags.features - self.centre) / self.scale
        encodings = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
        content = np.tanh(encodings @ weights["content"])
        gate = _sigmoid(encodings @ weights["gate"])
        attn_scores = (content * gate) @ weights["attention"]
        attn_scores = np.exp(
            attn_scores - bags.spread(bags.totals(attn_scores, np.maximum))
        )
        attention = attn_scores / bags.spread(bags.totals(attn_scores))
        pooled = bags.totals(attention[:, None] * encodings)
        scores = _sigmoid(pooled @ weights["output"] + weights["bias"])
        return Activations(inputs, encodings, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each layer."""
        weights = self.weights
        activations = self.forward(bags)
        grad_logits = (activations.scores - labels) / len(labels)
        grad_pooled = bags.spread(np.outer(grad_logits, weights["output"]))
        grad_attn_scores = activations.attention * (
            grad_pooled * (activations.encodings - bags.spread(activations.pooled))
        ).sum(axis=1)
        grad_product = np.outer(grad_attn_scores, weights["attention"])
        grad_content = grad_product * activations.gate * (1 - activations.content**2)
        grad_gate = (
            grad_product
            * activations.content
            * activations.gate
            * (1 - activations.gate)
        )
        grad_encodings = (
            activations.attention[:, None] * grad_pooled
            + grad_content @ weights["content"].T
        )
        grad_encodings = (grad_encodings + grad_gate @ weights["gate"].T) * (
            activations.encodings > 0
        )
        return {
            "encoder": activations.inputs.T @ grad_encodings,
            "encoder_bias": grad_encodings.sum(axis=0),
            "content": activations.encodings.T @ grad_content,
            "gate": activations.encodings.T @ grad_gate,
            "attention": (activations.content * activations.gate).T @ grad_attn_scores,
            "output": activations.pooled.T @ grad_logits,
            "bias": grad_logits.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
