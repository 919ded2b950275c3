"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag consists of the feature matrix rows (instances) between two offsets, and only bags have
labels. Instances are embedded and pooled per bag with gated attention, and the result is scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shoptrail.llm import arrays

EMBEDDING, GATE = 32, 16

_STEPS, _BAGS_PER_STEP = 1500, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.0005

# Added to each standard deviation so near-constant training features cannot dominate at inference.
_MIN_STD = 0.1


class ForwardPass(NamedTuple):
    """Activations of one forward pass: per instance through `attention`, per bag after that."""

    inputs: np.ndarray
    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    chance: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Binary bag classifier with gated attention pooling. Bags must be non-empty."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, features: np.ndarray, rng: np.random.Generator
    ) -> GatedAttention:
        shapes = {
            "embed": (features.shape[1], EMBEDDING),
            "content": (EMBEDDING, GATE),
            "gate": (EMBEDDING, GATE),
            "attend": (GATE,),
            "score": (EMBEDDING,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        biases = {"embed_bias": np.zeros(EMBEDDING), "score_bias": np.zeros(1)}
        std = np.array([column.std(dtype=float) for column in features.T]) + _MIN_STD
        return cls(features.mean(axis=0, dtype=float), std, weights | biases)

    @classmethod
    def fit(
        cls, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int
    ) -> GatedAttention:
        """Train a model by minimising the bag-level cross-entropy loss with Adam."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(features, rng)
        sizes = np.diff(offsets)
        moment1 = {
            name: np.zeros_like(weight) for name, weight in model.weights.items()
        }
        moment2 = {
            name: np.zeros_like(weight) for name, weight in model.weights.items()
        }
        for step in range(1, _STEPS + 1):
            bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
            batch = features[arrays.concat_ranges(offsets[bags], sizes[bags])]
            gradients = model.gradients(
                batch, arrays.sizes_to_offsets(sizes[bags]), labels[bags]
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, weight in model.weights.items():
                gradient = gradients[name] + _WEIGHT_DECAY * weight
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.001 * (gradient**2 - moment2[name])
                weight -= lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
        return model

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        weights = self.weights
        starts = offsets[:-1]
        bag = arrays.offsets_to_row_indices(offsets)
        inputs = (features - self.centre) / self.spread
        embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        content = np.tanh(embedded @ weights["content"])
        gate = _sigmoid(embedded @ weights["gate"])
        energy = (content * gate) @ weights["attend"]
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        attention /= np.add.reduceat(attention, starts)[bag]
        pooled = np.add.reduceat(attention[:, None] * embedded, starts)
        probs = _sigmoid(pooled @ weights["score"] + weights["score_bias"])
        return ForwardPass(inputs, embedded, content, gate, attention, pooled, probs)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        bag = arrays.offsets_to_row_indices(offsets)
        inputs, embedded, content, gate, attention, pooled, probs = self.forward(
            features, offsets
        )
        d_logit = (probs - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["score"])[bag]
        d_energy = attention * ((embedded - pooled[bag]) * d_pooled).sum(axis=1)
        d_gated = np.outer(d_energy, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_embedded = (1 - embedded**2) * (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        return {
            "embed": inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "content": embedded.T @ d_content,
            "gate": embedded.T @ d_gate,
            "attend": d_energy @ (content * gate),
            "score": d_logit @ pooled,
            "score_bias": d_logit.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
