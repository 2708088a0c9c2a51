"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each bag of instances has one label. Instances are encoded, a gated network assigns them attention weights,
and a logistic output layer scores their weighted mean. All three components are trained jointly on the bag labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import explode_indices, lengths_to_offsets

_ENCODER_DIM = 32
_ATTENTION_DIM = 16

_TRAINING_STEPS = 600
_BAGS_PER_BATCH = 128
_LEARNING_RATE = 0.01
# Strength of the Gaussian prior (L2 regularisation) on the parameters, relative to the loss of one bag.
_PRIOR_PRECISION = 1.0
# Prevents standardisation from amplifying features with near-zero variance in the training data.
_MIN_FEATURE_SCALE = 0.1


class _ForwardCache(NamedTuple):
    """Activations saved by the forward pass for backpropagation."""

    inputs: np.ndarray
    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A trained network. Bags are passed as concatenated rows of ``features``, with ``sizes`` of at least one."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> GatedAttention:
        """Minimise cross-entropy with Adam. With no training bags, the network always predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        weights = _init_weights(num_features, rng)
        if not len(labels):
            return cls(
                np.zeros(num_features, np.float32),
                np.ones(num_features, np.float32),
                weights,
            )
        network = cls(
            features.mean(axis=0), features.std(axis=0) + _MIN_FEATURE_SCALE, weights
        )

        offsets = lengths_to_offsets(sizes)
        moment1, moment2 = (
            {name: np.zeros_like(value) for name, value in weights.items()}
            for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.choice(
                len(labels), min(_BAGS_PER_BATCH, len(labels)), replace=False
            )
            bag_idx, positions = explode_indices(sizes[batch])
            gradients = network.gradients(
                features[offsets[batch[bag_idx]] + positions],
                sizes[batch],
                labels[batch],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                if not name.endswith("bias"):
                    gradient = gradient + _PRIOR_PRECISION / len(labels) * weights[name]
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.001 * (gradient**2 - moment2[name])
                weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return network

    def forward(self, features: np.ndarray, sizes: np.ndarray) -> _ForwardCache:
        weights = self.weights
        offsets = lengths_to_offsets(sizes)[:-1]
        inputs = (features - self.centre) / self.spread
        encodings = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        signals = np.tanh(encodings @ weights["signal"])
        gates = _sigmoid(encodings @ weights["gate"])
        logits = (signals * gates) @ weights["attention"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, offsets), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardCache(
            inputs, encodings, signals, gates, attention, pooled, scores
        )

    def gradients(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy over bags with respect to each weight array."""
        weights = self.weights
        inputs, encodings, signals, gates, attention, pooled, scores = self.forward(
            features, sizes
        )
        errors = (scores - labels) / len(labels)
        d_pooled = np.repeat(errors, sizes)[:, None] * weights["output"]
        d_logits = attention * (
            d_pooled * (encodings - np.repeat(pooled, sizes, axis=0))
        ).sum(axis=1)
        d_gated = d_logits[:, None] * weights["attention"]
        d_signals = d_gated * gates * (1 - signals**2)
        d_gates = d_gated * signals * gates * (1 - gates)
        d_encodings = (
            attention[:, None] * d_pooled
            + d_signals @ weights["signal"].T
            + d_gates @ weights["gate"].T
        )
        d_encoder = d_encodings * (1 - encodings**2)
        return {
            "encoder": inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "signal": encodings.T @ d_signals,
            "gate": encodings.T @ d_gates,
            "attention": (signals * gates).T @ d_logits,
            "output": pooled.T @ errors,
            "output_bias": errors.sum(keepdims=True),
        }


def _init_weights(num_features: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape).astype(np.float32)

    return {
        "encoder": sample_normal(num_features, _ENCODER_DIM),
        "encoder_bias": np.zeros(_ENCODER_DIM, np.float32),
        "signal": sample_normal(_ENCODER_DIM, _ATTENTION_DIM),
        "gate": sample_normal(_ENCODER_DIM, _ATTENTION_DIM),
        "attention": sample_normal(_ATTENTION_DIM),
        "output": np.zeros(_ENCODER_DIM, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
