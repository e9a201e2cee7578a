"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A bag is a contiguous range of rows in a feature matrix, and only bags have labels. Each row is
embedded, gated attention weights it within its bag, and the weighted mean embedding is scored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from signfold.llm.arrays import lengths_to_offsets, row_indices, concat_ranges

EMBEDDING_SIZE = 32
GATE_SIZE = 16

_N_STEPS = 800
_BAGS_PER_STEP = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
# Standard Adam defaults: the moment decay rates (beta1, beta2), and epsilon to avoid dividing by 0.
_ADAM_RATES = (0.9, 0.999)
_ADAM_EPSILON = 1e-8


class Activations(NamedTuple):
    """Outputs of a forward pass. The first four fields are per row, the last two per bag."""

    embeddings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionModel(NamedTuple):
    """The parameters of the network."""

    embed: np.ndarray
    embed_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    judge: np.ndarray
    judge_bias: np.ndarray

    @classmethod
    def random(cls, n_features: int, rng: np.random.Generator) -> AttentionModel:
        """Return a randomly initialised model."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape).astype(np.float32)

        return cls(
            embed=init_weights(n_features, EMBEDDING_SIZE),
            embed_bias=np.zeros(EMBEDDING_SIZE, np.float32),
            signal=init_weights(EMBEDDING_SIZE, GATE_SIZE),
            gate=init_weights(EMBEDDING_SIZE, GATE_SIZE),
            attend=init_weights(GATE_SIZE),
            judge=init_weights(EMBEDDING_SIZE),
            judge_bias=np.zeros(1, np.float32),
        )

    def forward(self, features: np.ndarray, bag_offsets: np.ndarray) -> Activations:
        """Score the bags, given as row offsets into ``features``. Bags must be non-empty."""
        starts = bag_offsets[:-1]
        bag_ids = row_indices(bag_offsets)
        embeddings = np.tanh(features @ self.embed + self.embed_bias)
        signals = np.tanh(embeddings @ self.signal)
        gates = _sigmoid(embeddings @ self.gate)
        attn_logits = (signals * gates) @ self.attend
        weights = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_ids]
        )
        weights /= np.add.reduceat(weights, starts)[bag_ids]
        pooled = np.add.reduceat(weights[:, None] * embeddings, starts)
        scores = _sigmoid(pooled @ self.judge + self.judge_bias)
        return Activations(embeddings, signals, gates, weights, pooled, scores)

    def gradient(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> AttentionModel:
        """Return the gradient of the bags' mean log loss with respect to each parameter."""
        embeddings, signals, gates, weights, pooled, scores = self.forward(
            features, bag_offsets
        )
        bag_ids = row_indices(bag_offsets)
        d_logit = (scores - labels) / len(labels)
        d_attn_logit = (
            d_logit[bag_ids] * weights * ((embeddings - pooled[bag_ids]) @ self.judge)
        )
        d_product = np.outer(d_attn_logit, self.attend)
        d_signal = d_product * gates * (1 - signals**2)
        d_gate = d_product * signals * gates * (1 - gates)
        d_embedding = np.outer(d_logit[bag_ids] * weights, self.judge)
        d_embedding += d_signal @ self.signal.T + d_gate @ self.gate.T
        d_preactivation = d_embedding * (1 - embeddings**2)
        return AttentionModel(
            embed=features.T @ d_preactivation,
            embed_bias=d_preactivation.sum(axis=0),
            signal=embeddings.T @ d_signal,
            gate=embeddings.T @ d_gate,
            attend=(signals * gates).T @ d_attn_logit,
            judge=pooled.T @ d_logit,
            judge_bias=d_logit.sum(keepdims=True),
        )


def train(
    features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray, seed: int
) -> AttentionModel:
    """Fit a model to labels in [0, 1], using Adam on mini-batches of bags."""
    rng = np.random.default_rng(seed)
    feature_mean = features.mean(axis=0, dtype=np.float32)
    model = AttentionModel.random(features.shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in _ADAM_RATES
    )
    bag_sizes = np.diff(bag_offsets)
    beta1, beta2 = _ADAM_RATES

    for step in range(1, _N_STEPS + 1):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = (
            features[concat_ranges(bag_offsets[bag_ids], bag_sizes[bag_ids])]
            - feature_mean
        )
        grads = model.gradient(
            batch, lengths_to_offsets(bag_sizes[bag_ids]), labels[bag_ids]
        )
        step_size = _LEARNING_RATE * (1 - (step - 1) / _N_STEPS)
        step_size *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        for param, grad, m, v in zip(model, grads, first_moments, second_moments):
            grad += _WEIGHT_DECAY * param
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + _ADAM_EPSILON)
    return model._replace(embed_bias=model.embed_bias - feature_mean @ model.embed)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
