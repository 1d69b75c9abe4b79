"""A gated-attention network over bags of feature vectors. Bag i is ``features[offsets[i] : offsets[i + 1]]``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from readflow.llm.kernels.arrays import counts_to_offsets, concat_ranges

_ENCODING, _ATTENTION = 32, 16
_BAGS_PER_STEP = 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 1e-4


class ForwardPass(NamedTuple):
    """Intermediate activations and per-bag probabilities from a forward pass."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class Network(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def untrained(
        n_features: int, probability: float, rng: np.random.Generator
    ) -> Network:
        """Initialize a network that predicts the same ``probability`` for every bag."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        encoder = init_weights(n_features, _ENCODING), np.zeros(_ENCODING)
        attention = (
            init_weights(_ENCODING, _ATTENTION),
            init_weights(_ENCODING, _ATTENTION),
            init_weights(_ATTENTION),
        )
        return Network(
            *encoder,
            *attention,
            np.zeros(_ENCODING),
            np.log([probability / (1 - probability)]),
        )

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        starts, sizes = offsets[:-1], np.diff(offsets)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        signal = np.tanh(encoded @ self.signal)
        gate = _sigmoid(encoded @ self.gate)
        logits = (signal * gate) @ self.attention
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), sizes)
        )
        attention = exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), sizes)
        pooled = np.add.reduceat(encoded * attention[:, None], starts)
        return ForwardPass(
            encoded,
            signal,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Network:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        encoded, signal, gate, attention, pooled, probability = self.forward(
            features, offsets
        )
        bag_idx = np.repeat(np.arange(len(labels)), np.diff(offsets))
        error = (probability - labels) / len(labels)
        d_logit = (
            error[bag_idx] * attention * ((encoded - pooled[bag_idx]) @ self.output)
        )
        d_product = np.outer(d_logit, self.attention)
        d_signal = d_product * gate * (1 - signal**2)
        d_gate = d_product * signal * gate * (1 - gate)
        d_encoded = (
            np.outer(error[bag_idx] * attention, self.output)
            + d_signal @ self.signal.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        encoder_grads = features.T @ d_preactivation, d_preactivation.sum(axis=0)
        attention_grads = (
            encoded.T @ d_signal,
            encoded.T @ d_gate,
            d_logit @ (signal * gate),
        )
        return Network(
            *encoder_grads, *attention_grads, error @ pooled, error.sum(keepdims=True)
        )


def train(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Fit a network to the bag labels using Adam on random mini-batches, with linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(
        features.shape[1], (labels.sum() + 1) / (len(labels) + 2), rng
    )
    if not len(labels):
        return network
    feature_mean = features.mean(axis=0, dtype=np.float64)
    sizes = np.diff(offsets)
    momenta, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = features[concat_ranges(offsets[bags], sizes[bags])] - feature_mean
        gradients = network.gradient(
            batch, counts_to_offsets(sizes[bags]), labels[bags]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, momentum, variance in zip(
            network, gradients, momenta, variances
        ):
            grad += _WEIGHT_DECAY * weights
            momentum += 0.1 * (grad - momentum)
            variance += 0.001 * (grad**2 - variance)
            weights -= step_size * momentum / (np.sqrt(variance) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_mean @ network.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
