"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels exist only at the document level. The network encodes each passage, assigns it a learned
attention weight, and classifies the weighted mean of the encodings.
"""

from typing import NamedTuple

import numpy as np

from moodmill.llm.common.arrays import sizes_to_offsets, sigmoid
from moodmill.llm.filters.passages import Bags

_ENCODING, _ATTENTION = 32, 16
_BAGS_PER_STEP = 64
_RATE, _DECAY = 0.01, 0.02
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999


class ForwardPass(NamedTuple):
    """Forward pass outputs. The first four fields are per passage, the last two per document."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """The weights of the network, or a gradient with respect to them."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, steps: int, seed: int
    ) -> "AttentionNetwork":
        """Minimise the log loss with Adam. With no training documents, every score is 0.5."""
        rng = np.random.default_rng(seed)
        shapes = (_ENCODING, _ATTENTION), (_ENCODING, _ATTENTION), _ATTENTION
        # Features absent from the training data keep zero weights, so they cannot affect inference.
        seen = bags.features.any(axis=0)[:, None]
        network = cls(
            rng.normal(0, 0.1, (len(seen), _ENCODING)) * seen,
            np.zeros(_ENCODING),
            *(rng.normal(0, 0.2, shape) for shape in shapes),
            np.zeros(_ENCODING),
            np.zeros(1),
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        for step in range(1, steps + 1 if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=_BAGS_PER_STEP)
            grads = network.gradient(bags.take(batch_indices), labels[batch_indices])
            learning_rate = _RATE * min(1, 2 * (1 - step / steps))
            for param, grad, m, v in zip(
                network, grads, first_moments, second_moments, strict=True
            ):
                m += (1 - _MOMENTUM) * (grad - m)
                v += (1 - _SCALE_MOMENTUM) * (grad**2 - v)
                scale = np.sqrt(v / (1 - _SCALE_MOMENTUM**step)) + 1e-8
                param -= learning_rate * (
                    m / (1 - _MOMENTUM**step) / scale + _DECAY * param
                )
        return network

    def forward(self, bags: Bags) -> ForwardPass:
        """Score documents. Each document must have at least one passage."""
        bag_starts = sizes_to_offsets(bags.sizes)[:-1]
        encodings = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        contents = np.tanh(encodings @ self.content)
        gates = sigmoid(encodings @ self.gate)
        logits = (contents * gates) @ self.relevance
        max_logits = np.maximum.reduceat(logits, bag_starts)
        attention = np.exp(logits - np.repeat(max_logits, bags.sizes))
        attention /= np.repeat(np.add.reduceat(attention, bag_starts), bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
        scores = sigmoid(pooled @ self.classifier + self.bias)
        return ForwardPass(encodings, contents, gates, attention, pooled, scores)

    def gradient(self, bags: Bags, labels: np.ndarray) -> "AttentionNetwork":
        """Compute the gradient of the mean log loss."""
        bags = Bags(bags.features.astype(np.float64), bags.sizes)
        encodings, contents, gates, attention, pooled, scores = self.forward(bags)
        errors = (scores - labels) / len(labels)
        weighted_errors = attention * np.repeat(errors, bags.sizes)
        deviation = encodings @ self.classifier - np.repeat(
            pooled @ self.classifier, bags.sizes
        )
        d_logits = weighted_errors * deviation
        d_product = np.outer(d_logits, self.relevance)
        d_content = d_product * gates * (1 - contents**2)
        d_gate = d_product * contents * gates * (1 - gates)
        d_attn_input = d_content @ self.content.T + d_gate @ self.gate.T
        d_encoding = (1 - encodings**2) * (
            np.outer(weighted_errors, self.classifier) + d_attn_input
        )
        return AttentionNetwork(
            encoder=bags.features.T @ d_encoding,
            encoder_bias=d_encoding.sum(axis=0),
            content=encodings.T @ d_content,
            gate=encodings.T @ d_gate,
            relevance=d_logits @ (contents * gates),
            classifier=errors @ pooled,
            bias=errors.sum(keepdims=True),
        )
