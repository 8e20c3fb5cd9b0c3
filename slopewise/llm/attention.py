"""Multiple-instance learning with gated attention pooling (Ilse, Tomczak and Welling, 2018).

A bag contains feature vectors x, and labels exist only at the bag level:

    h = tanh(x E + e)                                  instance encoding
    a = softmax of (tanh(h V) * sigmoid(h U)) w        attention weight within the bag
    score = sigmoid((sum of a h) c + b)
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from slopewise.llm.batches import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters for AdamW (Adam with decoupled weight decay)."""

    encoding_size: int = 24
    attention_size: int = 12
    steps: int = 600
    bags_per_step: int = 64
    instances_per_step: int = 2048
    """Soft limit: no more bags are added to a mini-batch once it reaches this many instances."""
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    seed: int = 0


class _ForwardPass(NamedTuple):
    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Network weights. Bags are passed as concatenated instances plus bag sizes, and must not be empty."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> "GatedAttention":
        """Train by minimizing cross-entropy on bag labels in [0, 1]. With no bags, the model always predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        model = cls._untrained(instances.shape[1], config, rng)
        offsets = lengths_to_offsets(sizes)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in model] for _ in range(2)
        )
        for step in range(1, config.steps + 1 if len(sizes) else 0):
            batch = rng.permutation(len(sizes))[: config.bags_per_step]
            batch = batch[
                lengths_to_offsets(sizes[batch])[:-1] < config.instances_per_step
            ]
            gradients = model.gradients(
                instances[concat_ranges(offsets[batch], sizes[batch])],
                sizes[batch],
                labels[batch],
            )
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            for weights, gradient, first_moment, second_moment in zip(
                model, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
                )
                weights -= learning_rate * (update + config.weight_decay * weights)
        return model

    def predict(
        self, instances: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score of each bag and the attention weight of each instance."""
        result = self._forward(instances, sizes)
        return result.scores, result.attention

    def gradients(
        self, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        encodings, contents, gates, attention, pooled, scores = self._forward(
            instances, sizes
        )
        grad_logit = (scores - labels) / len(sizes)
        weighted_grad = attention * np.repeat(grad_logit, sizes)
        grad_relevance = weighted_grad * (
            (encodings - np.repeat(pooled, sizes, axis=0)) @ self.classifier
        )
        grad_product = np.outer(grad_relevance, self.relevance)
        grad_content = grad_product * gates * (1 - contents**2)
        grad_gate = grad_product * contents * gates * (1 - gates)
        grad_encoding = (
            np.outer(weighted_grad, self.classifier)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_encoder = grad_encoding * (1 - encodings**2)
        return GatedAttention(
            encoder=instances.T @ grad_encoder,
            encoder_bias=grad_encoder.sum(axis=0),
            content=encodings.T @ grad_content,
            gate=encodings.T @ grad_gate,
            relevance=(contents * gates).T @ grad_relevance,
            classifier=pooled.T @ grad_logit,
            bias=grad_logit.sum(keepdims=True),
        )

    def _forward(self, instances: np.ndarray, sizes: np.ndarray) -> _ForwardPass:
        starts = lengths_to_offsets(sizes)[:-1]
        encodings = np.tanh(instances @ self.encoder + self.encoder_bias)
        contents = np.tanh(encodings @ self.content)
        gates = _sigmoid(encodings @ self.gate)
        relevance = (contents * gates) @ self.relevance
        attention = np.exp(
            relevance - np.repeat(np.maximum.reduceat(relevance, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        return _ForwardPass(
            encodings,
            contents,
            gates,
            attention,
            pooled,
            _sigmoid(pooled @ self.classifier + self.bias),
        )

    @classmethod
    def _untrained(
        cls, n_features: int, config: TrainingConfig, rng: np.random.Generator
    ) -> "GatedAttention":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        encoding_size = config.encoding_size
        attention_size = config.attention_size
        return cls(
            encoder=init_weights(n_features, encoding_size),
            encoder_bias=np.zeros(encoding_size),
            content=init_weights(encoding_size, attention_size),
            gate=init_weights(encoding_size, attention_size),
            relevance=init_weights(attention_size),
            classifier=np.zeros(encoding_size),
            bias=np.zeros(1),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
