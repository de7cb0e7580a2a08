"""A log-bilinear language model, trained by noise-contrastive estimation (NCE).

See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models"
(2012). The context embeddings are multiplied by position-specific matrices and summed into a
predicted embedding. A symbol's logit is the dot product of its embedding with that prediction, plus
a bias and its log unigram frequency. The model therefore starts as a unigram model and learns a
context-dependent correction.
"""

from dataclasses import dataclass

import numpy as np

from closebook.llm.arrays import scatter_sums
from closebook.llm.learning import Weights, sigmoid

NOISE_SAMPLES = 16
# Number of targets that share noise samples, so the noise can be scored with a matrix product.
NOISE_GROUP = 32

# Rows per softmax chunk; small enough to fit in the CPU cache.
_SOFTMAX_ROWS = 192


@dataclass(frozen=True)
class LogBilinear:
    """A model over symbols 0 to n - 1. Symbol n pads contexts at the start of a text."""

    frequencies: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, dimensions: int
    ) -> "LogBilinear":
        """Initialise a model that predicts `frequencies`, which must be positive and sum to one."""
        # The last element of each target embedding is its bias.
        weights = Weights(
            {
                "context": (len(frequencies) + 1, dimensions),
                "positions": (context * dimensions, dimensions),
                "target": (len(frequencies), dimensions + 1),
            }
        )
        weights["context"] = np.random.default_rng(0).normal(
            0, 0.1, weights.shapes["context"]
        )
        weights["positions"] = np.tile(np.eye(dimensions), (context, 1)) / np.sqrt(
            context
        )
        return cls(frequencies, weights)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability, normalised over all symbols."""
        embeddings = self.weights["target"].T.copy()
        embeddings[-1] += np.log(self.frequencies)
        ones = np.ones(len(self.frequencies), embeddings.dtype)
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _SOFTMAX_ROWS):
            chunk = slice(start, start + _SOFTMAX_ROWS)
            logits = self._predict(contexts[chunk])[1] @ embeddings
            target_logits = logits[np.arange(len(logits)), targets[chunk]]
            max_logit = logits.max()
            logits -= max_logit
            log_probs[chunk] = (
                target_logits - max_logit - np.log(np.exp(logits, out=logits) @ ones)
            )
        return log_probs

    def draw_noise(self, n_targets: int, rng: np.random.Generator) -> np.ndarray:
        """Sample noise symbols from the unigram distribution for each group of targets."""
        shape = (n_targets // NOISE_GROUP, NOISE_SAMPLES)
        return rng.choice(len(self.frequencies), shape, p=self.frequencies)

    def contrastive_gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> Weights:
        """Return the mean NCE loss gradient, contrasting each target with its group's noise."""
        inputs, predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        embeddings = self.weights["target"]
        true_embeddings = embeddings.take(targets, axis=0)
        noise_embeddings = embeddings[noise]

        # The log-frequency term in each logit cancels against that of the noise distribution.
        log_odds = float(np.log(noise.shape[1]))
        true_error = (
            sigmoid(np.einsum("nd,nd->n", predicted, true_embeddings) - log_odds)[
                :, None
            ]
            - 1
        )
        noise_error = sigmoid(grouped @ noise_embeddings.mT - log_odds)

        gradient = self.weights.zeros()
        grad_noise = (noise_error.mT @ grouped).reshape(noise.size, -1)
        gradient["target"] = scatter_sums(
            np.append(targets, noise),
            np.concatenate([true_error * predicted, grad_noise]),
            len(embeddings),
        )
        grad_predicted = true_error * true_embeddings + (
            noise_error @ noise_embeddings
        ).reshape(predicted.shape)
        grad_predicted = grad_predicted[:, :-1]
        gradient["positions"] = inputs.T @ grad_predicted
        grad_inputs = (grad_predicted @ self.weights["positions"].T).reshape(
            contexts.size, -1
        )
        gradient["context"] = scatter_sums(
            contexts.ravel(), grad_inputs, len(embeddings) + 1
        )
        gradient.flat /= len(targets)
        return gradient

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predictions with a 1 appended for the bias."""
        inputs = (
            self.weights["context"].take(contexts, axis=0).reshape(len(contexts), -1)
        )
        predicted = np.ones(
            (len(inputs), self.weights.shapes["target"][1]), inputs.dtype
        )
        predicted[:, :-1] = inputs @ self.weights["positions"]
        return inputs, predicted
