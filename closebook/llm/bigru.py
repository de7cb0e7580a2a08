"""Forward and backward passes of a bidirectional GRU with attention pooling.

See Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014), and Yang et al.,
"Hierarchical attention networks for document classification" (2016).

Arrays have shape (step, direction, feature, window), so each operation is vectorized over the
windows and both directions are computed together.
"""

import numpy as np

from closebook.llm.learning import Weights, sigmoid


def network_shapes(inputs: int, hidden: int) -> dict[str, tuple[int, ...]]:
    """Return the weight shapes. Gates are stacked in the order reset, update, candidate."""
    return {
        "input": (2, 3 * hidden, inputs),
        "recurrent": (2, 3 * hidden, hidden),
        "gate_bias": (2, 3 * hidden, 1),
        "attention": (2 * hidden,),
        "output": (2 * hidden,),
        "output_bias": (1,),
    }


def initialize(weights: Weights, rng: np.random.Generator) -> None:
    """Initialize the weights in place with small random values."""
    for name in ("input", "recurrent", "output"):
        shape = weights.shapes[name]
        weights[name] = rng.normal(0, shape[-1] ** -0.5, shape)
    # Start from the output weights so attention initially favors words that increase the logit.
    weights["attention"] = weights["output"]


class ForwardPass:
    """A forward pass that computes `logits` for the windows in `inputs` (step, feature, window).

    Attention ignores the steps where `mask` (step, window) is false.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        n_steps, _, n_windows = inputs.shape
        size = weights.shapes["recurrent"][-1]
        w_input = weights["input"]
        w_recurrent = weights["recurrent"]
        bias = weights["gate_bias"]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._hidden = np.zeros((n_steps + 1, 2, size, n_windows), inputs.dtype)
        self._gates = []
        for step in range(n_steps):
            h_prev = self._hidden[step]
            x_proj = w_input @ self._inputs[step] + bias
            h_proj = w_recurrent @ h_prev
            gates = sigmoid(x_proj[:, : 2 * size] + h_proj[:, : 2 * size])
            reset = gates[:, :size]
            update = gates[:, size:]
            h_proj = h_proj[:, 2 * size :]
            candidate = np.tanh(x_proj[:, 2 * size :] + reset * h_proj)
            self._hidden[step + 1] = candidate + update * (h_prev - candidate)
            self._gates.append((reset, update, h_proj, candidate))

        self._states = np.concatenate(
            [self._hidden[1:, 0], self._hidden[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, weights["attention"] @ self._states, -1e9)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self.attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray, gradient: Weights) -> np.ndarray:
        """Backpropagate `d_logits`, filling `gradient` and returning the gradient of the inputs."""
        weights = self._weights
        size = self._hidden.shape[2]
        d_step_logits = d_logits * self.attention
        d_scores = d_step_logits * (self._votes - self._pooled)
        d_stacked = np.stack([d_step_logits, d_scores], axis=1)
        gradient["output"], gradient["attention"] = (d_stacked @ self._states.mT).sum(
            axis=0
        )
        gradient["output_bias"] = d_logits.sum()
        d_states = (
            np.column_stack([weights["output"], weights["attention"]]) @ d_stacked
        )
        d_hidden = np.stack([d_states[:, :size], d_states[::-1, size:]], axis=1)

        d_x_proj = np.empty((len(d_hidden), 2, 3 * size, len(d_logits)), d_hidden.dtype)
        d_h_proj = np.empty_like(d_x_proj)
        d_h_next = 0.0
        for step, (reset, update, h_proj, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            d_h = d_hidden[step] + d_h_next
            d_tanh = d_h * (1 - update)
            d_candidate = d_tanh * (1 - candidate**2)
            d_update = d_tanh * update * (self._hidden[step] - candidate)
            d_candidate_h_proj = d_candidate * reset
            d_reset = d_candidate_h_proj * h_proj * (1 - reset)
            np.concatenate([d_reset, d_update, d_candidate], axis=1, out=d_x_proj[step])
            np.concatenate(
                [d_reset, d_update, d_candidate_h_proj], axis=1, out=d_h_proj[step]
            )
            d_h_next = d_h * update + weights["recurrent"].mT @ d_h_proj[step]

        gradient["input"] = (d_x_proj @ self._inputs.mT).sum(axis=0)
        gradient["recurrent"] = (d_h_proj @ self._hidden[:-1].mT).sum(axis=0)
        gradient["gate_bias"] = d_x_proj.sum(axis=0).sum(axis=-1, keepdims=True)
        d_inputs = weights["input"].mT @ d_x_proj
        return d_inputs[:, 0] + d_inputs[::-1, 1]
