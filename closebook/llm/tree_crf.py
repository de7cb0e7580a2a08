"""A conditional random field over trees, with exact inference by sum-product message passing.

Each node has a state. The score of a labelling is the sum of each node's feature weights for its
state, plus a pairwise potential for each parent-child edge. The upward and downward passes run one
level at a time, vectorised across all trees in a forest.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from closebook.llm.arrays import element_row_indices, row_sums, scatter_sums
from closebook.llm.learning import Adam, Weights, log_sum_exp


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as each node's parent (-1 for a root), depth and parent edge kind.

    Node `i` has the features `features[bounds[i]:bounds[i + 1]]`.
    """

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.bincount(self.depths).cumsum()[:-1],
        )


@dataclass(frozen=True)
class TreeCrf:
    """Tree CRF with weights `node` (feature, state) and `edge` (kind, parent state, child state)."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        forest: Forest,
        states: np.ndarray,
        shapes: tuple[int, int, int],
        steps: int = 120,
    ) -> "TreeCrf":
        """Maximise the likelihood of `states`; `shapes` holds the feature, edge kind and state counts.

        Each step applies 20% feature dropout so the model doesn't rely on any single feature.
        """
        n_features, n_kinds, n_states = shapes
        model = cls(
            Weights(
                {"node": (n_features, n_states), "edge": (n_kinds, n_states, n_states)}
            )
        )
        optimizer = Adam(model.weights, decay=0.01, epsilon=1e-4)
        rng = np.random.default_rng(0)
        node_idx = element_row_indices(np.diff(forest.bounds))
        children = np.flatnonzero(forest.parents >= 0)
        node_targets = np.eye(n_states, dtype=np.float32)[states]
        edge_targets = (
            node_targets[forest.parents[children], :, None]
            * node_targets[children, None, :]
        )
        for step in range(steps):
            keep_mask = rng.random(len(node_idx)) >= 0.2
            node_probs, edge_probs = model.marginals(forest, keep_mask)
            gradient = model.weights.zeros()
            errors = (node_probs - node_targets)[node_idx[keep_mask]]
            gradient["node"] = scatter_sums(
                forest.features[keep_mask], errors, n_features
            )
            errors = (edge_probs[children] - edge_targets).reshape(
                len(children), n_states**2
            )
            sums = scatter_sums(forest.edge_kinds[children], errors, n_kinds)
            gradient["edge"] = sums.reshape(n_kinds, n_states, n_states)
            gradient.flat /= max(len(states), 1)
            optimizer.step(gradient, 0.2 * min(1, 2 - 2 * step / steps))
        return model

    def marginals(
        self, forest: Forest, keep_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and pairwise (parent state, child state) marginals."""
        feature_weights = self.weights["node"].take(forest.features, axis=0)
        if keep_mask is not None:
            feature_weights *= keep_mask[:, None]
        # log_inside[i, s]: log total weight of all labellings of the subtree of i, with i in state s.
        log_inside = row_sums(feature_weights, forest.bounds, np.float64)
        edge_probs = np.zeros(
            (len(log_inside), log_inside.shape[1], log_inside.shape[1])
        )
        roots, *lower_levels = forest.levels

        for level in reversed(lower_levels):
            log_joint = (
                self.weights["edge"][forest.edge_kinds[level]]
                + log_inside[level, None, :]
            )
            up_messages = log_sum_exp(log_joint, axis=2)
            edge_probs[level] = np.exp(log_joint - up_messages[:, :, None])
            np.add.at(log_inside, forest.parents[level], up_messages)

        # The downward message is the parent's belief divided by the child's upward message.
        node_probs = np.empty_like(log_inside)
        node_probs[roots] = np.exp(
            log_inside[roots] - log_sum_exp(log_inside[roots], axis=1)[:, None]
        )
        for level in lower_levels:
            edge_probs[level] *= node_probs[forest.parents[level], :, None]
            node_probs[level] = edge_probs[level].sum(axis=1)
        return node_probs, edge_probs
