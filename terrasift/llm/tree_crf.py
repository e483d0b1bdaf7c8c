"""Tree-structured conditional random field (CRF) with exact marginals from sum-product message passing.

The potential between a node in state c and its parent in state p is exp(dot(node features, weights[:, p, c])).
A root is scored as if it had a parent in state 0. Trees are processed in batches, one level at a time.
"""

from __future__ import annotations

import numpy as np

from terrasift.llm.descent import minimise

WEIGHT_DECAY = 0.1
STEPS = 100
LEARNING_RATE = 0.3


class Forest:
    """A batch of trees stored as an array of parent indices. A root is its own parent and has depth 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def sum_up(
        self, values: np.ndarray, propagate_mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum values over each subtree. ``propagate_mask``, if given, selects which nodes propagate to their parent."""
        totals = values.astype(np.float64)
        for nodes in reversed(self.levels):
            nodes = nodes if propagate_mask is None else nodes[propagate_mask[nodes]]
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def sum_down(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its ancestors."""
        totals = values.astype(np.float64)
        for nodes in self.levels:
            totals[nodes] += totals[self.parents[nodes]]
        return totals

    def sum_children(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's children."""
        return np.bincount(
            self.parents, values * (self.parents != np.arange(len(values))), len(values)
        )

    def sum_left(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's preceding siblings."""
        order = np.argsort(self.parents, kind="stable")
        parents = self.parents[order]
        totals = np.zeros(len(values))
        child_values = values[order] * (parents != order)
        prefix_sums = np.cumsum(child_values) - child_values
        totals[order] = prefix_sums - prefix_sums[np.searchsorted(parents, parents)]
        return totals


def edge_marginals(
    forest: Forest, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the joint probabilities of parent and node states, indexed by (parent state, node state, node)."""
    beliefs = np.tensordot(weights, features, axes=(0, 1))
    # Upward pass: send each subtree's log score per parent state to the parent, and store P(state | parent state).
    child_messages = np.zeros(beliefs.shape[1:])
    for nodes in [*reversed(forest.levels), forest.roots]:
        scores = beliefs[:, :, nodes] + child_messages[:, nodes]
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        normalisers = exp_scores.sum(axis=1, keepdims=True)
        beliefs[:, :, nodes] = exp_scores / normalisers
        for message_sums, message in zip(
            child_messages, (max_scores + np.log(normalisers))[:, 0]
        ):
            np.add.at(message_sums, forest.parents[nodes], message)
    # Downward pass: multiply by the parent's marginal, which includes the evidence from the rest of the tree.
    beliefs[1:, :, forest.roots] = 0
    for nodes in forest.levels:
        beliefs[:, :, nodes] *= beliefs[:, :, forest.parents[nodes]].sum(axis=0)[
            :, None
        ]
    return beliefs


def fit_weights(
    forest: Forest, features: np.ndarray, states: np.ndarray, n_states: int
) -> np.ndarray:
    """Maximise the conditional log-likelihood of ``states``. Its gradient is observed minus expected feature counts."""
    parent_states = states[forest.parents]
    parent_states[forest.roots] = 0

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        residuals = edge_marginals(forest, features, weights)
        residuals[parent_states, states, np.arange(len(states))] -= 1
        return np.tensordot(features, residuals, axes=(0, 2)) + WEIGHT_DECAY * weights

    return minimise(
        compute_gradient,
        np.zeros((features.shape[1], n_states, n_states)),
        STEPS,
        LEARNING_RATE,
    )
