"""A tree-structured conditional random field (CRF) with exact marginals from sum-product message passing."""

from dataclasses import dataclass

import numpy as np

# Node states: CLUTTER has no main text, WRAPPER is an ancestor of the article, ARTICLE is the article or part of it.
CLUTTER, WRAPPER, ARTICLE = STATES = range(3)


class Forest:
    """Multiple trees stored in one flat node array. Operations are vectorised over all nodes at the same depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, np.cumsum(np.bincount(depths))[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        totals = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def is_within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether `mask` is set for each node or any of its ancestors."""
        subtree_mask = mask.copy()
        for nodes in self.levels:
            subtree_mask[nodes] |= subtree_mask[self.parents[nodes]]
        return subtree_mask


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with log potentials `node_weights[feature, state]` and `edge_weights[parent_state, child_state]`."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected counts of (parent, child) state pairs."""
        edge_potentials = np.exp(self.edge_weights)
        logits = (features @ self.node_weights.astype(features.dtype)).astype(float)
        beliefs = np.empty_like(logits)
        messages = np.empty_like(logits)
        for nodes in reversed(forest.levels):
            beliefs[nodes] = _softmax(logits[nodes])
            messages[nodes] = beliefs[nodes] @ edge_potentials.T
            for state, log_messages in enumerate(np.log(messages[nodes]).T):
                np.add.at(logits[:, state], forest.parents[nodes], log_messages)
        beliefs[forest.roots] = _softmax(logits[forest.roots])

        expected_pairs = np.zeros_like(edge_potentials)
        for nodes in forest.levels:
            parent_messages = beliefs[forest.parents[nodes]] / messages[nodes]
            expected_pairs += edge_potentials * (parent_messages.T @ beliefs[nodes])
            beliefs[nodes] *= parent_messages @ edge_potentials
        return beliefs, expected_pairs

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        steps: int = 120,
        l2_penalty: float = 0.3,
    ) -> "TreeModel":
        """Fit the weights by maximising the L2-regularised log-likelihood of `labels` with Adam.

        The log-likelihood gradient is the observed minus the expected counts of features and state pairs.
        """
        one_hot_labels = np.eye(len(STATES))[labels]
        children = np.flatnonzero(forest.parents >= 0)
        observed_pairs = (
            one_hot_labels[forest.parents[children]].T @ one_hot_labels[children]
        )
        weights, first_moment, second_moment = np.zeros(
            (3, features.shape[1] + len(STATES), len(STATES))
        )
        for step in range(1, steps + 1):
            beliefs, expected_pairs = cls(
                *np.split(weights, [features.shape[1]])
            ).marginals(forest, features)
            residuals = (one_hot_labels - beliefs).astype(features.dtype)
            gradient = (
                np.vstack([(residuals.T @ features).T, observed_pairs - expected_pairs])
                - l2_penalty * weights
            )
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            weights += (
                0.3
                * (1 - step / (steps + 1))
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return cls(*np.split(weights, [features.shape[1]]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
