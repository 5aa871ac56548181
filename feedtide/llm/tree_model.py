"""A conditional random field on trees, with exact inference by sum-product message passing.

Each node has a state. Its features determine its unary potentials, and a matrix holds the pairwise
potentials of parent and child states. Trees are batched into a forest and processed level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Forest:
    """Trees represented by each node's parent and depth. A root has depth 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        self.children = np.flatnonzero(depths)
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[1:]

    def gathered(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree, including the node itself."""
        values = values.astype(float)
        for nodes in reversed(self.levels):
            reducer.at(values, self.parents[nodes], values[nodes])
        return values

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value on the path from the root to each node."""
        values = values.copy()
        for nodes in self.levels:
            values[nodes] = np.maximum(values[nodes], values[self.parents[nodes]])
        return values


def sum_product(
    forest: Forest, scores: np.ndarray, pair_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's marginals and the expected count of each state pair from log potentials."""
    pair_potentials = np.exp(pair_scores)
    inside = scores.copy()
    messages = np.ones_like(scores)
    # Upward pass: each node sends its parent the likelihood of its subtree for each parent state.
    for nodes in reversed(forest.levels):
        messages[nodes] = _softmax(inside[nodes]) @ pair_potentials.T
        for state, log_messages in enumerate(np.log(messages[nodes]).T):
            np.add.at(inside[:, state], forest.parents[nodes], log_messages)
    # Downward pass: each child receives its parent's marginals, with its own message divided out.
    inside_probs = _softmax(inside)
    marginals = inside_probs.copy()
    outside = np.zeros_like(scores)
    for nodes in forest.levels:
        outside[nodes] = marginals[forest.parents[nodes]] / messages[nodes]
        marginals[nodes] = inside_probs[nodes] * (outside[nodes] @ pair_potentials)
    return marginals, pair_potentials * (outside.T @ inside_probs)


def _softmax(scores: np.ndarray) -> np.ndarray:
    by_state = np.ascontiguousarray(scores.T)
    weights = np.exp(by_state - by_state.max(axis=0))
    return (weights / weights.sum(axis=0)).T


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials: ``weights`` is indexed by (feature, state), ``pair_scores`` by (parent, child) state."""

    weights: np.ndarray
    pair_scores: np.ndarray

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each state for each node."""
        return sum_product(forest, features @ self.weights, self.pair_scores)[0]

    def fitted(
        self,
        forest: Forest,
        features: np.ndarray,
        states: np.ndarray,
        steps: int = 60,
        reg_param: float = 2e-3,
    ) -> TreeModel:
        """Fit a new model to the nodes' ``states`` with Adam, under a Gaussian prior centred on this model.

        ``reg_param`` is the prior's strength per node. Features absent from all examples keep their weights.
        """
        if not len(states):
            return self
        observed = np.eye(len(self.pair_scores))[states]
        observed_pairs = (
            observed[forest.parents[forest.children]].T @ observed[forest.children]
        )
        prior = np.vstack([self.weights, self.pair_scores])
        num_features = len(self.weights)
        params = prior.copy()
        first_moment = np.zeros_like(prior)
        second_moment = np.zeros_like(prior)
        for step in range(1, steps + 1):
            marginals, expected_pairs = sum_product(
                forest, features @ params[:num_features], params[num_features:]
            )
            log_likelihood_grad = np.vstack(
                [features.T @ (observed - marginals), observed_pairs - expected_pairs]
            )
            grad = log_likelihood_grad / len(states) - reg_param * (params - prior)
            first_moment += 0.2 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            params += (
                0.05
                * first_moment
                / (1 - 0.8**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            )
        return TreeModel(params[:num_features], params[num_features:])
