"""A binary tree-structured conditional random field with exact sum-product inference.

The score of a labelling is the sum of the feature weights of its nodes in state 1, plus one
pairwise potential per edge, which depends on the parent and child states and on the edge type.
"""

from dataclasses import dataclass

import numpy as np


class Forest:
    """A batch of trees, with nodes grouped by depth for level-by-level message passing."""

    def __init__(
        self, parents: np.ndarray, features: np.ndarray, edge_types: np.ndarray
    ):
        """Build from each node's parent (-1 for roots), feature indices and parent edge type."""
        self.parents = parents
        self.features = features
        self.edge_types = edge_types
        depths = (parents >= 0).astype(np.int64)
        ancestors = parents.copy()
        while len(active := np.flatnonzero(ancestors >= 0)):
            depths[active] += depths[ancestors[active]]
            ancestors[active] = ancestors[ancestors[active]]
        by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )
        self.levels = by_depth[1:-1]


@dataclass(frozen=True)
class TreeModel:
    """Feature ``weights``, and pairwise ``couplings`` by edge type, parent state and child state."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of state 1 and its joint marginals with its parent."""
        # With binary states, a message reduces to a scalar: its contribution to the log odds of state 1.
        log_odds = self.weights[forest.features].sum(axis=1)
        conditionals = np.zeros((len(log_odds), 2, 2))
        for level in reversed(forest.levels):
            scores = self.couplings[forest.edge_types[level]]
            scores[:, :, 1] += log_odds[level, None]
            message = np.logaddexp(scores[:, :, 0], scores[:, :, 1])
            np.add.at(log_odds, forest.parents[level], message[:, 1] - message[:, 0])
            conditionals[level] = np.exp(scores - message[:, :, None])

        # Root marginals are final after the upward pass; propagate them down to the leaves.
        node_marginals = np.exp(-np.logaddexp(0, -log_odds))
        edge_marginals = conditionals
        for level in forest.levels:
            parent_marginals = node_marginals[forest.parents[level]]
            edge_marginals[level] *= np.stack(
                (1 - parent_marginals, parent_marginals), axis=1
            )[:, :, None]
            node_marginals[level] = edge_marginals[level, :, 1].sum(axis=1)
        return node_marginals, edge_marginals


def fit_tree_model(
    forest: Forest,
    labels: np.ndarray,
    prior: TreeModel,
    prior_precision: float,
    num_steps: int,
) -> TreeModel:
    """Maximise the mean log likelihood of the labelled trees, under a Gaussian ``prior``.

    ``prior_precision`` is given per tree. Features absent from the trees keep their prior
    weight. The optimizer is Rprop: a parameter's step size grows while its gradient keeps its sign.
    """
    children = np.flatnonzero(forest.parents >= 0)
    num_trees = len(labels) - len(children)
    num_weights = len(prior.weights)
    observed = np.zeros((len(labels), 2, 2))
    observed[children, labels[forest.parents[children]], labels[children]] = 1
    coupling_indices = (forest.edge_types[:, None] * 4 + np.arange(4)).ravel()

    def build_model(params: np.ndarray) -> TreeModel:
        return TreeModel(params[:num_weights], params[num_weights:].reshape(-1, 2, 2))

    prior_params = np.concatenate((prior.weights, prior.couplings.ravel()))
    params, step_sizes, prev_signs = (
        prior_params.copy(),
        np.full(len(prior_params), 0.1),
        np.zeros(len(prior_params)),
    )
    for _ in range(num_steps if num_trees else 0):
        node_marginals, edge_marginals = build_model(params).marginals(forest)
        residuals = np.repeat(labels - node_marginals, forest.features.shape[1])
        weight_grad = np.bincount(forest.features.ravel(), residuals, num_weights)
        coupling_grad = np.bincount(
            coupling_indices, (observed - edge_marginals).ravel(), prior.couplings.size
        )
        signs = np.sign(
            np.concatenate((weight_grad, coupling_grad)) / num_trees
            - prior_precision * (params - prior_params)
        )
        step_sizes = np.minimum(
            step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 1
        )
        params, prev_signs = params + step_sizes * signs, signs
    return build_model(params)
