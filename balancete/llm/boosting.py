"""Gradient-boosted decision trees, fitted on a small sample and evaluated as a column expression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, lit

from balancete.llm.expressions import nested_literal

_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees over small non-negative integer features.

    Internal nodes are stored in level order. A row goes right if its feature exceeds the node's split threshold.
    """

    depth: int
    trees: list[dict[str, list]]

    def margin(self, features: Column) -> Column:
        """Return the predicted log odds for a feature array. ``features`` should be cheap to evaluate."""

        def add_tree(acc: Column, tree: Column) -> Column:
            def descend(node: Column, level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree.features[node]] > tree.cuts[node]).cast("int")
                )

            leaf = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            return acc + tree.leaves[leaf - (2**self.depth - 1)]

        return aggregate(nested_literal(self.trees, _TREES_SCHEMA), lit(0.0), add_tree)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially, each as a Newton step on the logistic loss of the ensemble so far."""
    margins, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        gradient = labels - probs
        hessian = probs * (1 - probs)
        node = np.zeros(len(labels), np.intp)
        tree = {"features": [], "cuts": []}
        for level in range(depth):
            split_features, thresholds = _find_best_splits(
                features, node, 2**level, gradient, hessian
            )
            tree["features"] += split_features.tolist()
            tree["cuts"] += thresholds.tolist()
            node = 2 * node + (
                features[np.arange(len(node)), split_features[node]] > thresholds[node]
            )
        newton_steps = np.bincount(node, gradient, 2**depth) / (
            np.bincount(node, hessian, 2**depth) + _L2_PENALTY
        )
        leaves = np.round(learning_rate * newton_steps, 4)
        margins += leaves[node]
        trees.append({**tree, "leaves": leaves.tolist()})
    return BoostedTrees(depth, trees)


def fit_calibration(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out counts.

    Returns the slope and intercept that map margins to calibrated log odds.
    """
    # Smooth the targets away from 0 and 1 to keep the slope finite when the classes are perfectly separable.
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    counts = positives + negatives
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(design @ coefs)
        hessian = design.T * (
            counts * probs * (1 - probs)
        ) @ design + _L2_PENALTY * np.eye(2)
        coefs += np.linalg.solve(
            hessian,
            design.T @ (targets - counts * probs) - _L2_PENALTY * (coefs - [1, 0]),
        )
    return float(coefs[0]), float(coefs[1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _find_best_splits(
    features: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest split gain for each node in a level."""
    shape = n_nodes, features.shape[1], features.max() + 1
    bin_indices = (
        (node[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + features
    ).ravel()
    cum_g, cum_h = (
        np.bincount(bin_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    gain = cum_g**2 / (cum_h + _L2_PENALTY) + (cum_g[..., -1:] - cum_g) ** 2 / (
        cum_h[..., -1:] - cum_h + _L2_PENALTY
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), shape[2])
