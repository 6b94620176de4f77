"""A random forest (Breiman, 2001) stored as flat arrays, so tasks can score rows during a scan."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomForest:
    """A binary classifier that stores the nodes of all its trees in parallel arrays.

    A row moves to `child`, or to `child + 1` if its feature value exceeds `threshold`. A leaf is
    its own child and has an infinite threshold.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    positive_share: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 48,
        max_depth: int = 14,
    ) -> "RandomForest":
        """Fit each tree on a bootstrap sample, using a random subset of features for each split."""
        rng = np.random.default_rng(0)
        nodes = []
        roots = []

        def add_leaf(indices: np.ndarray) -> int:
            nodes.append([0, math.inf, len(nodes), labels[indices].mean()])
            return len(nodes) - 1

        def split_node(node: int, indices: np.ndarray, depth: int) -> None:
            if depth == max_depth or nodes[node][3] in (0, 1):
                return
            feature_subset = rng.permutation(features.shape[1])[
                : math.isqrt(features.shape[1]) + 1
            ]
            if split := _find_best_split(
                features[indices[:, None], feature_subset], labels[indices]
            ):
                feature = feature_subset[split[0]]
                threshold = split[1]
                is_right = features[indices, feature] > threshold
                children = [
                    (add_leaf(subset), subset)
                    for subset in (indices[~is_right], indices[is_right])
                ]
                nodes[node][:3] = feature, threshold, children[0][0]
                for child, subset in children:
                    split_node(child, subset, depth + 1)

        for _ in range(n_trees):
            sample = rng.integers(len(labels), size=len(labels))
            roots.append(add_leaf(sample))
            split_node(roots[-1], sample, 0)
        return cls(np.array(roots), *map(np.array, zip(*nodes)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.child[nodes] != nodes).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (values > self.threshold[nodes])
        return self.positive_share[nodes].mean(axis=1)


def _find_best_split(
    features: np.ndarray, labels: np.ndarray
) -> tuple[int, float] | None:
    """Return the column and threshold minimizing Gini impurity, or None if all rows are equal."""
    order = np.argsort(features, axis=0)
    values = np.take_along_axis(features, order, axis=0)
    left_positives = np.cumsum(labels[order], axis=0)[:-1]
    n_left = np.arange(1, len(labels))[:, None]
    purity = left_positives**2 / n_left + (labels.sum() - left_positives) ** 2 / (
        len(labels) - n_left
    )
    purity[values[1:] == values[:-1]] = -1
    row, column = np.unravel_index(purity.argmax(), purity.shape)
    return (column, values[row : row + 2, column].mean()) if purity.max() >= 0 else None
