"""Exact Shapley values of a forest's predicted probability, for a batch of rows.

Each leaf contributes to a coalition's value a product with one factor per feature on its path. For a feature
in the coalition, the factor indicates whether the row satisfies that feature's splits; otherwise it is the
fraction of training rows that did. The Shapley value of this product is a polynomial integral over [0, 1],
which Gauss-Legendre quadrature evaluates exactly with a few points. It depends on the row only through
which features fail their splits, so it is precomputed once per leaf and looked up per row.
"""

from functools import cache

import numpy as np

from aftercare.models.trees import Trees


def expected_value(trees: Trees) -> float:
    """Return the forest's base value: the mean leaf probability, weighted by training row count within each tree."""
    weighted_leaf_sums = np.add.reduceat(
        np.where(trees.inner, 0, trees.p * trees.n_train), trees.roots
    )
    return float(np.mean(weighted_leaf_sums / trees.n_train[trees.roots]))


def shapley_values(trees: Trees, features: np.ndarray) -> np.ndarray:
    """Compute each feature's contribution for each row. Contributions plus the expected value sum to the row's score."""
    columns = np.ascontiguousarray(features.T)
    contributions = np.zeros(columns.shape)
    quadrature = cache(_quadrature)

    def visit_node(
        node: int, cover_fractions: dict[int, float], failed_mask: np.ndarray
    ) -> None:
        """Accumulate a subtree's contributions. ``cover_fractions`` has the path's features in order; ``failed_mask`` has a bit for each."""
        if not trees.inner[node]:
            passes, points, weights = quadrature(len(cover_fractions))
            fraction = np.fromiter(cover_fractions.values(), float)[:, None]
            factors = fraction + points * (passes - fraction)
            lookup_table = (
                trees.p[node]
                * (passes - fraction)
                * (weights * factors.prod(axis=1, keepdims=True) / factors).sum(0)
            )
            for column, values_by_mask in zip(cover_fractions, lookup_table):
                contributions[column] += values_by_mask.take(failed_mask)
            return
        column = trees.column[node]
        feature_bit = 1 << [*cover_fractions, column].index(column)
        failed_bits = trees.fails(node, columns[column]) * feature_bit
        for child, child_failed_bits in (
            (trees.child[node], failed_bits),
            (trees.child[node] + 1, feature_bit - failed_bits),
        ):
            fraction = (
                cover_fractions.get(column, 1.0)
                * trees.n_train[child]
                / trees.n_train[node]
            )
            visit_node(
                child,
                {**cover_fractions, column: fraction},
                failed_mask | child_failed_bits,
            )

    for root in trees.roots:
        visit_node(root, {}, np.zeros(len(features), np.intp))
    return contributions.T / len(trees.roots)


def _quadrature(n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return which features pass under each bitmask, and Gauss-Legendre points and weights that integrate their product exactly."""
    passes = 1 - (np.arange(1 << n_features) >> np.arange(n_features)[:, None] & 1)
    points, weights = np.polynomial.legendre.leggauss(n_features // 2 + 1)
    return passes, (points[:, None, None] + 1) / 2, weights[:, None, None] / 2
