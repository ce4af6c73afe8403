"""Tests for batch tree traversal using each feature value's rank among the split thresholds."""

import numpy as np
import pyarrow as pa
import pytest

from aftercare.models import trees
from aftercare.models.trees import LEAF, Trees, node_arrays


def make_random_trees(rng: np.random.Generator, n_thresholds: int) -> Trees:
    split_features, tree_ends = [], []
    for n_internal in (0, 3, 40, 2000):
        n_pending = 1
        while n_pending:
            is_split = n_internal > 0 and (n_pending == 1 or rng.random() < 0.7)
            split_features.append(rng.choice([0, 2, 3, 4]) if is_split else LEAF)
            n_internal = n_internal - is_split
            n_pending = n_pending + 2 * is_split - 1
        tree_ends.append(len(split_features))
    thresholds = rng.integers(n_thresholds, size=len(split_features))
    zeros = np.zeros(len(split_features))
    return Trees(
        pa.table(
            node_arrays(np.array(tree_ends), split_features, thresholds, zeros, zeros)
        ),
        3,
    )


def find_reached_leaves(forest: Trees, features: np.ndarray) -> np.ndarray:
    leaf_indices = np.full((len(forest.roots), len(features)), -1)
    for tree, batch, leaves in forest.leaves(features):
        leaf_indices[tree, batch] = leaves
    return leaf_indices


@pytest.mark.parametrize(("n_cuts", "max_bit_sets"), [(4, 4096), (900, 4096), (4, 0)])
def test_rank_based_traversal_matches_value_based_traversal(
    monkeypatch, n_cuts, max_bit_sets
):
    rng = np.random.default_rng(0)
    forest = make_random_trees(rng, n_cuts)
    features = rng.integers(-2, 2 * n_cuts + 2, size=(50_001, 5)) / 2
    features_with_nans = np.where(rng.random(features.shape) < 0.1, np.nan, features)
    with monkeypatch.context() as patch:
        patch.setattr(trees, "_MIN_RANKED_ROWS", np.inf)
        expected = find_reached_leaves(forest, features)
        expected_with_nans = find_reached_leaves(forest, features_with_nans)
    assert (find_reached_leaves(forest, features_with_nans) == expected_with_nans).all()

    monkeypatch.delattr(Trees, "_walk")
    monkeypatch.setattr(trees, "_MAX_RANKED_ROWS", 45_000)
    monkeypatch.setattr(trees, "_MAX_BIT_SETS", max_bit_sets)
    assert (find_reached_leaves(forest, features) == expected).all()
