"""Tests for partitioning the rows of large tree nodes in place."""

import numpy as np
import pytest

from aftercare.models import groves, growth, node_rows
from aftercare.models.binning import Bins
from aftercare.models.node_rows import NodeRows, RowLayout
from aftercare.models.search_space import ForestSettings
from aftercare.operators.resampling import ClassSizes

STEMS = np.uint64([4, 5, 3])


def make_grove_and_rows(
    bin_counts: list[int], settings: ForestSettings
) -> tuple[groves.TreeGroup, NodeRows]:
    rng = np.random.default_rng(0)
    node_sizes = np.array([30_000, 50, 9000])
    bins = Bins(
        np.arange(len(bin_counts)), [np.arange(n_bins) for n_bins in bin_counts], 2
    )
    packed_rows = RowLayout(bins).pack(
        rng.integers(bin_counts, size=(node_sizes.sum(), len(bin_counts)))
    )
    packed_rows[:, -1] = rng.integers(2, 22, len(packed_rows))
    tree_group = groves.TreeGroup(0, 0, range(1), settings, ClassSizes(9, 1), bins, 42)
    return tree_group, NodeRows(RowLayout(bins), packed_rows, node_sizes)


def get_sorted_splits(tree_group: groves.TreeGroup, rows: NodeRows) -> list:
    splits = tree_group.branches(STEMS, rows)
    return sorted(
        zip(
            splits["paths"].tolist(),
            splits["tests"].T.tolist(),
            splits["counts"].T.reshape(-1, 4).tolist(),
        )
    )


def test_in_place_partitioning_moves_only_misplaced_rows():
    _, rows = make_grove_and_rows([32, 3, 50, 4], ForestSettings())
    split_args = (np.full(3, 2), np.full(3, 7), np.full(3, 7), np.ones((2, 3), bool))
    original_words = rows.words.copy()
    expected = [
        sorted(part.tolist()) for part in rows.divided(*split_args).slices().parts
    ]
    assert [
        sorted(part.tolist()) for part in rows.slices().divided(*split_args).parts
    ] == expected
    assert 0 < (rows.words != original_words).any(axis=1).mean() < 0.05


@pytest.mark.parametrize("one_hot", [False, True])
@pytest.mark.parametrize("min_leaf", [10, 15_000])
def test_in_place_and_copy_based_partitioning_produce_same_splits(
    monkeypatch, one_hot, min_leaf
):
    case = [32, 3, 128, 4, 2, 9], ForestSettings(
        max_depth=14, min_leaf=min_leaf, one_hot=one_hot
    )
    monkeypatch.setattr(groves, "_ROWS_PER_POOL", 10_000)
    in_place_splits = get_sorted_splits(*make_grove_and_rows(*case))
    monkeypatch.setattr(node_rows, "_MIN_LONG", np.inf)
    assert in_place_splits == get_sorted_splits(*make_grove_and_rows(*case))


def test_subtree_row_limit_stays_large_with_many_indicator_features():
    bins = Bins(np.arange(200), [np.arange(4)] * 200, 200)
    for n_rows, n_blocks in [(2_000_000, 25), (2_000_000_000, 25_000)]:
        tree_group = groves.TreeGroup(
            0,
            0,
            range(1),
            ForestSettings(),
            ClassSizes(n_rows // 2, n_rows // 2),
            bins,
            42,
        )
        assert (
            500_000
            <= growth._stem_rows(tree_group, n_blocks)
            <= growth.BYTES_PER_BUNDLE / 50
        )
