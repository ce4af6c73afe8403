"""Tests for building frontier node histograms with bitsets and with tree traversal."""

from itertools import product

import numpy as np
import pytest

from aftercare.models import groves
from aftercare.models.binning import Bins
from aftercare.models.search_space import ForestSettings
from aftercare.operators.resampling import ClassSizes


@pytest.mark.parametrize("one_hot", [False, True])
def test_bitset_histogram_matches_traversal_at_every_level(monkeypatch, one_hot):
    rng = np.random.default_rng(0)
    bin_counts = [32, 2, 5, 300]
    bins = Bins(np.arange(4), [np.arange(n_bins) for n_bins in bin_counts], 2)
    values = rng.integers(bin_counts, size=(3001, 4)).astype(np.uint16)
    y = rng.integers(2, size=3001)
    block_args = bins, values, y, rng.integers(2**64, size=3001, dtype=np.uint64)
    bitset_block = groves.RowBlock(*block_args)
    assert bitset_block.failing.shape == (sum(bin_counts), 47)
    monkeypatch.setattr(groves, "_MAX_TEST_BITS", 0)

    settings = ForestSettings(max_depth=10, min_leaf=2, one_hot=one_hot)
    tree_group = groves.TreeGroup(
        0, 0, range(7), settings, ClassSizes(*np.bincount(y)), bins, 42
    )
    state = tree_group.roots()
    for depth in range(10):
        splits = state["tests"]
        frontier = state["frontier"]
        histogram = tree_group.count(splits, frontier, depth, bitset_block)
        for block, tile_size in product(
            [bitset_block, groves.RowBlock(*block_args)], [1000, 7000]
        ):
            with monkeypatch.context() as patch:
                patch.setattr(groves, "_WALKS_PER_TILE", tile_size)
                assert (
                    histogram.any()
                    and (
                        histogram == tree_group.count(splits, frontier, depth, block)
                    ).all()
                )
        state = tree_group.split(
            splits, frontier, state["paths"], depth, histogram.astype(np.int64)
        )


@pytest.mark.parametrize("one_hot", [False, True])
def test_narrow_input_counts_all_columns_and_matches_sampled_feature_histogram(
    monkeypatch, one_hot
):
    rng = np.random.default_rng(1)
    bin_counts = [32, 2, 2, 9]
    bins = Bins(np.arange(4), [np.arange(n_bins) for n_bins in bin_counts], 2)
    values = rng.integers(bin_counts, size=(70_001, 4)).astype(np.uint8)
    y = rng.integers(2, size=70_001)
    block = groves.RowBlock(
        bins, values, y, rng.integers(2**64, size=70_001, dtype=np.uint64)
    )
    tree_group = groves.TreeGroup(
        0,
        0,
        range(3),
        ForestSettings(one_hot=one_hot),
        ClassSizes(*np.bincount(y)),
        bins,
        42,
    )
    state = tree_group.roots()
    for depth in range(6):
        level_args = state["tests"], state["frontier"], depth, block
        with monkeypatch.context() as patch:
            patch.delattr(groves.TreeGroup, "_count_drawn")
            histogram = tree_group.count(*level_args)
        with monkeypatch.context() as patch:
            patch.setattr(groves, "_COLUMNS_PER_LOOKUP", 0)
            assert (histogram == tree_group.count(*level_args)).all()
        state = tree_group.split(
            *level_args[:2], state["paths"], depth, histogram.astype(np.int64)
        )
