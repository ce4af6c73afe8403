"""Tests for building histograms of the top tree levels from bitsets, without gathering rows."""

import numpy as np
import pytest

from aftercare.models import groves
from aftercare.models.binning import Bins
from aftercare.models.search_space import ForestSettings
from aftercare.operators.resampling import ClassSizes


@pytest.mark.parametrize("one_hot", [False, True])
@pytest.mark.parametrize(
    ("n_rows", "order"), [(70_001, np.sort), (70_001, np.asarray), (1, np.sort)]
)
def test_small_frontier_histogram_does_not_gather_rows(
    monkeypatch, n_rows, order, one_hot
):
    rng = np.random.default_rng(0)
    bin_counts = [16, 2, 5, 12]
    bins = Bins(np.arange(4), [np.arange(n_bins) for n_bins in bin_counts], 2)
    values = rng.integers(bin_counts, size=(n_rows, 4)).astype(np.uint8)
    y = order(rng.integers(2, size=n_rows))
    block = groves.RowBlock(
        bins, values, y, rng.integers(2**64, size=n_rows, dtype=np.uint64)
    )
    tree_group = groves.TreeGroup(
        0, 0, range(3, 9), ForestSettings(one_hot=one_hot), ClassSizes(1, 1), bins, 42
    )
    monkeypatch.delattr(groves.TreeGroup, "rows_at")
    state, depth = tree_group.roots(), 0
    while len(state["paths"]) and depth < 3:
        level_args = state["tests"], state["frontier"], depth, block
        histogram = tree_group.histogram(*level_args)
        assert (
            histogram.any()
            and histogram.tolist() == tree_group.count(*level_args).tolist()
        )
        state = tree_group.split(*level_args[:2], state["paths"], depth, histogram)
        depth = depth + 1
