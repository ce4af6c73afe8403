"""Tests for byte-wise histograms of large nodes, where features packed into the same byte are counted together."""

import numpy as np
import pytest

from aftercare.models.binning import Bins
from aftercare.models.node_rows import NodeRows, RowLayout


@pytest.mark.parametrize("one_hot", [False, True])
def test_only_small_nodes_use_per_feature_counting(monkeypatch, one_hot):
    rng = np.random.default_rng(0)
    bin_counts = [32, 3, 59, 4]
    node_sizes = np.array([40_000, 7, 0, 3000, 90])
    bins = Bins(np.arange(4), [np.arange(n_bins) for n_bins in bin_counts], 2)
    n_rows = node_sizes.sum()
    values, (y, weights) = (
        rng.integers(bin_counts, size=(n_rows, 4)),
        rng.integers([0, 1], [2, 11], (n_rows, 2)).T,
    )
    packed_rows = RowLayout(bins).pack(values)
    features = bins.features(one_hot)
    packed_rows[:, -1] = 2 * weights + y
    columns, first_bins, n_cells = features[
        :, rng.integers(features.shape[1], size=(5, 3))
    ]
    offsets = np.append(0, np.cumsum(n_cells))
    node_idx = np.arange(5).repeat(node_sizes)

    cell_idx = np.take_along_axis(values, columns[node_idx], axis=1)
    cell_idx = np.where(
        one_hot & (columns[node_idx] >= 2), cell_idx != first_bins[node_idx], cell_idx
    )
    expected = np.zeros((2, offsets[-1]), int)
    np.add.at(
        expected,
        (y[:, None], offsets[:-1].reshape(5, 3)[node_idx] + cell_idx),
        weights[:, None],
    )

    original_count_bins = NodeRows._count_bins
    rows_per_call = []

    def spy_count_bins(node_rows: NodeRows, *args) -> None:
        rows_per_call.append(len(node_rows.words))
        original_count_bins(node_rows, *args)

    monkeypatch.setattr(NodeRows, "_count_bins", spy_count_bins)
    actual = NodeRows(RowLayout(bins), packed_rows, node_sizes).count(
        columns, offsets, first_bins if one_hot else None
    )
    assert actual.tolist() == expected.ravel().tolist() and rows_per_call == [97]
