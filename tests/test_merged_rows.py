"""Tests for training forests with few predictors on rows aggregated by distinct bin combination."""

import pytest

from aftercare.models.search_space import ForestSettings
from tests.test_node_slices import make_grove_and_rows, get_sorted_splits


@pytest.mark.parametrize(
    ("sizes", "most_rows"),
    [([2], 1800), ([5, 4, 3, 2, 6], 3905), ([128] * 7, 39_050), ([300, 2], 39_050)],
)
def test_merging_reduces_row_count_and_preserves_splits(sizes, most_rows):
    tree_group, rows = make_grove_and_rows(sizes, ForestSettings(max_depth=9))
    merged = rows.merged()
    assert len(merged.words) == merged.lengths.sum() <= most_rows
    assert (
        get_sorted_splits(tree_group, merged)
        == get_sorted_splits(tree_group, rows)
        != []
    )
