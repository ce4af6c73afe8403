"""Tests for training subtrees locally on their shuffled rows, instead of scanning all rows once per level."""

import numpy as np
import pytest

from aftercare.models import groves, growth
from aftercare.models.binning import Bins
from aftercare.models.forest import Forests
from aftercare.models.search_space import ForestSettings
from aftercare.operators.resampling import ClassSizes


def test_deep_trees_need_few_passes_and_match_level_wise_training(spark, monkeypatch):
    feature_exprs = (
        "id % 9 AS visits",
        "pmod(hash(id), 90) AS noise",
        "string(pmod(hash(id, 2), 3)) AS ward",
    )
    df = spark.range(3000).selectExpr(
        *feature_exprs, "int(pmod(hash(id, 1), 12) < 2 + id % 9) AS y"
    )
    settings = ForestSettings(3, 6, 12, 1, max_features=1.0)
    original_visit_blocks = growth._visit_blocks
    passes = []
    monkeypatch.setattr(
        growth,
        "_visit_blocks",
        lambda *args: passes.append(1) or original_visit_blocks(*args),
    )

    def fit() -> Forests:
        passes.clear()
        return Forests.fit(df, ["visits", "noise", "ward"], [settings])

    model = fit()
    expected = sorted(model.trees.collect())
    assert model.shape() == (6, 12) and len(passes) <= 8

    for name, value in {
        "TREES_PER_GROVE": 2,
        "MIN_WAVE_TREES": 1,
        "WAVE_VALUES_PER_CORE": 1,
    }.items():
        monkeypatch.setattr(growth, name, value)
    assert sorted(fit().trees.collect()) == expected
    monkeypatch.setattr(growth, "_stem_rows", lambda tree_group, n_blocks: 0)
    assert sorted(fit().trees.collect()) == expected and len(passes) > 12


@pytest.mark.parametrize("one_hot", [False, True])
@pytest.mark.parametrize(
    "sizes",
    [[32, 2, 5, 128, 3], [32, 2, 5, 300], [1]],
    ids=["bytes", "wide", "constant"],
)
def test_node_ordered_histogram_matches_traversal_for_either_row_lookup(
    monkeypatch, sizes, one_hot
):
    rng, n_rows = np.random.default_rng(0), 70_001
    bins = Bins(np.arange(len(sizes)), [np.arange(n_bins) for n_bins in sizes], 2)
    values = rng.integers(sizes, size=(n_rows, len(sizes))).astype(
        np.min_scalar_type(max(sizes))
    )
    y = rng.integers(2, size=n_rows, dtype=np.uint8)
    block = groves.RowBlock(
        bins, values, y, rng.integers(2**64, size=n_rows, dtype=np.uint64)
    )
    tree_group = groves.TreeGroup(
        0,
        0,
        range(2, 5),
        ForestSettings(one_hot=one_hot),
        ClassSizes(*np.bincount(y)),
        bins,
        42,
    )
    state, depth = tree_group.roots(), 0
    while len(state["paths"]) and depth < 12:
        level_args = state["tests"], state["frontier"], depth, block
        histogram = tree_group.count(*level_args)
        assert (tree_group.histogram(*level_args) == histogram).all()
        node_args = state["tests"], state["frontier"][::2, 0], depth, block
        node_rows = tree_group.rows_at(*node_args)
        with monkeypatch.context() as patch:
            patch.setattr(groves, "_MAX_PICKED_NODES", 0)
            assert all(
                np.array_equal(*pair)
                for pair in zip(node_rows, tree_group.rows_at(*node_args), strict=True)
            )
        state = tree_group.split(
            *level_args[:2], state["paths"], depth, histogram.astype(np.int64)
        )
        depth = depth + 1
