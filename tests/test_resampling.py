"""Tests for class balancing, with nearest-neighbour search checked against brute force."""

import numpy as np
import pandas as pd
import pytest

from aftercare.models.forest_study import ForestStudy, rebalance
from aftercare.operators import neighbours, space_cells
from aftercare.operators.features import FOREST_CATEGORIES, FOREST_NUMBERS
from aftercare.sources.tables import read_encounters
from tests.support import SMALL


def squared_distances(
    left, right, numeric_cols=FOREST_NUMBERS, categorical_cols=FOREST_CATEGORIES
):
    squared_diffs = [
        (left[name].to_numpy(float)[:, None] - right[name].to_numpy(float)) ** 2
        for name in numeric_cols
    ]
    return sum(squared_diffs) + sum(
        2 * (left[name].to_numpy()[:, None] != right[name].to_numpy())
        for name in categorical_cols
    )


def test_exhaustive_neighbour_search_is_exact_across_cells_and_blocks(
    spark, like_a_cluster, monkeypatch
):
    for name, value in {"TARGETS_PER_BLOCK": 25, "QUERIES_PER_BLOCK": 200}.items():
        monkeypatch.setattr(neighbours, name, value)
    for name, value in {"POINTS_PER_CELL": 20, "LEVELS_PER_STOREY": 3}.items():
        monkeypatch.setattr(space_cells, name, value)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"a": rng.poisson(4, 1200), "b": rng.integers(3, size=1200), "key": range(1200)}
    )
    pdf[["c", "d"]] = rng.choice(["", "x", "y", "z", "ñ"], (1200, 2))
    pdf.loc[:399, ["a", "b", "c", "d"]] = [4, 1, "x", "x"]
    pdf.loc[400:406, "a"] = 999_999_990 + np.arange(7)

    points_df = neighbours.to_feature_vectors(
        spark.createDataFrame(pdf), "key", ["a", "b"], ["c", "d"]
    )
    actual = neighbours.find_nearest_neighbours(
        points_df, points_df, 2, 4, n_cells=64, reach_share=1
    )
    actual = actual.toPandas().sort_values(["id", "squared_distance"])
    distances = squared_distances(pdf, pdf, "ab", "cd")
    np.fill_diagonal(distances, np.inf)
    assert not actual.duplicated(["id", "neighbour_id"]).any()
    assert (distances[actual.id, actual.neighbour_id] == actual.squared_distance).all()
    assert (
        actual.squared_distance.to_numpy().reshape(-1, 4) == np.sort(distances)[:, :4]
    ).all()


def test_smote_interpolation_weights_are_uniformly_distributed(spark):
    resampled_df = rebalance(
        ForestStudy.prepare(read_encounters(spark, SMALL)).rows, "smote"
    )
    weights = np.sort(
        [
            weight
            for row in resampled_df.where("size(diag_1) = 2").collect()
            for weight in row.diag_1.values()
        ]
    )
    assert (
        len(set(weights)) > 1000
        and np.abs(weights - np.linspace(0, 1, len(weights))).max() < 0.04
    )
