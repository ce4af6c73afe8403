"""Tests for random forest training, scoring and shared fits across hyperparameter settings."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col

from aftercare.models import forest, groves, growth
from aftercare.models.forest import Forests, group_by_shared_fit
from aftercare.models.package import build_node_table
from aftercare.models.search_space import (
    INITIAL_SETTINGS,
    ForestSettings,
    coordinate_sweeps,
    refinement_grid,
)
from aftercare.sources.storage import Output
from tests.support import traverse_tree

PREDICTORS = ["visits", "noise", "ward"]
SETTINGS = ForestSettings(positive_weight=3, n_trees=60, max_depth=6, min_leaf=5)


@pytest.fixture(scope="module")
def stays():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": range(1500),
            "visits": rng.poisson(2, 1500),
            "noise": rng.integers(0, 500, 1500),
        }
    )
    pdf["ward"] = rng.choice(["", "b", "c'"], len(pdf))
    pdf["y"] = (
        rng.random(len(pdf)) < 0.05 + 0.4 * (pdf.visits > 2) + 0.3 * (pdf.ward == "b")
    ).astype("int32")
    return pdf


def score_forests(forests, df):
    return (
        forests.score(df, ["id"])
        .toPandas()
        .pivot(index="id", columns="setting_no", values="p")
        .to_numpy()
    )


def test_trees_respect_limits_and_scores_match_reference_traversal(
    spark, stays, monkeypatch
):
    model = Forests.fit(spark.createDataFrame(stays), PREDICTORS, [SETTINGS])
    nodes = {
        (node.tree_no, node.node_no): node
        for node in build_node_table(model, "v", 0.3).collect()
    }
    assert {tree_no for tree_no, _ in nodes} == set(range(60))
    for (tree_no, node_no), node in nodes.items():
        assert node_no < 2**7 and node.n_train >= 5
        if node.node_kind != "leaf":
            assert (
                node.n_train
                == nodes[tree_no, 2 * node_no].n_train
                + nodes[tree_no, 2 * node_no + 1].n_train
            )

    test_pdf = stays[:100].assign(ward=["", "b", "c'", "unseen"] * 25)
    expected = [
        np.mean([traverse_tree(nodes, row, tree_no) for tree_no in range(60)])
        for row in test_pdf.to_dict("records")
    ]
    assert (
        score_forests(model, spark.createDataFrame(test_pdf))[:, 0].tolist() == expected
    )
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(forest, "NODES_PER_BLOCK", 1000)
    assert (
        score_forests(model, spark.createDataFrame(test_pdf))[:, 0].tolist() == expected
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_scores_are_close_to_spark_ml_random_forest(spark, stays, criterion):
    # Spark ML merges sibling leaves that predict the same class, so its probabilities are coarser.
    df = spark.createDataFrame(stays.assign(noise=stays.noise % 20))
    settings = replace(SETTINGS, criterion=criterion, n_trees=100, max_features=1.0)
    features = array_to_vector(
        array(
            "visits",
            "noise",
            *[(df.ward == ward).cast("int") for ward in set(stays.ward)]
        )
    )
    train_df = df.withColumns(
        {"features": features, "label": df.y, "weight": 1 + 2 * df.y}
    )
    spark_rf = RandomForestClassifier(
        numTrees=100,
        maxDepth=6,
        minInstancesPerNode=5,
        impurity=criterion,
        featureSubsetStrategy="all",
        seed=1,
    ).setWeightCol("weight")
    expected = (
        spark_rf.fit(train_df)
        .transform(train_df)
        .orderBy("id")
        .select(vector_to_array("probability")[1])
        .collect()
    )
    assert (
        np.abs(
            score_forests(Forests.fit(df, PREDICTORS, [settings]), df) - expected
        ).mean()
        < 0.05
    )


@pytest.mark.parametrize(
    ("criterion", "one_hot"), [("gini", False), ("entropy", False), ("gini", True)]
)
def test_splits_match_exhaustive_search(spark, stays, monkeypatch, criterion, one_hot):
    monkeypatch.setattr(groves, "_DRAWS", np.ones_like(groves._DRAWS))
    pdf = stays.assign(noise=stays.noise % 20)
    settings = ForestSettings(3, 1, 6, 5, 2, criterion, 1.0, one_hot)
    model = Forests.fit(spark.createDataFrame(pdf), PREDICTORS, [settings])
    nodes = {node.node_no: node for node in build_node_table(model, "v", 0.3).collect()}

    def weighted_impurity(y):
        weighted_counts = np.array([np.sum(y == 0), 3 * np.sum(y)])
        probs = weighted_counts[weighted_counts > 0] / weighted_counts.sum()
        return weighted_counts.sum() * (
            1 - probs @ probs if criterion == "gini" else -probs @ np.log(probs)
        )

    def split_cost(subset, mask):
        return (
            weighted_impurity(subset.y[mask]) + weighted_impurity(subset.y[~mask])
            if 5 <= mask.sum() <= len(subset) - 5
            else np.inf
        )

    def check_subtree(node_no, subset):
        node = nodes[node_no]
        numeric_splits = [
            subset[name] <= threshold
            for name in ("visits", "noise")
            for threshold in set(subset[name])
        ]
        best_cost = min(
            split_cost(subset, mask)
            for mask in [
                *numeric_splits,
                *(subset.ward == ward for ward in set(subset.ward)),
            ]
        )
        assert (node.n_train, node.p) == (
            len(subset),
            pytest.approx(np.average(subset.y, weights=1 + 2 * subset.y), abs=1e-6),
        )
        if node.node_kind == "leaf":
            assert node_no >= 2**6 or best_cost == np.inf or subset.y.nunique() == 1
            return
        left_mask = (
            subset[node.feature] <= node.cut
            if node.node_kind == "at_most"
            else subset.ward == node.category
        )
        assert split_cost(subset, left_mask) == pytest.approx(best_cost)
        check_subtree(2 * node_no, subset[left_mask])
        check_subtree(2 * node_no + 1, subset[~left_mask])

    check_subtree(1, pdf)


def test_trees_are_independent_of_row_and_tree_partitioning(spark, stays, monkeypatch):
    df = spark.createDataFrame(stays)
    expected = Forests.fit(df, PREDICTORS, [SETTINGS]).trees.collect()
    for name, value in {
        "VALUES_PER_BLOCK": 700,
        "TREES_PER_GROVE": 7,
        "WALKS_PER_TASK": 8000,
    }.items():
        monkeypatch.setattr(growth, name, value)
    assert sorted(
        Forests.fit(df.repartition(3), PREDICTORS, [SETTINGS]).trees.collect()
    ) == sorted(expected)


def test_encoding_is_fitted_per_sample(spark, stays):
    target_pdf = stays[:700].assign(flat=0)
    other_pdf = stays[700:].assign(ward="a", noise=stays.noise * 3, flat=stays.id)
    combined_df = spark.createDataFrame(
        pd.concat([other_pdf.assign(sample=0), target_pdf.assign(sample=1)])
    )
    predictors = [*PREDICTORS, "flat"]
    joint_model = Forests.fit(combined_df, predictors, [SETTINGS]).of_sample(1)
    target_df = spark.createDataFrame(target_pdf)
    standalone_model = Forests.fit(target_df, predictors, [SETTINGS])
    assert (
        score_forests(joint_model, combined_df.drop("sample"))
        == score_forests(standalone_model, combined_df.drop("sample"))
    ).all()


def test_min_split_and_min_leaf_use_the_same_row_count(spark, stays):
    df = spark.createDataFrame(stays)
    base_settings = replace(SETTINGS, max_depth=9, min_leaf=10, min_split=10)
    strict_model = Forests.fit(df, PREDICTORS, [replace(base_settings, min_split=25)])
    min_node_sizes = dict(
        build_node_table(strict_model, "v", 0.3)
        .groupBy(col("node_kind") == "leaf")
        .min("n_train")
        .collect()
    )
    assert min_node_sizes == {True: 10, False: 25} and strict_model.shape() == (60, 9)
    shared_scores = score_forests(
        Forests.fit(df, PREDICTORS, [base_settings, *strict_model.settings]), df
    )
    assert (shared_scores[:, 0] != shared_scores[:, 1]).mean() > 0.5 and (
        shared_scores[:, 1:] == score_forests(strict_model, df)
    ).all()


def test_fits_on_a_single_row(spark, stays):
    df = spark.createDataFrame(stays[:1].assign(y=np.int32(1)))
    assert score_forests(Forests.fit(df, PREDICTORS, [SETTINGS]), df).tolist() == [
        [1.0]
    ]


def test_finds_perfect_split_and_applies_class_weights_to_leaves(spark, stays):
    df = spark.createDataFrame(
        stays.assign(y=(stays.visits > 2).astype("int32"), flat=1)
    )
    assert (
        score_forests(Forests.fit(df, ["visits"], [SETTINGS]), df)[:, 0]
        == (stays.visits > 2)
    ).all()
    positive_rate = (stays.visits > 2).mean()
    settings = [SETTINGS, replace(SETTINGS, positive_weight=None)]
    root_scores = score_forests(Forests.fit(df, ["flat"], settings), df)[0]
    assert root_scores == pytest.approx(
        [3 * positive_rate / (2 * positive_rate + 1), 0.5], abs=0.01
    )


def test_shared_fit_matches_separate_fits(spark, stays):
    df = spark.createDataFrame(stays)
    settings = [
        SETTINGS,
        replace(SETTINGS, n_trees=50, max_depth=2),
        replace(SETTINGS, min_split=10**6),
    ]
    assert len(group_by_shared_fit(settings)) == 1
    separate_scores = np.hstack(
        [
            score_forests(Forests.fit(df, PREDICTORS, [setting]), df)
            for setting in settings
        ]
    )
    assert (
        score_forests(Forests.fit(df, PREDICTORS, settings), df) == separate_scores
    ).all()


def test_forest_ignores_row_order_and_round_trips_through_save_and_load(
    spark, stays, tmp_path
):
    df = spark.createDataFrame(stays)
    Forests.fit(spark.createDataFrame(stays[::-1]), PREDICTORS, [SETTINGS]).save(
        Output(spark, str(tmp_path)), 0.4
    )
    loaded_model, threshold = Forests.load(Output(spark, str(tmp_path)))
    assert threshold == 0.4
    assert (
        score_forests(loaded_model, df)
        == score_forests(Forests.fit(df, PREDICTORS, [SETTINGS]), df)
    ).all()


def test_search_space_sweeps_and_refinement_grid():
    sweep_settings = {
        setting
        for sweep in coordinate_sweeps(INITIAL_SETTINGS).values()
        for setting in sweep
    }
    assert (len(sweep_settings), len(group_by_shared_fit(list(sweep_settings)))) == (
        23,
        10,
    )
    assert len(refinement_grid(INITIAL_SETTINGS)) == 3**5 * 2
    assert {
        setting.n_trees
        for setting in refinement_grid(replace(INITIAL_SETTINGS, n_trees=7))
    } == {7}
