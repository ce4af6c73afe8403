"""Tests for aggregating the scores of forests whose trees span multiple blocks."""

from aftercare.models import forest
from aftercare.models.search_space import ForestSettings
from tests.shuffles import measure_shuffle_write_bytes


def test_row_key_is_not_reshuffled_per_setting(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "sha2(string(id), 512) AS key", "id % 9 AS visits", "int(id % 3 = 0) AS y"
    )
    settings = [
        ForestSettings(n_trees=n_trees, max_depth=2) for n_trees in range(1, 25)
    ]
    model = forest.Forests.fit(df, ["visits"], settings)
    expected = sorted(model.score(df, ["key"]).collect())
    n_nodes = model.trees.selectExpr("sum(size(p))").first()[0]
    monkeypatch.setattr(forest, "NODES_PER_BLOCK", n_nodes // 4 + 1)
    actual, shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: sorted(model.score(df, ["key"]).collect())
    )
    assert actual == expected
    assert shuffle_bytes < 3000 * 4 * 500


def test_row_key_is_not_reshuffled_per_tree_block(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "sha2(string(id), 512) AS key", "id % 9 AS visits", "int(id % 3 = 0) AS y"
    )
    model = forest.Forests.fit(
        df, ["visits"], [ForestSettings(n_trees=12, max_depth=2)]
    )
    expected = sorted(model.score(df, ["key"]).collect())
    monkeypatch.setattr(forest, "NODES_PER_BLOCK", 1)
    actual, shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: sorted(model.score(df, ["key"]).collect())
    )
    assert actual == expected
    assert shuffle_bytes < 3000 * 300
    assert model.score(df.limit(0), ["key"]).isEmpty()


def test_tree_block_shuffles_partial_sums_only_for_its_shared_fit(spark, monkeypatch):
    feature_exprs = [f"pmod(hash(id, {i}), 30) AS x{i}" for i in range(3)]
    df = spark.range(3000).selectExpr("id", *feature_exprs, "int(id % 3 = 0) AS y")
    settings = [
        ForestSettings(weight, n_trees, max_depth=4)
        for weight in range(1, 9)
        for n_trees in range(17, 25)
    ]
    model = forest.Forests.fit(df, ["x0", "x1", "x2"], settings)
    expected = sorted(model.score(df, ["id"]).collect())
    monkeypatch.setattr(forest, "NODES_PER_BLOCK", 24 * 31)
    actual, shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: sorted(model.score(df, ["id"]).collect())
    )
    assert actual == expected
    assert shuffle_bytes < 3000 * len(settings) * 8
