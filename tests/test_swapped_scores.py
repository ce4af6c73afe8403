"""Tests for scoring a row with each feature swapped in turn, without traversing every tree per swap."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from aftercare.models import forest
from aftercare.models.search_space import ForestSettings


@pytest.mark.parametrize(
    "nodes_per_block", [forest.NODES_PER_BLOCK, 200], ids=["broadcast", "blocks"]
)
def test_score_swaps_matches_scoring_each_swapped_row(
    spark, monkeypatch, nodes_per_block
):
    monkeypatch.setattr(forest, "NODES_PER_BLOCK", nodes_per_block)
    columns = (
        "id % 9 AS visits",
        "pmod(hash(id), 90) AS noise",
        "1 AS flat",
        "string(id % 4) AS ward",
    )
    df = spark.range(400).selectExpr(
        "id", *columns, "int(pmod(hash(id, 1), 12) < id % 9) AS y"
    )
    settings = ForestSettings(n_trees=9, max_depth=7, min_leaf=2)
    model = forest.Forests.fit(df, ["visits", "noise", "flat", "ward"], [settings])
    replacement_features = expr(
        "cast(array(id % 7, id % 89, 1, id % 5 - 1) AS array<float>)"
    )
    pairs_df = df.select(
        "id",
        model.encoding.features(df).alias("own"),
        replacement_features.alias("donated"),
    )
    actual = np.array(
        [
            swap_scores
            for _, swap_scores in sorted(
                model.score_swaps(pairs_df, ["id"], "own", "donated").collect()
            )
        ]
    )

    variants_df = pairs_df.selectExpr("*", "explode(sequence(-1, 3)) AS swap")
    swapped_features = expr(
        "transform(own, (value, place) -> if(place = swap, donated[place], value))"
    )
    expected = [
        row.p
        for row in sorted(
            model.score(variants_df, ["id", "swap"], swapped_features).collect()
        )
    ]
    assert actual.ravel().tolist() == expected
    assert (actual != actual[:, :1]).any(axis=0).tolist() == [
        False,
        True,
        True,
        False,
        True,
    ]
