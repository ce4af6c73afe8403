"""Tests for evaluating multiple models with a single shuffle of their scores."""

import numpy as np
import pytest

from aftercare.operators import blocks, evaluation
from tests.shuffles import measure_shuffle_write_bytes


@pytest.mark.parametrize(
    "max_band_rows", [evaluation.MAX_BAND_ROWS, 10], ids=["even", "crowded"]
)
def test_metrics_match_brute_force_with_ties_duplicates_and_null_model_keys(
    spark, monkeypatch, max_band_rows
):
    monkeypatch.setattr(evaluation, "MAX_BAND_ROWS", max_band_rows)
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 500)
    columns = (
        "nullif(id % 2, 0) AS model",
        "int(pmod(hash(id), 4) = 0) AS y",
        "1 + id % 3 AS n_copies",
    )
    scores_df = spark.range(1500).selectExpr(*columns, "power(id % 201 / 200D, 4) AS p")
    results = evaluation.evaluate(scores_df, ["model"], [0.3]).collect()
    rows = scores_df.collect()
    assert sorted(result.model or 0 for result in results) == [0, 1]
    for result in results:
        y, p = np.array(
            [
                (row.y, row.p)
                for row in rows
                if row.model == result.model
                for _ in range(row.n_copies)
            ]
        ).T
        assert (result.n_rows, result.tp, result.fn) == (
            len(y),
            y[p >= 0.3].sum(),
            y[p < 0.3].sum(),
        )
        assert result.roc_auc == pytest.approx(
            (1 + np.sign(p[y == 1, None] - p[y == 0]).mean()) / 2, abs=1e-12
        )
        assert result.pr_auc == pytest.approx(
            np.mean([y[p >= threshold].mean() for threshold in p[y == 1]]), abs=1e-12
        )


def test_scores_are_shuffled_once_and_equal_rankings_give_identical_auc(
    spark, like_a_cluster
):
    df = spark.range(40_000).selectExpr(
        "id", "int(id % 7 = 0) AS y", "explode(array(1, 2, 3)) AS model"
    )
    scores_df = df.selectExpr(
        "model", "y", "pmod(xxhash64(id), 1000000007) / 1000000007D / model AS p"
    )
    results, shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: evaluation.evaluate(scores_df, ["model"]).collect()
    )
    assert (
        len(results) == 3
        and len({(result.roc_auc, result.pr_auc) for result in results}) == 1
    )
    assert shuffle_bytes < 25 * 120_000
