"""Tests that packed wide rows give the same results as unpacked rows and avoid row-level shuffles."""

import numpy as np
import pytest
from aftercare.models.logistic import LogisticTrainer
from aftercare.operators import copies
from tests.shuffles import measure_shuffle_write_bytes

NUMBERS = ["visits", "flat", "absent"]
TEXTS = ["ward", "unit"]


@pytest.fixture(scope="module")
def stays(spark):
    numeric_exprs = "nullif(id % 7, 3) AS visits", "4 AS flat", "bigint(NULL) AS absent"
    string_exprs = (
        "nullif(string(id % 5), '2') AS ward",
        "string(id % 9) AS unit",
        "string(id % 3) AS split",
    )
    return spark.range(500).selectExpr(
        "id AS encounter_id",
        "int(id % 2) AS y",
        "1 + id AS n_copies",
        *numeric_exprs,
        *string_exprs
    )


def test_packed_scoring_matches_row_level_scoring(stays):
    trainer = LogisticTrainer(stays.filter("split = '0'"), NUMBERS, TEXTS)
    coefficients = np.random.default_rng(0).normal(size=trainer.design.width)
    expected = stays.select(
        "encounter_id", trainer.design.probabilities([coefficients])[0]
    ).collect()
    assert dict(
        trainer.score([coefficients], stays).select("encounter_id", "p").collect()
    ) == dict(expected)


def test_deduplication_does_not_shuffle_unique_rows(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "nullif(id % 2990, 1) AS key", "sha2(string(id % 2990), 512) AS text"
    )
    df = df.union(spark.sql("VALUES (5L, 'another text')"))
    expected, baseline_bytes = measure_shuffle_write_bytes(
        spark, lambda: sorted(copies.collapse_duplicates(df).collect(), key=str)
    )
    actual, shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: sorted(copies.collapse_rare_duplicates(df).collect(), key=str)
    )
    assert actual == expected and shuffle_bytes < baseline_bytes / 4
    monkeypatch.setattr(copies, "MAX_BROADCAST_KEYS", 0)
    assert sorted(copies.collapse_rare_duplicates(df).collect(), key=str) == expected
