"""Tests for fitting a single ridge model with Newton's method and exposing it as a Spark ML pipeline."""

import numpy as np
import pytest
from aftercare.models.logistic import (
    LogisticSettings,
    LogisticTrainer,
    positive_probability,
)
from aftercare.sources.tables import create_small_dataframe


def test_pipeline_indexing_matches_trainer_for_vocabularies_of_different_sizes(spark):
    wards = ["", "b", "\uff21", "\U00020000", "Z"]
    encounters = [
        (n, n % 4, wards[n % 5], "xy"[n % 2], int(n % 7 <= n % 5), 1)
        for n in range(200)
    ]
    df = create_small_dataframe(
        spark,
        encounters,
        "encounter_id long, visits long, ward string, flag string, y int, n_copies long",
    )
    trainer = LogisticTrainer(df, ["visits"], ["ward", "flag"])
    pipeline = trainer.fit_pipeline(LogisticSettings())
    probabilities_df = pipeline.transform(df).select(
        trainer.probability(pipeline), positive_probability()
    )
    trainer_probabilities, pipeline_probabilities = zip(*probabilities_df.collect())
    assert trainer_probabilities == pytest.approx(pipeline_probabilities, rel=1e-9)
