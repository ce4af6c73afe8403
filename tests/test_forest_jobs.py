"""End-to-end tests for the random forest jobs."""

import json
from dataclasses import replace

import numpy as np
import pytest
from aftercare.models import search_space
from aftercare.models.forest_study import ForestStudy
from aftercare.plans.experiments.runs import search_results_merge
from aftercare.plans.serving.forms import (
    form_scoring,
    form_validation,
    served_model_guard,
)
from aftercare.sources.tables import read_table
from tests.support import SMALL, roc_auc


def test_resampling_within_folds_scores_every_training_row(spark):
    study = ForestStudy.prepare(read_table(spark, SMALL, "encounters")).with_folds(2)
    scores = study.out_of_fold_scores(
        [search_space.ForestSettings(1, n_trees=20)], "submuestreo"
    ).toPandas()
    assert len(scores) == study.part(
        "train"
    ).count() and scores.p.mean() == pytest.approx(0.5, abs=0.05)
