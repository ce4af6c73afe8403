"""Tests for the served model's digest and metrics, and for validating it against its registered run."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from aftercare.cli import PROBLEMS_FOUND, main
from aftercare.plans.serving.lineage import served_model_check, served_model_lineage
from tests.support import SMALL, make_data_dir, roc_auc, read_table_rows


def test_modified_node_fails_check_even_when_metrics_match(spark, tmp_path):
    served_model_lineage(spark, SMALL, str(tmp_path))
    first_node, *other_nodes = read_table_rows(SMALL, "forest_nodes")
    reordered_dir = make_data_dir(
        tmp_path / "reordered", forest_nodes=[*other_nodes, first_node]
    )
    altered_dir = make_data_dir(
        tmp_path / "altered",
        forest_nodes=[
            first_node | {"n_train": first_node["n_train"] ^ 1},
            *other_nodes,
        ],
    )
    assert main(["served_model_check", reordered_dir, "--run-dir", str(tmp_path)]) == 0
    assert (
        main(["served_model_check", altered_dir, "--run-dir", str(tmp_path)])
        == PROBLEMS_FOUND
    )
    check_results = served_model_check(spark, altered_dir, str(tmp_path)).collect()
    assert [row.fact for row in check_results if not row.matches] == ["md5"]


def test_rate_metrics_are_null_without_encounters(spark, tmp_path):
    run = served_model_lineage(spark, make_data_dir(tmp_path, encounters=[])).first()
    assert (run.n_rows, run.fn, run.precision, run.roc_auc) == (0, 0, None, None)
