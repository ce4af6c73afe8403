"""Tests for writing to the experiment tracking log."""

import math

from aftercare.models.tracking import RunTracker
from aftercare.plans.experiments.runs import run_log_merge
from aftercare.sources.storage import Output
from tests.support import read_logged_runs


def get_run_parent_pairs(runs):
    return sorted((run["run_id"], run["parent_run_id"]) for run in runs)


def test_tracker_appends_runs_and_keeps_only_numeric_metrics(spark, tmp_path):
    for run_name in ("first", "second"):
        tracker = RunTracker(Output(spark, str(tmp_path)), "trial", "family")
        tracker.add(
            run_name,
            {"depth": 3},
            {
                "recall": 1,
                "model": "text",
                "selected": True,
                "auc": None,
                "lift": math.nan,
            },
        )
        tracker.save()
    assert [run.run_name for run in tracker.read_back().collect()] == ["second"]
    runs = read_logged_runs(tmp_path)
    assert [(run["params"], run["metrics"]) for run in runs] == [
        ({"depth": "3"}, {"recall": 1.0})
    ] * 2
    assert runs[0]["tags"].keys() == {"familia", "commit", "autor"}
