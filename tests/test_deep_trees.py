"""Tests that traversal cost in deep, unbalanced trees scales with each row's path length."""

import numpy as np
import pyarrow as pa

from aftercare.models.routing import TreeRouter
from aftercare.models.trees import LEAF, Trees, node_arrays


def test_traversal_stops_early_for_rows_that_reach_a_leaf(monkeypatch):
    columns = [0, *[LEAF, 0] * 29, LEAF, LEAF]
    thresholds = np.arange(61) // 2
    unbalanced_tree = Trees(
        pa.table(
            node_arrays(np.array([61]), columns, thresholds, thresholds, np.zeros(61))
        ),
        1,
    )
    values = np.append(np.arange(31), np.arange(5000) % 12)
    original_step = TreeRouter._step
    rows_per_step = []
    monkeypatch.setattr(
        TreeRouter,
        "_step",
        lambda *args: rows_per_step.append(len(args[1])) or original_step(*args),
    )
    [(_, _, leaves)] = unbalanced_tree.leaves(values[:, None].astype(np.float32))
    assert leaves.tolist() == np.minimum(2 * values + 1, 60).tolist()
    assert sum(rows_per_step) < 6 * len(values)
