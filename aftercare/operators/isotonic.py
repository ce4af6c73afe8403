"""Distributed isotonic regression of the label on the score, for many models at once.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. Each score
range is therefore pooled in its own task, and the resulting steps of adjacent ranges are pooled again
until one range remains. Steps have distinct rational levels, so n rows produce at most O(n^(2/3)) steps.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, greatest, isnotnull, lit

from aftercare.functions.cells import safe_divide
from aftercare.operators.joins import lookup_join
from aftercare.operators.ordering import SLICE, assign_range_slices, with_running_totals

SCORES_PER_RANGE = 1_000_000
RANGES_PER_MERGE = 64


def fit_isotonic_steps(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing step function to counts per distinct ``p``, mapping [``from_p``, ``to_p``] to ``calibrated_p``."""
    n_ranges = max(
        -(-counts_df.count() // SCORES_PER_RANGE),
        counts_df.sparkSession.sparkContext.defaultParallelism,
    )
    steps = assign_range_slices(
        counts_df.withColumn("to_p", col("p")), group_cols, ["p"], n_ranges
    )
    while True:
        grouped_steps = steps.repartitionById(n_ranges, SLICE).groupBy(
            *group_cols, SLICE
        )
        steps = grouped_steps.applyInArrow(_pool_adjacent_violators, steps.schema)
        if n_ranges == 1:
            break
        steps = steps.withColumn(
            SLICE, floor(col(SLICE) / RANGES_PER_MERGE).cast("int")
        )
        n_ranges = -(-n_ranges // RANGES_PER_MERGE)
    calibrated_p = safe_divide("n_positive", "n_rows").alias("calibrated_p")
    return steps.select(*group_cols, col("p").alias("from_p"), "to_p", calibrated_p)


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge all non-increasing runs of steps in vectorised passes until the positive rate is strictly increasing."""
    steps = steps.sort_by("p")
    n_rows = np.asarray(steps["n_rows"])
    n_positive = np.asarray(steps["n_positive"])
    start_idx = np.arange(len(steps))
    while len(
        run_starts := np.flatnonzero(np.diff(n_positive / n_rows, prepend=-1) > 0)
    ) < len(start_idx):
        start_idx, (n_rows, n_positive) = start_idx[run_starts], np.add.reduceat(
            [n_rows, n_positive], run_starts, axis=1
        )
    step_columns = dict(zip(steps.column_names, steps.take(start_idx).columns))
    to_p = np.maximum.reduceat(np.asarray(steps["to_p"]), start_idx)
    return pa.table(
        {**step_columns, "n_rows": n_rows, "n_positive": n_positive, "to_p": to_p}
    )


def apply_isotonic_steps(
    scores_df: DataFrame, steps: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_p`` to distinct scores from the last step starting at or below ``p``, or else the first step.

    Steps and scores are unioned and sorted, so a running count of the steps gives each score its join key.
    """
    is_step = isnotnull("calibrated_p")
    combined_df = scores_df.unionByName(
        steps.withColumnRenamed("from_p", "p"), allowMissingColumns=True
    )
    numbered_df = with_running_totals(
        combined_df, group_cols, ["p", is_step.desc()], step_no=is_step.cast("int")
    )
    levels_df = numbered_df.filter(is_step).select(
        *group_cols, "step_no", "calibrated_p"
    )
    keyed_scores_df = numbered_df.filter(~is_step).select(
        *scores_df.columns, greatest("step_no", lit(1)).alias("step_no")
    )
    return lookup_join(keyed_scores_df, levels_df, [*group_cols, "step_no"]).select(
        *scores_df.columns, "calibrated_p"
    )
