"""Isotonic calibration: a continuous, non-decreasing mapping from a model's scores to observed risk."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from aftercare.errors import DataCheckError
from aftercare.operators.evaluation import score_counts
from aftercare.operators.isotonic import fit_isotonic_steps
from aftercare.sources.storage import Output, materialise

MAX_STEPS = 1_000_000
_CALIBRATION_DIR = "calibrations"


@dataclass(frozen=True)
class Calibration:
    """The lowest and highest score of each isotonic step, in order, with the step's calibrated probability."""

    scores: np.ndarray
    levels: np.ndarray

    @staticmethod
    def fit_and_save(history: DataFrame, model_version: str, output: Output) -> None:
        """Fit isotonic regression on scores ``p`` and labels ``y``, and save the steps as a new version."""
        steps = fit_isotonic_steps(materialise(score_counts(history, "p")), [])
        output.next_version(_CALIBRATION_DIR).table(
            "steps", steps.withColumn("model_version", lit(model_version))
        )

    @classmethod
    def load(cls, output: Output, model_version: str) -> "Calibration":
        """Load the latest saved calibration, which must match ``model_version``."""
        path = output.latest_version(_CALIBRATION_DIR, last_part="steps").path("steps")
        steps = (
            output.spark.read.parquet(path)
            .limit(MAX_STEPS + 1)
            .toArrow()
            .sort_by("from_p")
        )
        if len(steps) > MAX_STEPS:
            raise DataCheckError(
                f"a served calibration may have at most {MAX_STEPS} steps"
            )
        if set(steps["model_version"].unique().to_pylist()) - {model_version}:
            raise DataCheckError(
                f"the calibration in {path} is not that of {model_version}"
            )
        return cls(
            np.column_stack([steps["from_p"], steps["to_p"]]).ravel(),
            np.repeat(steps["calibrated_p"], 2),
        )

    def calibrated(self, p: Column | str) -> Column:
        """Calibrate ``p``, interpolating linearly between steps and clamping beyond them. Null if there are no steps."""
        if not len(self.scores):
            return lit(None).cast("double")

        @arrow_udf("double")
        def interpolate(scores: pa.Array) -> pa.Array:
            next_level = self.levels.take(
                np.searchsorted(self.scores, scores), mode="clip"
            )
            return pa.array(
                np.minimum(np.interp(scores, self.scores, self.levels), next_level)
            )

        return interpolate(p)
