"""Jobs that measure and correct the calibration of predicted probabilities."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.operators import evaluation, isotonic
from aftercare.plans.evaluation.scores import MODEL_KEY, read_valid_scores
from aftercare.sources.storage import Output, materialise


def calibration_table(
    spark: SparkSession, data_dir: str, n_quantiles: int = 10
) -> DataFrame:
    """Compare predicted and observed risk in each quantile (deciles by default) of every model's scores."""
    return evaluation.calibration(
        read_valid_scores(spark, data_dir), MODEL_KEY, n_quantiles
    )


def score_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic regression from score to observed risk for each model.

    The fitted steps are saved so that ``isotonic.apply_isotonic_steps`` can apply them to new scores, as it does here.
    """
    counts = materialise(
        evaluation.score_counts(read_valid_scores(spark, data_dir), *MODEL_KEY, "p")
    )
    output = Output.at(spark, output_dir, "score_recalibration")
    return isotonic.apply_isotonic_steps(
        counts,
        output.table(
            "calibration_steps", isotonic.fit_isotonic_steps(counts, MODEL_KEY)
        ),
        MODEL_KEY,
    )
