"""Lift and risk ranking jobs for when only the highest-risk discharges can be followed up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aftercare.operators.evaluation import lift_table
from aftercare.operators.worklists import rank_by_risk
from aftercare.plans.evaluation.scores import MODEL_KEY, read_valid_scores
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import read_table


def prioritisation_lift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the readmissions captured in the top 10% to 50% of each model's scores.

    Lift is undefined for models with no positive rows, so they are reported in a separate table.
    """
    lifts = materialise(lift_table(read_valid_scores(spark, data_dir), MODEL_KEY))
    has_positives = col("n_positive") > 0
    models_without_positives = (
        lifts.filter(~has_positives).select(*MODEL_KEY, "n_rows").distinct()
    )
    Output.at(spark, output_dir, "prioritisation_lift").csv(
        "models_without_positives", models_without_positives
    )
    return lifts.filter(has_positives).drop("n_rows", "n_positive")


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all encounters that each model scored, with risk band and cumulative share of risk."""
    return rank_by_risk(read_table(spark, data_dir, "model_scores"), MODEL_KEY)
