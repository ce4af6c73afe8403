"""Jobs for choosing the classification threshold at which a discharge is flagged."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.operators import evaluation
from aftercare.plans.evaluation.scores import MODEL_KEY, read_valid_scores


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and per-class metrics at 90 thresholds."""
    return evaluation.sweep_thresholds(read_valid_scores(spark, data_dir), MODEL_KEY)


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best threshold under each of six criteria."""
    return evaluation.select_best_thresholds(
        threshold_sweep(spark, data_dir), MODEL_KEY
    )


def cost_sweep(
    spark: SparkSession,
    data_dir: str,
    false_alarm_cost: float = 1.0,
    miss_cost: float = 5.0,
) -> DataFrame:
    """Compute the cost of false positives and false negatives at each threshold, and flag the minimum."""
    return evaluation.compute_error_costs(
        threshold_sweep(spark, data_dir), MODEL_KEY, false_alarm_cost, miss_cost
    )
