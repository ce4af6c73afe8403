"""Classification metrics for each early readmission model: overall, by fold and by subgroup."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.functions.cells import fill_missing
from aftercare.functions.class_metrics import CONFUSION_COLUMNS
from aftercare.operators import evaluation
from aftercare.operators.joins import lookup_join
from aftercare.plans.evaluation.scores import MODEL_KEY, read_valid_scores
from aftercare.schema import DECISION_THRESHOLD, NOT_RECORDED
from aftercare.sources.storage import Output
from aftercare.sources.tables import read_encounters

AUDITED_ATTRIBUTES = ("race", "payer_code")


def model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each model's confusion matrix, class metrics, ROC AUC, PR AUC and Brier score."""
    metrics = evaluation.evaluate(
        read_valid_scores(spark, data_dir), MODEL_KEY, [threshold]
    ).drop("threshold")
    return Output.at(spark, output_dir, "model_evaluation").report(
        "model_evaluation", metrics
    )


def fold_metric_summary(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Summarise nine metrics across each model's cross-validation folds to assess its stability."""
    fold_metrics = evaluation.evaluate(
        read_valid_scores(spark, data_dir).dropna(subset="fold"),
        [*MODEL_KEY, "fold"],
        [threshold],
    )
    return evaluation.summarise_folds(fold_metrics, MODEL_KEY)


def subgroup_metrics(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute metrics by race and payer to detect performance disparities. Neither attribute is a predictor."""
    attributes = [
        fill_missing(name, NOT_RECORDED).alias(name) for name in AUDITED_ATTRIBUTES
    ]
    encounter_attributes = (
        read_encounters(spark, data_dir).select("encounter_id", *attributes).distinct()
    )
    scores = lookup_join(
        read_valid_scores(spark, data_dir),
        encounter_attributes,
        ["encounter_id"],
        "inner",
    )
    subgroup_scores = scores.unpivot(
        [*MODEL_KEY, "y", "p"], list(AUDITED_ATTRIBUTES), "attribute", "subgroup"
    )
    group_cols = [*MODEL_KEY, "attribute", "subgroup"]
    metrics = evaluation.evaluate(subgroup_scores, group_cols, [threshold])
    return metrics.select(
        *group_cols,
        "n_rows",
        "base_rate",
        *CONFUSION_COLUMNS,
        "precision",
        "recall",
        "roc_auc",
        "brier"
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each model's precision-recall curve."""
    return evaluation.precision_recall_points(
        read_valid_scores(spark, data_dir), MODEL_KEY
    )


def ranking_metrics_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC, PR AUC and top-decile cutoff without fully sorting its scores."""
    return evaluation.estimate_ranking_metrics(
        read_valid_scores(spark, data_dir), MODEL_KEY
    )
