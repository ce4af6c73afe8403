"""Jobs that validate, score and explain submitted discharge forms.

The model is loaded from the current release in ``package_dir`` if given, otherwise from the ``forest_nodes`` table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, count_if, inline, lit, when

from aftercare.functions.clinical import risk_level
from aftercare.models.calibration import Calibration
from aftercare.models.package import (
    score_reference_case,
    get_current_release,
    load_served_forest,
)
from aftercare.models.served import ServedForest
from aftercare.operators.cohort import build_cohort
from aftercare.operators.features import build_form_predictors
from aftercare.operators.forms import FORM_FIELDS, valid_forms, validate_forms
from aftercare.operators.joins import lookup_join
from aftercare.operators.worklists import select_top_risk_factors
from aftercare.schema import FORM_PREDICTORS, HISTORIC_BASE_RATE
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import (
    read_encounters,
    read_submissions,
    read_table,
    ensure_min_partitions,
)

logger = logging.getLogger(__name__)

# Prior-year visit counts that ``served_model_guard`` substitutes into every form before scoring.
GUARD_HISTORIES = {
    "p_without": {"number_inpatient": 0, "number_emergency": 0},
    "p_with": {"number_inpatient": 5, "number_emergency": 2},
}
# Expected reference case scores for models shipped as a node table only, without a metrics document.
RECORDED_ANCHOR_SCORES = {"ward_forest_r7": 0.7399}
ANCHOR_TOLERANCE = 0.001


def form_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each form's invalid fields, map valid forms to predictors, and write valid and rejected forms separately."""
    output = Output.at(spark, output_dir, "form_validation")
    forms = materialise(validate_forms(read_submissions(spark, data_dir)))
    output.table(
        "valid_forms", forms.filter("valid").drop("valid", "bad_fields", *FORM_FIELDS)
    )
    output.table(
        "rejected_forms", forms.filter("NOT valid").drop("valid", *FORM_PREDICTORS)
    )
    return forms.select("submission_id", "valid", "bad_fields", *FORM_PREDICTORS)


def form_scoring(
    spark: SparkSession, data_dir: str, package_dir: str | None = None
) -> DataFrame:
    """Score every valid form and return its probability, risk level, threshold and model version."""
    scored_df = load_served_forest(spark, data_dir, package_dir).score(
        valid_forms(read_submissions(spark, data_dir))
    )
    return scored_df.select(
        "submission_id", "encounter_id", "p", "risk_level", "threshold", "model_version"
    )


def calibrated_form_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_dir: str | None = None,
    calibration_dir: str | None = None,
) -> DataFrame:
    """Compute each valid form's calibrated probability, risk band and ratio to the base rate.

    The calibration is fitted on historical encounters, excluding any referenced by a form to prevent label
    leakage. It is saved; pass this run's output directory as ``calibration_dir`` to reuse it on later forms.
    """
    model = load_served_forest(spark, data_dir, package_dir)
    output = Output.at(spark, calibration_dir or output_dir, "calibrated_form_scoring")
    if calibration_dir is None:
        form_encounter_ids = (
            read_table(spark, data_dir, "shift_rows").select("encounter_id").distinct()
        )
        historical_df = build_form_predictors(
            build_cohort(ensure_min_partitions(read_encounters(spark, data_dir)))
        )
        Calibration.fit_and_save(
            model.score(
                lookup_join(
                    historical_df, form_encounter_ids, ["encounter_id"], "left_anti"
                )
            ),
            model.version,
            output,
        )

    scored_df = model.score(valid_forms(read_submissions(spark, data_dir)))
    calibrated_p = col("calibrated_p")
    return scored_df.withColumn(
        "calibrated_p", Calibration.load(output, model.version).calibrated("p")
    ).select(
        "submission_id",
        "encounter_id",
        "p",
        calibrated_p,
        when(
            calibrated_p.isNotNull(),
            risk_level(calibrated_p, high_from=2 * HISTORIC_BASE_RATE),
        ).alias("risk_band"),
        (calibrated_p / HISTORIC_BASE_RATE).alias("times_base"),
        "model_version",
    )


def risk_factor_contributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_dir: str | None = None,
) -> DataFrame:
    """Compute the Shapley contributions of the ten fields to each score, and write the top five per form."""
    model = load_served_forest(spark, data_dir, package_dir)
    explanations = model.explain(valid_forms(read_submissions(spark, data_dir)))
    explanations = materialise(
        explanations.select("submission_id", "factors", "base_value")
    )
    output = Output.at(spark, output_dir, "risk_factor_contributions")
    output.table(
        "top_risk_factors", select_top_risk_factors(explanations, ["submission_id"])
    )
    return explanations.select("submission_id", inline("factors"), "base_value")


def served_model_guard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_dir: str | None = None,
) -> DataFrame:
    """Check that prior admissions increase the predicted probability of every valid form, and summarise by age.

    Also compares the reference case's score with its recorded value. Both checks report failures without raising.
    """
    model = load_served_forest(spark, data_dir, package_dir)
    output = Output.at(spark, output_dir, "served_model_guard")
    output.document("anchor_check", _check_reference_score(spark, model, package_dir))

    forms = valid_forms(read_submissions(spark, data_dir))
    for score_column, visit_counts in GUARD_HISTORIES.items():
        forms = forms.withColumns(
            {column: lit(n_visits) for column, n_visits in visit_counts.items()}
        )
        forms = forms.withColumn(score_column, model.probability(forms))
    score_delta = col("p_with") - col("p_without")
    return forms.groupBy("age").agg(
        count("*").alias("n_forms"),
        count_if(score_delta <= 0).alias("n_violations"),
        *[
            avg(score_column).alias(f"mean_{score_column}")
            for score_column in GUARD_HISTORIES
        ],
        F.min(score_delta).alias("min_gain"),
        F.max(score_delta).alias("max_gain"),
        bool_and(score_delta > 0).alias("passed"),
    )


def _check_reference_score(
    spark: SparkSession, model: ServedForest, package_dir: str | None
) -> dict:
    """Compare the reference case's score with its recorded value. ``changed`` is None if no score was recorded."""
    if package_dir:
        expected_score = get_current_release(spark, package_dir).read_document(
            "metrics"
        )["anchor_p"]
    else:
        expected_score = RECORDED_ANCHOR_SCORES.get(model.version)
    actual_score = score_reference_case(spark, model)
    changed = (
        None
        if expected_score is None
        else abs(actual_score - expected_score) > ANCHOR_TOLERANCE
    )
    if changed is not False:
        logger.warning(
            "%s scores the anchor case %.4f; the recorded score is %s",
            model.version,
            actual_score,
            expected_score,
        )
    return {
        "model_version": model.version,
        "recorded_p": expected_score,
        "p": actual_score,
        "changed": changed,
    }
