"""Logistic regression studies. Hyperparameters are tuned on the validation set; the test set is only for evaluation.

Downstream studies read the selected ``c`` from ``study_dir``, the output directory of ``logistic_study``.
If ``study_dir`` is not given, they run that study first.
"""

from dataclasses import replace
from math import nextafter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aftercare.errors import DataCheckError, MissingArtifactError
from aftercare.functions.class_metrics import metrics_schema_ddl
from aftercare.models import logistic_study as grids
from aftercare.models.logistic import LogisticSettings, LogisticTrainer, count_classes
from aftercare.models.logistic_study import (
    EVEN_ODDS,
    LogisticStudy,
    distinct_logistic_rows,
    setting_records,
)
from aftercare.models.selection import best_of, mark_selected
from aftercare.operators.evaluation import lift_table
from aftercare.operators.splitting import summarise_splits
from aftercare.operators.worklists import N_TOP_FACTORS, select_top_risk_factors
from aftercare.sources.storage import Output, is_write_complete
from aftercare.sources.tables import (
    read_encounters,
    require_columns,
    create_small_dataframe,
    ensure_min_partitions,
)

C_TABLE = "logistic_c_values"


def logistic_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare a baseline (V1) and a class-balanced (V2) model, and tune the regularisation strength (V3)."""
    return _compare_versions(
        _prepare_study(spark, data_dir), Output.at(spark, output_dir, "logistic_study")
    )


def logistic_recall_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_dir: str | None = None,
) -> DataFrame:
    """Tune the positive class weight and then the threshold on validation F2, and test once without refitting."""
    output = Output.at(spark, output_dir, "logistic_recall_tuning")
    study = _prepare_study(spark, data_dir)
    c = _get_selected_c(study, output, study_dir)
    settings = [LogisticSettings(c, weight) for weight in grids.POSITIVE_WEIGHTS]
    trainer = study.trainer("train")
    models = trainer.fit_grid(settings)
    records = setting_records(
        trainer.score(models, study.part("validation")), settings, grids.THRESHOLDS
    )

    weight_records = [record for record in records if record["threshold"] == EVEN_ODDS]
    best_weight_record = best_of(weight_records, "f2", "pr_auc", "roc_auc")
    best_index = best_weight_record["setting_no"]
    threshold_records = [
        record for record in records if record["setting_no"] == best_index
    ]
    best_threshold_record = best_of(threshold_records, "f2", "precision")
    test_scores_df = trainer.score([models[best_index]], study.part("test"))
    [test_record] = setting_records(
        test_scores_df, [settings[best_index]], [best_threshold_record["threshold"]]
    )

    stages = {
        "weight": (weight_records, best_weight_record),
        "threshold": (threshold_records, best_threshold_record),
        "test": ([test_record], test_record),
    }
    results_df = create_small_dataframe(
        spark,
        [
            record | {"stage": stage, "step_no": step_no}
            for stage, selection in stages.items()
            for step_no, record in enumerate(mark_selected(*selection), 1)
        ],
        "stage string, step_no int, c double, positive_weight int, threshold double, "
        f"{metrics_schema_ddl('precision', 'recall', 'f2', 'roc_auc', 'pr_auc')}, selected boolean",
    )
    for stage in stages:
        output.csv(
            f"recall_tuning_{stage}",
            results_df.filter(col("stage") == stage).coalesce(1),
        )
    output.csv("recall_tuning_lift", lift_table(test_scores_df, []).orderBy("top_pct"))
    return results_df


def logistic_prioritisation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_dir: str | None = None,
) -> DataFrame:
    """Refit the selected model on the full development set, and report test coverage and lift at the top 10% to 50%."""
    output = Output.at(spark, output_dir, "logistic_prioritisation")
    study = _prepare_study(spark, data_dir)
    if not count_classes(study.part("test")).positive:
        raise DataCheckError(
            "the test rows hold no early readmission, so coverage and lift mean nothing"
        )
    c = _get_selected_c(study, output, study_dir)
    lift_df = lift_table(study.test_scores_after_refit(LogisticSettings(c)), [])
    results_df = lift_df.withColumns({"c": lit(c), "n_test": col("n_rows")}).select(
        "top_pct",
        "c",
        "n_test",
        "n_positive",
        "n_top",
        "n_caught",
        "coverage",
        "precision",
        "lift",
    )
    return output.report("logistic_prioritisation", results_df, order=["top_pct"])


def elastic_net_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search 75 elastic-net models with prior-utilisation features, then refit the best and test it once."""
    output = Output.at(spark, output_dir, "elastic_net_search")
    study = _prepare_study(spark, data_dir)
    records = study.validate(grids.ELASTIC_NET_GRID, numbers=grids.ELASTIC_NET_NUMBERS)
    best_record = best_of(records, "pr_auc", "f2", "roc_auc")
    settings = grids.ELASTIC_NET_GRID[best_record["setting_no"]]
    test_scores_df = study.test_scores_after_refit(settings, grids.ELASTIC_NET_NUMBERS)
    [test_record] = setting_records(test_scores_df, [settings], [EVEN_ODDS])

    settings_ddl = "c double, l1_ratio double, positive_weight int"
    results_df = create_small_dataframe(
        spark,
        mark_selected(
            records,
            best_record,
            **{
                f"test_{name}": test_record[name]
                for name in ("roc_auc", "pr_auc", "recall")
            },
        ),
        f"{settings_ddl}, {metrics_schema_ddl('f2', 'roc_auc', 'pr_auc')}, selected boolean, "
        "test_roc_auc double, test_pr_auc double, test_recall double",
    )
    final_schema = f"{settings_ddl}, {metrics_schema_ddl('precision', 'recall', 'f2', 'accuracy', 'roc_auc', 'pr_auc')}"
    output.csv("elastic_net_search", results_df.coalesce(1))
    output.csv(
        "elastic_net_final", create_small_dataframe(spark, [test_record], final_schema)
    )
    return results_df


def logistic_fit_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the final model on the whole cohort to convergence, and score every encounter.

    The model is saved as a Spark ML pipeline that includes feature scaling and categorical encoding.
    """
    cohort_df = distinct_logistic_rows(
        ensure_min_partitions(read_encounters(spark, data_dir))
    )
    trainer = LogisticTrainer(cohort_df)
    pipeline = trainer.fit_pipeline(grids.FINAL)
    pipeline.save(
        Output.at(spark, output_dir, "logistic_fit_scores")
        .next_version("logistic_model")
        .folder
    )
    return cohort_df.select("encounter_id", "y", trainer.probability(pipeline))


def logistic_risk_factors(
    spark: SparkSession, data_dir: str, n_factors: int = N_TOP_FACTORS
) -> DataFrame:
    """Return the predictors that contribute most to each encounter's risk under the final model.

    A ``contribution`` is the predictor's log-odds term minus that term's cohort mean, so all
    32 contributions sum to the difference between ``log_odds`` and its cohort mean.
    """
    cohort_df = distinct_logistic_rows(
        ensure_min_partitions(read_encounters(spark, data_dir))
    )
    trainer = LogisticTrainer(cohort_df)
    [coefficients] = trainer.fit_grid([grids.FINAL])
    explanation = trainer.design.explanation(
        coefficients, trainer.mean_terms(coefficients), n_factors
    )
    explanations_df = cohort_df.select(
        "encounter_id", explanation.alias("explanation")
    ).select("encounter_id", "explanation.*")
    return select_top_risk_factors(
        explanations_df, ["encounter_id", "log_odds"], n_factors
    )


def _prepare_study(spark: SparkSession, data_dir: str) -> LogisticStudy:
    return LogisticStudy.prepare(
        ensure_min_partitions(read_encounters(spark, data_dir))
    )


def _compare_versions(study: LogisticStudy, output: Output) -> DataFrame:
    versions = [("V1", grids.PLAIN), ("V2", grids.BALANCED)]
    versions += [("V3", replace(grids.BALANCED, c=c)) for c in grids.C_VALUES]
    # These versions predict the positive class only when the probability is strictly greater than 0.5.
    records = study.validate(
        [settings for _, settings in versions], [nextafter(EVEN_ODDS, 1)]
    )
    records = [
        record | {"version": version}
        for (version, _), record in zip(versions, records, strict=True)
    ]
    best_record = best_of(
        [record for record in records if record["version"] == "V3"], "pr_auc", "roc_auc"
    )
    metrics_ddl = metrics_schema_ddl(
        "precision", "recall", "f1", "accuracy", "roc_auc", "pr_auc"
    )
    schema = f"version string, c double, {metrics_ddl}, selected boolean"
    results_df = create_small_dataframe(
        output.spark, mark_selected(records, best_record), schema
    )
    output.csv("split_summary", summarise_splits(study.patients, "split"))
    output.csv("logistic_versions", results_df.coalesce(1))
    output.csv(C_TABLE, results_df.filter(col("version") == "V3").coalesce(1))
    return results_df


def _get_selected_c(
    study: LogisticStudy, output: Output, study_dir: str | None
) -> float:
    if study_dir is None:
        _compare_versions(study, output)
    path = f"{study_dir or output.folder}/{C_TABLE}"
    if not is_write_complete(output.spark, path):
        raise MissingArtifactError(
            f"no table of c values at {path}; run logistic_study first"
        )
    c_values_df = require_columns(
        output.spark.read.csv(path, header=True), ["c", "selected"], path
    )
    selected_row = c_values_df.filter(col("selected") == "true").first()
    if selected_row is None:
        raise DataCheckError(f"no value of c is selected in {path}")
    return float(selected_row.c)
