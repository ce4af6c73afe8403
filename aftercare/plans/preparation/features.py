"""Jobs that build the models' feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from aftercare import schema
from aftercare.functions.cells import null_to_missing_marker
from aftercare.functions.clinical import (
    forest_diagnosis_group,
    logistic_diagnosis_group,
)
from aftercare.operators import features
from aftercare.operators.cohort import build_cohort, aggregate_by_patient, typed_columns
from aftercare.operators.copies import collapse_duplicates
from aftercare.operators.encoding import encode, learn_vocabulary
from aftercare.operators.forms import valid_forms
from aftercare.operators.profiling import cells
from aftercare.operators.scaling import learn_scaling, scaling_expressions
from aftercare.operators.splitting import summarise_splits
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import (
    read_encounters,
    read_table,
    require_columns,
    ensure_min_partitions,
)


def diagnosis_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every observed diagnosis code to its clinical group under the forest and logistic grouping rules."""
    return (
        cells(read_encounters(spark, data_dir), schema.DIAGNOSIS_COLUMNS)
        .groupBy(null_to_missing_marker("raw_value").alias("code"))
        .agg(count("*").alias("n_uses"))
        .withColumn("forest_group", forest_diagnosis_group("code"))
        .withColumn("logistic_group", logistic_diagnosis_group("code"))
    )


def forest_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    banded: bool = True,
    pooling_limit: int = features.POOLING_LIMIT,
    predictors: Sequence[str] = schema.PREDICTORS,
) -> DataFrame:
    """Build the forest's feature matrix: diagnosis groups, ordinal age, banded prior visits and pooled categories.

    Categories with fewer than ``pooling_limit`` rows are pooled; 0 disables pooling. Rows with an
    unknown age or an unparseable count are quarantined with their raw values.
    """
    output = Output.at(spark, output_dir, "forest_feature_matrix")
    cohort_df = build_cohort(ensure_min_partitions(read_encounters(spark, data_dir)))
    output.table(
        "forest_feature_quarantine",
        features.find_unparseable_rows(cohort_df, features.FOREST_NUMBERS),
    )
    features_df = require_columns(
        features.forest_predictors(cohort_df, banded),
        predictors,
        "the forest's feature matrix",
    )
    features_df = features_df.select(*features.AUDIT_COLUMNS, *predictors)
    categorical_columns = [
        name for name in predictors if name in features.FOREST_CATEGORIES
    ]
    if pooling_limit and categorical_columns:
        features_df = materialise(features_df)
        features_df = features.pool_rare_categories(
            features_df,
            categorical_columns,
            features.common_categories(features_df, categorical_columns, pooling_limit),
        )
    return output.table("forest_features", features_df)


def logistic_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the logistic model's feature matrix, and report its row, patient, positive and diagnosis group counts."""
    output = Output.at(spark, output_dir, "logistic_feature_matrix")
    cohort_df = build_cohort(ensure_min_partitions(read_encounters(spark, data_dir)))
    features_df = output.table(
        "logistic_features", features.logistic_predictors(cohort_df)
    )
    output.csv(
        "logistic_feature_report", summarise_splits(aggregate_by_patient(features_df))
    )
    grouped_diagnoses = cells(features_df, schema.DIAGNOSIS_COLUMNS).groupBy(
        "column_name", col("raw_value").alias("diagnosis_group")
    )
    output.csv(
        "diagnosis_group_sizes", grouped_diagnoses.agg(count("*").alias("n_rows"))
    )
    return features_df


def prior_utilisation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each encounter's total visits in the prior year, and a flag per visit type."""
    cohort_df = build_cohort(read_encounters(spark, data_dir)).withColumns(
        typed_columns(list(features.HISTORY_BANDS))
    )
    return (
        features.with_prior_utilisation(cohort_df)
        .select("encounter_id", *features.PRIOR_UTILISATION)
        .distinct()
    )


def impute_and_standardise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute unparseable counts with the median and standardise the counts, saving the fitted statistics for reuse."""
    typed_df = build_cohort(
        ensure_min_partitions(read_encounters(spark, data_dir))
    ).withColumns(typed_columns(schema.COUNT_COLUMNS))
    counts_df = materialise(
        collapse_duplicates(typed_df.select("encounter_id", *schema.COUNT_COLUMNS))
    )
    output = Output.at(spark, output_dir, "impute_and_standardise")
    scaling_exprs = scaling_expressions(
        output.table("count_scaling", learn_scaling(counts_df, schema.COUNT_COLUMNS))
    )
    return counts_df.selectExpr(
        "encounter_id",
        *[f"{scaling_exprs[name]} AS {name}" for name in schema.COUNT_COLUMNS],
    )


def category_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary of form categories from historical encounters, and encode the valid forms with it."""
    fitted_vocabulary = learn_vocabulary(
        build_cohort(read_encounters(spark, data_dir)),
        schema.FORM_CATEGORICAL_PREDICTORS,
    )
    vocabulary = Output.at(spark, output_dir, "category_encoding").table(
        "form_vocabulary", fitted_vocabulary
    )
    forms = valid_forms(read_table(spark, data_dir, "shift_rows")).select(
        "submission_id", *schema.FORM_CATEGORICAL_PREDICTORS
    )
    code_columns = [f"{name}_code" for name in schema.FORM_CATEGORICAL_PREDICTORS]
    encoded_df = encode(
        forms.distinct(), schema.FORM_CATEGORICAL_PREDICTORS, vocabulary
    )
    return encoded_df.select("submission_id", *code_columns, "hot_slots", "n_slots")
