"""Shared setup for random forest experiments: the dataset, its patient-level split, training and evaluation."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from threading import Lock
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from aftercare.models.forest import Forests
from aftercare.models.search_space import ForestSettings
from aftercare.operators import resampling
from aftercare.operators.cohort import build_cohort, aggregate_by_patient
from aftercare.operators.copies import number_copies
from aftercare.operators.evaluation import evaluate, summarise_folds
from aftercare.operators.features import FOREST_CATEGORIES, distinct_forest_rows
from aftercare.operators.joins import lookup_join, union_all
from aftercare.operators.splitting import (
    N_FOLDS,
    assert_no_patient_overlap,
    holdout_split,
    assign_stratified_folds,
)
from aftercare.schema import DECISION_THRESHOLD, PREDICTORS
from aftercare.session import map_concurrently
from aftercare.sources.storage import Output, materialise

FAMILY = "bosque-aleatorio"
SCORED_COLUMNS = ("encounter_id", "patient_nbr", "y", "split", "n_copies")

ImbalanceStrategy = Literal[
    "ninguno",
    "class_weight",
    "peso",
    "sobremuestreo",
    "submuestreo",
    "smote",
    "nearmiss",
]
# Strategies that do not resample, mapped to their positive class weight (None means balanced weights).
WEIGHTING_MODES = {"ninguno": 1, "class_weight": None, "peso": 5}


@dataclass(frozen=True)
class Recipe:
    """Training configuration of a forest: hyperparameters, imbalance strategy and predictors."""

    settings: ForestSettings = ForestSettings()
    imbalance: ImbalanceStrategy = "class_weight"
    predictors: Sequence[str] = PREDICTORS

    @classmethod
    def under(
        cls,
        strategy: ImbalanceStrategy,
        predictors: Sequence[str] = PREDICTORS,
        settings: ForestSettings = ForestSettings(),
    ) -> "Recipe":
        """Build a recipe with the strategy's class weights. 'peso' keeps a custom weight; resampling is unweighted."""
        custom_weight = settings.positive_weight if strategy == "peso" else None
        weighted_settings = replace(
            settings, positive_weight=custom_weight or WEIGHTING_MODES.get(strategy, 1)
        )
        return cls(weighted_settings, strategy, predictors)

    def logged(self) -> dict[str, object]:
        """Return the recipe as run parameters for experiment tracking."""
        return {
            "desbalance": self.imbalance,
            "predictoras": ",".join(self.predictors),
            **self.settings.logged(),
        }


def union_samples(samples: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, tagging each with a zero-based ``sample`` index."""
    return union_all(
        df.withColumn("sample", lit(index)) for index, df in enumerate(samples)
    )


class TrainingSample:
    """Training rows, with a cache of the expanded, numbered rows that all resampling strategies share."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._numbered = {}
        self._lock = Lock()

    def numbered(self, *columns: str) -> DataFrame:
        """Return a materialised DataFrame with one row per copy, including the given columns and ``row_no``."""
        with self._lock:
            if columns not in self._numbered:
                selected_df = self.rows.select("encounter_id", *columns)
                self._numbered[columns] = materialise(
                    number_copies(selected_df, "encounter_id")
                )
            return self._numbered[columns]


def rebalance(
    rows: DataFrame | TrainingSample,
    strategy: ImbalanceStrategy,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Apply an imbalance strategy and return the predictors, ``y`` and ``n_copies``. Duplicates count individually."""
    sample = rows if isinstance(rows, TrainingSample) else TrainingSample(rows)
    training_columns = (*predictors, "y", "n_copies")
    if strategy in WEIGHTING_MODES:
        return sample.rows.select(*training_columns)

    categorical_cols = [name for name in predictors if name in FOREST_CATEGORIES]
    numeric_cols = [name for name in predictors if name not in categorical_cols]
    rows = sample.numbered(*training_columns)
    n_copies = lit(1).cast("bigint")
    match strategy:
        case "sobremuestreo":
            n_copies = resampling.compute_oversampling_counts(rows, "row_no")
        case "submuestreo":
            rows = rows.filter(resampling.build_undersampling_filter(rows, "row_no"))
        case "nearmiss":
            rows = rows.join(
                resampling.undersample_near_miss(
                    rows, "row_no", numeric_cols, categorical_cols
                ).filter("kept"),
                "row_no",
                "left_semi",
            )
        case "smote":
            rows = resampling.with_synthetic_rows(
                rows,
                resampling.generate_smote_samples(
                    rows, "row_no", numeric_cols, categorical_cols
                ),
                categorical_cols,
            )
        case _:
            raise ValueError(f"unknown imbalance mode {strategy!r}")
    return materialise(rows.withColumn("n_copies", n_copies).select(*training_columns))


@dataclass(frozen=True)
class ForestStudy:
    """Deduplicated encounters with the forest's predictors, ``n_copies`` and the patient-level ``split``."""

    rows: DataFrame
    patients: DataFrame
    common_categories: DataFrame
    n_folds: int = 0

    @classmethod
    def prepare(
        cls,
        encounters: DataFrame,
        splitter: Callable[[DataFrame], Column] = holdout_split,
    ) -> "ForestStudy":
        """Build the cohort's features and split by patient, failing if a patient appears in more than one split."""
        features_df, common_categories = distinct_forest_rows(build_cohort(encounters))
        patients_df = materialise(aggregate_by_patient(features_df))
        split_col = splitter(patients_df)
        study = cls(
            features_df.withColumn("split", split_col),
            patients_df.withColumn("split", split_col),
            common_categories,
        )
        assert_no_patient_overlap(study.rows, "split")
        return study

    def with_folds(self, n_folds: int = N_FOLDS) -> "ForestStudy":
        """Assign training patients to stratified folds; test rows get a null ``fold``."""
        folds_df = assign_stratified_folds(
            self.patients.filter(col("split") == "train"), n_folds
        ).select("patient_nbr", "fold")
        joined_df = materialise(lookup_join(self.rows, folds_df, ["patient_nbr"]))
        assert_no_patient_overlap(joined_df, "split", "fold")
        return replace(
            self,
            rows=joined_df,
            patients=materialise(aggregate_by_patient(joined_df, "split", "fold")),
            n_folds=n_folds,
        )

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(col("split").isin(*splits))

    def fit(
        self,
        rows: DataFrame,
        settings: Sequence[ForestSettings],
        predictors: Sequence[str] = PREDICTORS,
    ) -> Forests:
        """Fit one forest per hyperparameter setting."""
        return Forests.fit(rows, predictors, settings)

    def samples(self, conditions: Iterable[Column]) -> list[TrainingSample]:
        """Return one training sample per filter condition."""
        return [TrainingSample(self.rows.filter(condition)) for condition in conditions]

    def fit_recipe(self, recipe: Recipe, samples: Sequence[TrainingSample]) -> Forests:
        """Fit one forest per sample using the recipe."""
        train_df = self._resampled(samples, recipe.imbalance, recipe.predictors)
        return self.fit(train_df, [recipe.settings], recipe.predictors)

    def _resampled(
        self,
        samples: Sequence[TrainingSample],
        strategy: ImbalanceStrategy,
        predictors: Sequence[str],
    ) -> DataFrame:
        def rebalance_sample(sample: TrainingSample) -> DataFrame:
            return rebalance(sample, strategy, predictors)

        return union_samples(
            map_concurrently(self.rows.sparkSession, rebalance_sample, samples)
        )

    def save(self, forest: Forests, threshold: float, output: Output) -> Output:
        """Save the forest as a new version, along with the frequent categories that were not grouped as rare."""
        version_output = output.next_version("forest")
        version_output.table("common_categories", self.common_categories)
        forest.save(version_output, threshold)
        return version_output

    def test_records(self, forests: Forests) -> list[dict]:
        """Return each forest's test set metrics, ordered by ``setting_no``."""
        scores_df = materialise(forests.score(self.part("test"), SCORED_COLUMNS))
        metrics_df = (
            evaluate(scores_df, ["setting_no"], [DECISION_THRESHOLD])
            .orderBy("setting_no")
            .drop("setting_no")
        )
        return [row.asDict() for row in metrics_df.take(len(forests.settings))]

    def out_of_fold_scores(
        self, settings: Sequence[ForestSettings], strategy: ImbalanceStrategy = "peso"
    ) -> DataFrame:
        """Return the out-of-fold probability ``p`` for each training row and ``setting_no``.

        Resampling applies only to each fold's training rows, so the held-out fold is never modified.
        """
        train_samples = self.samples(
            col("fold") != fold for fold in range(self.n_folds)
        )
        train_df = self._resampled(train_samples, strategy, PREDICTORS)
        held_out_df = self.part("train").withColumn("sample", col("fold"))
        return materialise(
            self.fit(train_df, settings).score(held_out_df, [*SCORED_COLUMNS, "fold"])
        )


def summarise_fold_scores(out_of_fold_scores: DataFrame) -> DataFrame:
    """Return the mean and spread of each metric across folds, per ``setting_no``."""
    return summarise_folds(
        evaluate(out_of_fold_scores, ["setting_no", "fold"]), ["setting_no"]
    )
