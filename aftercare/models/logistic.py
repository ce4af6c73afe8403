"""Weighted, regularised logistic regression on a Spark ML feature pipeline."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import zip_longest
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, posexplode
from pyspark.sql.types import ArrayType, DoubleType

from aftercare.errors import ConvergenceError, DataCheckError
from aftercare.models import shared_passes
from aftercare.models.design import Design
from aftercare.operators.encoding import collect_model_categories
from aftercare.operators.packs import PackedRows
from aftercare.operators.resampling import ClassSizes
from aftercare.operators.scaling import learn_scaling, scaled_batch, scaling_expressions
from aftercare.schema import CATEGORICAL_PREDICTORS, COUNT_COLUMNS
from aftercare.session import map_concurrently
from aftercare.sources.storage import materialise
from aftercare.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

Solver = Literal["shared_passes", "spark_ml"]
SOLVER_CONFIG_KEY = "spark.aftercare.logisticSolver"

MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 1_000_000
MAX_ITERATIONS = 2000
TOLERANCE = 1e-11
_PASSTHROUGH_COLUMNS = ("encounter_id", "y", "n_copies")


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimising ``c`` times the weighted sum of log losses plus the elastic-net penalty.

    A ``positive_weight`` of None gives both classes the same total weight.
    """

    c: float = 1.0
    positive_weight: int | None = None
    l1_ratio: float = 0.0

    def logged(self) -> dict[str, object]:
        """Return the hyperparameters as run parameters for experiment tracking."""
        return {
            "C": self.c,
            "peso_positivo": self.positive_weight or "balanced",
            "l1_ratio": self.l1_ratio,
        }


def positive_probability() -> Column:
    """Extract the probability of early readmission from the output of a Spark ML classifier."""
    return vector_to_array("probability")[1].alias("p")


def count_classes(rows: PackedRows) -> ClassSizes:
    """Count the rows in each class, weighted by ``n_copies``."""
    return ClassSizes.of(
        rows.frequencies("y").selectExpr("number AS y", "n_rows AS n_copies")
    )


def _ensure_packed(rows: DataFrame | PackedRows, columns: Sequence[str]) -> PackedRows:
    return (
        rows if isinstance(rows, PackedRows) else PackedRows.of(rows.select(*columns))
    )


class LogisticTrainer:
    """Fits feature scaling, category encoding and logistic models on training rows weighted by ``n_copies``."""

    def __init__(
        self,
        rows: DataFrame | PackedRows,
        numbers: Sequence[str] = COUNT_COLUMNS,
        categoricals: Sequence[str] = CATEGORICAL_PREDICTORS,
    ) -> None:
        self._rows = rows
        self._packed = _ensure_packed(rows, [*numbers, *categoricals, "y", "n_copies"])
        self._spark, self._sizes = self._packed.packs.sparkSession, count_classes(
            self._packed
        )
        if not self._sizes.total:
            raise DataCheckError("there are no rows to fit a logistic model on")
        categories = collect_model_categories(
            self._packed.examples(*categoricals), categoricals
        )
        scaling = learn_scaling(self._packed, numbers).collect()
        self.design = Design(scaling_expressions(scaling), categories)
        self._scale = partial(scaled_batch, scaling)
        cores = self._spark.sparkContext.defaultParallelism
        n_rows = self._sizes.total
        self._n_tasks = min(
            max(n_rows // MIN_TASK_ROWS, 1),
            ceil(n_rows / MAX_TASK_ROWS / cores) * cores,
        )

    @cached_property
    def preparation(self) -> PipelineModel:
        """The preprocessing pipeline that adds ``features``, fitted on the design's categories, not the training rows."""
        categories = self.design.categories
        fields = [
            *(f"{name} string" for name in categories),
            *(f"{name} double" for name in self.design.scaled),
        ]
        category_rows = [
            dict(zip(categories, values, strict=True))
            for values in zip_longest(*categories.values())
        ]
        return _build_preprocessing_pipeline(self.design).fit(
            create_small_dataframe(self._spark, category_rows, ", ".join(fields))
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        design = self.design
        scale = self._scale
        columns = [*self.design.predictors, "y", "n_copies"]
        blocks_df = self._packed.map(
            lambda batch: design.block(scale(batch)), columns, "block binary"
        )
        return materialise(blocks_df.repartition(self._n_tasks))

    def fit_pipeline(self, settings: LogisticSettings) -> PipelineModel:
        """Fit a Spark ML pipeline of scaling, encoding and classifier that can be saved and applied to raw predictors.

        Ridge models with few features are fitted by Newton's method, unless the solver is set to 'spark_ml'.
        """
        spark, width = self._spark, self.design.width
        can_use_newton = (
            self._sizes.smaller
            and not settings.l1_ratio
            and width <= shared_passes.MAX_NEWTON_WIDTH
        )
        if can_use_newton and spark.conf.get(SOLVER_CONFIG_KEY, None) != "spark_ml":
            class_weights = np.array(self._sizes.weights(settings.positive_weight))
            model = _to_spark_model(
                spark,
                shared_passes.fit_by_newton(
                    self._blocks, width, class_weights, 1 / settings.c
                ),
            )
        else:
            model = self._fit_spark_model(settings)
        return PipelineModel([*self.preparation.stages, model])

    def probability(self, pipeline: PipelineModel) -> Column:
        """Compute ``p`` from raw predictors for a pipeline fitted by this trainer, without building feature vectors."""
        return self.design.probabilities([_get_coefficients(pipeline.stages[-1])])[
            0
        ].alias("p")

    def _fit_spark_model(self, settings: LogisticSettings) -> LogisticRegressionModel:
        estimator = LogisticRegression(
            labelCol="y",
            weightCol="weight",
            regParam=1 / (settings.c * self._total_weight(settings)),
            elasticNetParam=settings.l1_ratio,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        weight = (
            self._sizes.row_weight(settings.positive_weight) * col("n_copies")
        ).alias("weight")
        train_df = (
            self._rows
            if isinstance(self._rows, DataFrame)
            else self._rows.select(*_PASSTHROUGH_COLUMNS, *self.design.predictors)
        )
        features_df = self.preparation.transform(
            train_df.repartition(self._n_tasks, "encounter_id")
        )
        model = estimator.fit(materialise(features_df.select("features", "y", weight)))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"the logistic model had not settled after {MAX_ITERATIONS} iterations"
            )
        return model

    def _total_weight(self, settings: LogisticSettings) -> float:
        """Return the total sample weight. Spark ML averages the loss over the weights, so ``c`` must be scaled by it."""
        negative_weight, positive_weight = self._sizes.weights(settings.positive_weight)
        return (
            negative_weight * self._sizes.negative
            + positive_weight * self._sizes.positive
        )

    def fit_grid(
        self, settings: Sequence[LogisticSettings], solver: Solver | None = None
    ) -> list[np.ndarray]:
        """Return the fitted coefficients, intercept last, for each configuration. Duplicates are fitted only once.

        ``solver`` falls back to the Spark config ``spark.aftercare.logisticSolver``. By default all models
        share each pass over the data; 'spark_ml' fits them separately and supports any number of features.
        """
        spark = self._spark
        distinct_settings = list(dict.fromkeys(settings))
        solver = solver or spark.conf.get(SOLVER_CONFIG_KEY, "shared_passes")
        logger.info(
            "fitting %d logistic models with the solver %s",
            len(distinct_settings),
            solver,
        )
        coefficients = {
            "shared_passes": self._fit_together,
            "spark_ml": self._fit_apart,
        }[solver](distinct_settings)
        return [coefficients[distinct_settings.index(config)] for config in settings]

    def _fit_together(
        self, settings: Sequence[LogisticSettings]
    ) -> Sequence[np.ndarray]:
        width = self.design.width
        if width > shared_passes.MAX_WIDTH:
            raise DataCheckError(
                f"{width} columns are too many for shared passes; set {SOLVER_CONFIG_KEY} to spark_ml"
            )
        if not self._sizes.smaller:
            return [
                np.append(
                    np.zeros(width - 1), np.inf if self._sizes.positive else -np.inf
                )
            ] * len(settings)
        class_weights = np.array(
            [self._sizes.weights(config.positive_weight) for config in settings]
        ).T
        l1, l2 = np.array(
            [
                (config.l1_ratio / config.c, (1 - config.l1_ratio) / config.c)
                for config in settings
            ]
        ).T
        return shared_passes.fit_together(self._blocks, width, class_weights, l1, l2).T

    def _fit_apart(self, settings: Sequence[LogisticSettings]) -> Sequence[np.ndarray]:
        return list(
            map(
                _get_coefficients,
                map_concurrently(self._spark, self._fit_spark_model, settings),
            )
        )

    def score(
        self, models: Sequence[np.ndarray], rows: DataFrame | PackedRows
    ) -> DataFrame:
        """Predict ``p`` for each encounter with each model from ``fit_grid``; ``setting_no`` is the model's index."""
        design = self.design
        scale = self._scale
        columns = [*_PASSTHROUGH_COLUMNS, *self.design.predictors]

        def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.select(_PASSTHROUGH_COLUMNS).append_column(
                "by_model", design.predict(models, scale(batch).to_struct_array())
            )

        rows = _ensure_packed(rows, columns)
        scored_df = materialise(
            rows.map(
                predict_batch,
                columns,
                rows.fields(*_PASSTHROUGH_COLUMNS).add(
                    "by_model", ArrayType(DoubleType())
                ),
            )
        )
        return scored_df.select(
            *_PASSTHROUGH_COLUMNS, posexplode("by_model").alias("setting_no", "p")
        )

    def mean_terms(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each predictor's mean contribution to the log odds over the training rows."""
        slot_contributions = (
            shared_passes.slot_means(self._blocks, self.design.width)[:-1]
            * coefficients[:-1]
        )
        slot_counts = [1] * len(self.design.scaled) + list(
            map(len, self.design.categories.values())
        )
        return np.add.reduceat(slot_contributions, np.cumsum(slot_counts) - slot_counts)


def _get_coefficients(model: LogisticRegressionModel) -> np.ndarray:
    return np.append(model.coefficients.toArray(), model.intercept)


def _to_spark_model(
    spark: SparkSession, coefficients: np.ndarray
) -> LogisticRegressionModel:
    """Build a model from coefficients by fitting with equal lower and upper bounds, as Spark ML has no public constructor."""
    slopes = Matrices.dense(1, len(coefficients) - 1, coefficients[:-1])
    intercept = Vectors.dense(coefficients[-1:])
    bounded_estimator = LogisticRegression(
        lowerBoundsOnCoefficients=slopes,
        upperBoundsOnCoefficients=slopes,
        lowerBoundsOnIntercepts=intercept,
        upperBoundsOnIntercepts=intercept,
        labelCol="y",
        maxIter=0,
    )
    labels_df = spark.range(2, numPartitions=1).select(
        col("id").cast("double").alias("y")
    )
    return bounded_estimator.fit(
        labels_df.withColumn(
            "features", array_to_vector(array_repeat("y", slopes.numCols))
        )
    )


def _build_preprocessing_pipeline(design: Design) -> Pipeline:
    """Build a pipeline that scales numeric columns and one-hot encodes categorical ones; unseen categories are all zeros."""
    scaling_exprs = design.scaled
    categories = design.categories
    scaled_cols = [f"{name}_scaled" for name in scaling_exprs]
    label_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categories]
        for suffix in ("label", "code", "indicators")
    )
    select_exprs = [
        f"coalesce({expression}, 0D) AS {name}"
        for name, expression in zip(scaled_cols, scaling_exprs.values())
    ]
    # Add a prefix because Spark ML rejects an empty string as a category name.
    select_exprs += [
        f"concat('=', {name}) AS {label_col}"
        for name, label_col in zip(categories, label_cols)
    ]
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
            ),
            StringIndexer(
                inputCols=label_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            # The last index is reserved for unseen values, so dropLast keeps every known category.
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
            VectorAssembler(inputCols=scaled_cols + one_hot_cols, outputCol="features"),
        ]
    )
