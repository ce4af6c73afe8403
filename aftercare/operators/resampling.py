"""Resampling methods for binary class imbalance. Apply them to training data only, never to test data.

Each method expects a DataFrame with a label column ``y`` and a unique bigint ``key`` column.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    create_map,
    get,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from aftercare.functions.cells import translate
from aftercare.functions.randomness import ticket, seeded_uniform
from aftercare.operators.blocks import repartition_by_row_count
from aftercare.operators.copies import row_multiplicity, expand_duplicates
from aftercare.operators.joins import lookup_join
from aftercare.operators.neighbours import to_feature_vectors, find_nearest_neighbours
from aftercare.operators.ordering import with_row_number
from aftercare.operators.sampling import build_exact_sample_filter
from aftercare.schema import SEED
from aftercare.sources.storage import materialise

SMOTE_NEIGHBOURS = 5
NEARMISS_NEIGHBOURS = 3


@dataclass(frozen=True)
class ClassSizes:
    """Row counts of the negative and positive classes."""

    negative: int
    positive: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        """Count the rows in each class, including duplicates."""
        sizes = dict(df.groupBy("y").agg(F.sum(row_multiplicity(df))).collect())
        return cls(sizes.get(0, 0), sizes.get(1, 0))

    @property
    def total(self) -> int:
        return self.negative + self.positive

    @property
    def smaller(self) -> int:
        return min(self.negative, self.positive)

    @property
    def surplus(self) -> int:
        """The majority row count minus the minority row count, or 0 if either class is empty."""
        return abs(self.negative - self.positive) if self.smaller else 0

    @property
    def minority_label(self) -> int:
        return int(self.positive <= self.negative)

    def in_minority(self) -> Column:
        """Return a condition that matches minority class rows."""
        return col("y") == self.minority_label

    def weights(self, positive_weight: float | None) -> tuple[float, float]:
        """Return the (negative, positive) class weights. Pass None to give both classes equal total weight."""
        if positive_weight is not None:
            return 1.0, float(positive_weight)
        if not self.smaller:
            return 1.0, 1.0
        return self.total / (2 * self.negative), self.total / (2 * self.positive)

    def row_weight(self, positive_weight: float | None) -> Column:
        """Return each row's class weight from ``weights`` as a column."""
        return translate("y", dict(enumerate(self.weights(positive_weight))))


def compute_oversampling_counts(df: DataFrame, key: str, seed: int = SEED) -> Column:
    """Return each row's copy count. Minority rows are repeated evenly, and the remainder is sampled at random."""
    sizes = ClassSizes.of(df)
    full_repeats, remainder = divmod(sizes.surplus, max(sizes.smaller, 1))
    has_extra_copy = build_exact_sample_filter(
        df.filter(sizes.in_minority()), key, lambda _: remainder, "oversample", seed
    )
    return 1 + when(
        sizes.in_minority(), full_repeats + has_extra_copy.cast("bigint")
    ).otherwise(0)


def build_undersampling_filter(df: DataFrame, key: str, seed: int = SEED) -> Column:
    """Build a filter that keeps all minority rows and an equally sized random sample of majority rows."""
    sizes = ClassSizes.of(df)
    is_sampled = build_exact_sample_filter(
        df.filter(~sizes.in_minority()),
        key,
        lambda n_rows: n_rows - sizes.surplus,
        "undersample",
        seed,
    )
    return sizes.in_minority() | is_sampled


def undersample_near_miss(
    df: DataFrame,
    key: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return each row's key, ``y`` and ``kept`` flag: true for minority rows and equally many nearest majority rows."""
    sizes = ClassSizes.of(df)
    if not sizes.surplus:
        return df.select(key, "y", lit(True).alias("kept"))
    minority = df.filter(sizes.in_minority())
    majority = df.filter(~sizes.in_minority())
    queries, targets = (
        to_feature_vectors(class_df, key, numeric_cols, categorical_cols)
        for class_df in (majority, minority)
    )
    mean_distances = (
        find_nearest_neighbours(
            queries, targets, len(numeric_cols), NEARMISS_NEIGHBOURS
        )
        .groupBy(col("id").alias(key))
        .agg(avg(sqrt("squared_distance")).alias("closeness"))
    )
    flagged_majority = with_row_number(
        materialise(mean_distances), [], ["closeness", key]
    ).select(
        key,
        lit(1 - sizes.minority_label).alias("y"),
        (col("place") <= sizes.smaller).alias("kept"),
    )
    return minority.select(key, "y", lit(True).alias("kept")).unionByName(
        flagged_majority
    )


def generate_smote_samples(
    df: DataFrame,
    key: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Generate enough synthetic minority rows with SMOTE to balance the classes.

    Each row has a ``sample_no``, the keys ``base_id`` and ``neighbour_id`` of its two source rows,
    ``y``, the interpolation factor ``gap`` and the interpolated numeric columns. Each categorical
    column holds a struct of the ``base`` and ``neighbour`` values.
    """
    sizes = ClassSizes.of(df)
    minority = df.filter(sizes.in_minority())
    points = to_feature_vectors(minority, key, numeric_cols, categorical_cols)
    neighbours = find_nearest_neighbours(
        points, points, len(numeric_cols), SMOTE_NEIGHBOURS
    )
    neighbour_lists = neighbours.groupBy(col("id").alias(key)).agg(
        sort_array(collect_list("neighbour_id")).alias("choices")
    )

    # Assign samples to base rows round-robin in random order, so their sample counts differ by at most one.
    predictors = struct(*numeric_cols, *categorical_cols)
    base_rows = repartition_by_row_count(
        minority.select(key, "y", predictors.alias("base")), sizes.smaller, key
    )
    numbered_base_rows = with_row_number(
        materialise(base_rows.join(neighbour_lists.hint("merge"), key)),
        [],
        [ticket(key, "smote-base", seed)],
    )
    full_repeats, remainder = divmod(sizes.surplus, max(sizes.smaller, 1))
    sample_no = col("copy_no") * sizes.smaller + col("place")
    neighbour_index = pmod(
        ticket(sample_no, "smote-neighbour", seed), size("choices")
    ).cast("int")
    samples = expand_duplicates(
        numbered_base_rows.withColumn(
            "n_copies", full_repeats + (col("place") <= remainder).cast("bigint")
        )
    )
    samples = samples.withColumns(
        {
            "sample_no": sample_no,
            "neighbour_id": get("choices", neighbour_index),
            "gap": seeded_uniform(sample_no, "smote-gap", seed),
        }
    )

    neighbour_features = minority.select(
        col(key).alias("neighbour_id"), *numeric_cols, *categorical_cols
    )
    pairs = lookup_join(
        samples, neighbour_features, ["neighbour_id"], n_rows=sizes.surplus
    )
    base = col("base")
    return pairs.select(
        "sample_no",
        col(key).alias("base_id"),
        "neighbour_id",
        "y",
        "gap",
        *[
            (base[name] + col("gap") * (col(name) - base[name])).alias(name)
            for name in numeric_cols
        ],
        *[
            struct(base[name].alias("base"), col(name).alias("neighbour")).alias(name)
            for name in categorical_cols
        ],
    )


def with_synthetic_rows(
    df: DataFrame, synthetic: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Union the original and synthetic rows, encoding each categorical column as a map of category to indicator value."""

    def interpolate_indicators(column_name: str) -> Column:
        base = col(column_name)["base"]
        neighbour = col(column_name)["neighbour"]
        gap = col("gap")
        interpolated = create_map(base, 1 - gap, neighbour, gap)
        return when(base == neighbour, create_map(base, lit(1.0))).otherwise(
            interpolated
        )

    original = df.withColumns(
        {name: create_map(name, lit(1.0)) for name in categorical_cols}
    )
    return original.unionByName(
        synthetic.withColumns(
            {name: interpolate_indicators(name) for name in categorical_cols}
        ),
        allowMissingColumns=True,
    )
