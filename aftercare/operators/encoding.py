"""Learn category vocabularies from historical data and use them to encode new data."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, get, lit, posexplode

from aftercare.errors import DataCheckError
from aftercare.functions.cells import null_to_missing_marker, text_array
from aftercare.operators.joins import lookup_join
from aftercare.operators.ordering import with_row_number

MAX_MODEL_CATEGORIES = 200_000


def _distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct ``column_name`` and ``raw_value`` pairs. Names are added last as they hash slower than most values."""
    values = array(
        *[null_to_missing_marker(col(f"`{name}`").cast("string")) for name in columns]
    )
    distinct_df = df.select(
        posexplode(values).alias("position", "raw_value")
    ).distinct()
    return distinct_df.select(
        get(text_array(columns), col("position")).alias("column_name"), "raw_value"
    )


def learn_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``raw_value`` and ``code``, indexing each column's values from 0 in code point order."""
    indexed_df = with_row_number(
        _distinct_values(df, columns), ["column_name"], ["raw_value"], "code"
    )
    return indexed_df.select(
        "column_name", "raw_value", (col("code") - 1).cast("int").alias("code")
    )


def encode(df: DataFrame, columns: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Add ``<column>_code`` (null if unseen), the one-hot indices ``hot_slots`` and the vector size ``n_slots``."""
    cardinalities = dict(vocabulary.groupBy("column_name").count().collect())
    *offsets, n_slots = accumulate(
        (cardinalities.get(name, 0) for name in columns), initial=0
    )
    for name in columns:
        codes_df = vocabulary.filter(col("column_name") == name)
        df = lookup_join(
            df,
            codes_df.selectExpr(f"raw_value AS {name}", f"code AS {name}_code"),
            [name],
        )
    one_hot_indices = [
        col(f"{name}_code") + offset for name, offset in zip(columns, offsets)
    ]
    return df.withColumns(
        {"hot_slots": array_compact(array(*one_hot_indices)), "n_slots": lit(n_slots)}
    )


def collect_model_categories(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each column's sorted distinct values for a model. Raise if the total exceeds ``MAX_MODEL_CATEGORIES``."""
    categories = {name: [] for name in columns}
    category_rows = (
        _distinct_values(df, columns).take(MAX_MODEL_CATEGORIES + 1) if columns else []
    )
    if len(category_rows) > MAX_MODEL_CATEGORIES:
        raise DataCheckError(
            f"over {MAX_MODEL_CATEGORIES} categories; pool the rare ones before fitting a model"
        )
    for name, value in sorted(category_rows):
        categories[name].append(value)
    return categories
