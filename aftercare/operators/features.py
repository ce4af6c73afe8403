"""Feature engineering for the random forest, the logistic model and the ten-field form model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, forall, when, zeroifnull

from aftercare import schema
from aftercare.functions.cells import (
    is_whole_number,
    fill_missing,
    null_to_missing_marker,
    parse_whole_number,
)
from aftercare.functions.clinical import (
    band_index,
    age_decade_index,
    forest_diagnosis_group,
    logistic_diagnosis_group,
)
from aftercare.operators.copies import collapse_duplicates, row_multiplicity
from aftercare.operators.joins import lookup_join
from aftercare.operators.profiling import cells
from aftercare.sources.storage import materialise
from aftercare.sources.tables import ensure_min_partitions

AUDIT_COLUMNS = ("encounter_id", "patient_nbr", "race", "y")
FOREST_NUMBERS = ("age", *schema.COUNT_COLUMNS)
FOREST_CATEGORIES = tuple(
    name for name in schema.PREDICTORS if name not in FOREST_NUMBERS
)

# Upper bounds for binning the long-tailed prior-year visit counts; larger values fall into a final bin.
HISTORY_BANDS = {
    "number_outpatient": (0, 1, 2),
    "number_emergency": (0, 1, 2),
    "number_inpatient": (0, 1, 2, 4),
}
PRIOR_UTILISATION = ("prior_total", "had_inpatient", "had_emergency", "had_outpatient")

POOLING_LIMIT = 100
MAX_LISTED_CATEGORIES = 2000


def _parse_numeric_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return a numeric expression per column, null if parsing fails. Counts may be strings or already numeric."""
    return {
        name: (
            age_decade_index(name)
            if name == "age"
            else parse_whole_number(col(name).cast("string"))
        )
        for name in columns
    }


def _filter_and_cast_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows where all given columns can be parsed, and cast those columns to numbers.

    ``forall`` keeps the filter out of the method that Spark generates for the predictors. Together
    they would exceed 8,000 bytes, beyond which the JVM interprets a method instead of JIT-compiling it.
    """
    count_exprs = {name: col(name).cast("string") for name in columns if name != "age"}
    rows = rows.filter(
        forall(array(*count_exprs.values()), lambda count: is_whole_number(count))
    )
    if "age" in columns:
        rows = rows.filter(col("age").isin(*schema.AGE_DECADES)).withColumn(
            "age", age_decade_index("age")
        )
    return rows.withColumns(
        {name: count.try_cast("bigint") for name, count in count_exprs.items()}
    )


def find_unparseable_rows(rows: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Return the rows where any ``numbers`` column fails to parse, listing those columns in ``unreadable``."""
    invalid_cols = [
        when(parsed.isNull(), name)
        for name, parsed in _parse_numeric_columns(numbers).items()
    ]
    return rows.withColumn("unreadable", concat_ws(",", *invalid_cols)).filter(
        col("unreadable") != ""
    )


def forest_predictors(cohort: DataFrame, banded: bool = True) -> DataFrame:
    """Return the audit columns and the 32 predictors for parseable rows, before rare categories are pooled."""
    categories = {
        name: fill_missing(name, schema.NOT_RECORDED)
        for name in ("race", *FOREST_CATEGORIES)
    }
    categories |= {
        name: forest_diagnosis_group(name) for name in schema.DIAGNOSIS_COLUMNS
    }
    bands = (
        {name: band_index(col(name), bounds) for name, bounds in HISTORY_BANDS.items()}
        if banded
        else {}
    )
    return (
        _filter_and_cast_numeric(cohort, FOREST_NUMBERS)
        .withColumns(categories | bands)
        .select(*AUDIT_COLUMNS, *schema.PREDICTORS)
    )


def common_categories(
    rows: DataFrame, columns: Sequence[str], min_rows: int = POOLING_LIMIT
) -> DataFrame:
    """Return ``column_name`` and ``raw_value`` for the values that occur in at least ``min_rows`` rows."""
    unpivoted_df = cells(
        rows.withColumn("n_copies", row_multiplicity(rows)), columns, keep=["n_copies"]
    )
    counts_df = unpivoted_df.groupBy("column_name", "raw_value").agg(
        F.sum("n_copies").alias("n_rows")
    )
    return materialise(counts_df.filter(col("n_rows") >= min_rows).drop("n_rows"))


def pool_rare_categories(
    rows: DataFrame, columns: Sequence[str], common_df: DataFrame
) -> DataFrame:
    """Replace every value that is not in ``common_df`` with ``schema.OTHER_CATEGORY``.

    Columns with few common values use an ``isin`` list inlined in the query plan; the others use a lookup join.
    """
    cardinalities = dict(common_df.groupBy("column_name").count().collect())
    inline_values = {
        name: []
        for name in columns
        if cardinalities.get(name, 0) <= MAX_LISTED_CATEGORIES
    }
    for name, value in common_df.filter(
        col("column_name").isin(*inline_values)
    ).collect():
        inline_values[name].append(value)

    def pool_if_rare(name: str, is_common: Column) -> Column:
        return when(is_common, col(name)).otherwise(schema.OTHER_CATEGORY)

    result_df = rows.withColumns(
        {
            name: pool_if_rare(name, col(name).isin(values))
            for name, values in inline_values.items()
        }
    )
    for name in (name for name in columns if name not in inline_values):
        lookup_df = common_df.filter(col("column_name") == name).selectExpr(
            f"raw_value AS {name}", "true AS _common"
        )
        result_df = (
            lookup_join(result_df, lookup_df, [name])
            .withColumn(name, pool_if_rare(name, col("_common")))
            .drop("_common")
        )
    return result_df.select(*rows.columns)


def distinct_forest_rows(cohort: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated, pooled forest predictors with ``n_copies`` per encounter, and the common categories."""
    deduplicated_df = materialise(collapse_duplicates(forest_predictors(cohort)))
    common_df = common_categories(deduplicated_df, FOREST_CATEGORIES)
    return (
        materialise(
            pool_rare_categories(
                ensure_min_partitions(deduplicated_df), FOREST_CATEGORIES, common_df
            )
        ),
        common_df,
    )


def logistic_predictors(cohort: DataFrame) -> DataFrame:
    """Return the audit columns, the eight counts (null if unparseable) and 24 unpooled categorical predictors."""
    categories = {
        name: null_to_missing_marker(name)
        for name in ("race", *schema.CATEGORICAL_PREDICTORS)
    }
    categories |= {
        name: logistic_diagnosis_group(name) for name in schema.DIAGNOSIS_COLUMNS
    }
    typed_df = cohort.withColumns(
        {
            **categories,
            **{name: parse_whole_number(name) for name in schema.COUNT_COLUMNS},
        }
    )
    return typed_df.select(
        *AUDIT_COLUMNS, *schema.COUNT_COLUMNS, *schema.CATEGORICAL_PREDICTORS
    )


def with_prior_utilisation(rows: DataFrame) -> DataFrame:
    """Add the total prior-year visits and a flag per visit type. The count columns must already be numeric."""
    visit_counts = {
        visit_type: zeroifnull(f"number_{visit_type}")
        for visit_type in ("inpatient", "emergency", "outpatient")
    }
    flags = {
        f"had_{visit_type}": (count > 0).cast("int")
        for visit_type, count in visit_counts.items()
    }
    return rows.withColumns({"prior_total": sum(visit_counts.values()), **flags})


def build_form_predictors(cohort: DataFrame) -> DataFrame:
    """Return the IDs, label and ten form predictors for parseable rows. Categories are not grouped or pooled."""
    categories = {
        name: null_to_missing_marker(name)
        for name in schema.FORM_CATEGORICAL_PREDICTORS
    }
    valid_df = _filter_and_cast_numeric(cohort, schema.FORM_NUMERIC_PREDICTORS)
    return valid_df.withColumns(categories).select(
        *schema.ID_COLUMNS, "y", *schema.FORM_PREDICTORS
    )
