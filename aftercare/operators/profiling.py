"""Column profiling. Most profiles derive from a value counts table, so one scan and one shuffle cover all columns.

The value counts table has one row per ``column_name`` and ``raw_value`` (including null), with the number
of rows that contain the value and the number of early readmissions among them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from aftercare import schema
from aftercare.functions.cells import (
    is_missing,
    is_one_of,
    null_to_missing_marker,
    safe_divide,
    sum_where,
    translate,
    parse_whole_number,
)
from aftercare.functions.clinical import early_readmission_label
from aftercare.operators.joins import lookup_join
from aftercare.operators.ordering import with_running_totals
from aftercare.sources.tables import create_small_dataframe

# Strings that common CSV readers parse as null by default.
DEFAULT_NULL_MARKERS = (
    "",
    "None",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Columns excluded from every model regardless of the data, mapped to the reported reason.
ALWAYS_DROPPED_COLUMNS = {
    "encounter_id": "Identificador",
    "patient_nbr": "Identificador",
    "weight": "Datos ausentes",
    "readmitted": "Origen del objetivo",
}

MIN_SUPPORT = 100
VERY_RARE_THRESHOLD = 50


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and string ``raw_value`` rows, retaining the ``keep`` columns."""
    string_df = df.selectExpr(
        *keep, *[f"cast(`{name}` AS string) AS `{name}`" for name in columns]
    )
    return string_df.unpivot(list(keep), None, "column_name", "raw_value")


def compute_value_counts(
    encounters_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the value counts table for the given columns, optionally also grouped by the ``by`` columns."""
    return (
        cells(
            encounters_df.withColumn("y", early_readmission_label()),
            columns,
            keep=["y", *by],
        )
        .groupBy("column_name", "raw_value", *by)
        .agg(count("*").alias("n_rows"), F.sum("y").alias("n_positive"))
    )


def roll_up_counts(value_counts_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``n_rows`` and ``n_positive`` by coarser grouping keys."""
    return value_counts_df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive")
    )


def fill_missing_column_profiles(
    profile_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one profile row per requested column, with null metrics for columns that had no values to profile."""
    names_df = create_small_dataframe(
        profile_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(profile_df, "column_name", "left")


def rank_profile_columns(*order: Column | str) -> Column:
    """Rank a profile that has one row per column. Its size is fixed, so a single-partition window is safe."""
    return row_number().over(Window.orderBy(*order))


def compute_value_frequencies(value_counts_df: DataFrame) -> DataFrame:
    """Return the count, share and frequency rank of each value within its column. Nulls are counted as '?'."""
    counts_df = roll_up_counts(
        value_counts_df,
        "column_name",
        null_to_missing_marker("raw_value").alias("raw_value"),
    ).drop("n_positive")
    order = [desc("n_rows"), "raw_value"]
    ranked_df = with_running_totals(
        counts_df, ["column_name"], order, place=lit(1), seen=col("n_rows")
    )
    return ranked_df.select(
        "column_name",
        "raw_value",
        "n_rows",
        safe_divide("n_rows", "seen_total").alias("share"),
        "place",
    )


def compute_cardinalities(
    value_counts_df: DataFrame,
    columns: Sequence[str],
    n_lowest: int = 8,
    n_highest: int = 6,
) -> DataFrame:
    """Rank columns by their exact count of distinct non-missing values, flagging the lowest and highest."""
    counts_df = value_counts_df.groupBy("column_name").agg(
        count_if(~is_missing("raw_value")).alias("n_distinct")
    )
    rank = col("place")
    return (
        fill_missing_column_profiles(counts_df, columns)
        .fillna(0)
        .withColumn("place", rank_profile_columns("n_distinct", "column_name"))
        .withColumn(
            "extreme",
            when(rank <= n_lowest, "lowest").when(
                rank > len(columns) - n_highest, "highest"
            ),
        )
    )


def estimate_cardinalities(
    encounters_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts (standard error 0.6%) and medians (rank error 0.1%) using mergeable sketches."""
    non_missing_df = cells(encounters_df, columns).filter(~is_missing("raw_value"))
    numeric_value = when(
        col("column_name").isin(*schema.COUNT_COLUMNS), parse_whole_number("raw_value")
    )
    # Hash the values first: the HLL sketch ignores empty strings, which count as values here.
    sketch = hll_sketch_agg(xxhash64("raw_value"), 15)
    estimates_df = non_missing_df.groupBy("column_name").agg(
        count("*").alias("n_present"),
        hll_sketch_estimate(sketch).alias("approx_distinct"),
        percentile_approx(numeric_value, 0.5, 1000).alias("approx_median"),
    )
    return fill_missing_column_profiles(estimates_df, columns).fillna(
        0, ["n_present", "approx_distinct"]
    )


def build_data_dictionary(
    value_counts_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Join each encounter column's documentation with its observed statistics."""
    value = col("raw_value")
    is_not_measured = col("column_name").isin(*schema.LAB_TEST_COLUMNS) & (
        value == schema.NOT_MEASURED
    )
    frequency_sort_key = when(value.isNotNull(), struct(-col("n_rows"), value))
    stats_df = value_counts_df.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        count(value).alias("n_distinct"),
        sum_where("n_rows", is_missing(value)).alias("n_missing"),
        sum_where("n_rows", is_not_measured).alias("n_not_measured"),
        min_by(value, frequency_sort_key).alias("top_value"),
    )
    return metadata_df.join(
        fill_missing_column_profiles(stats_df, schema.ENCOUNTER_COLUMNS).fillna(0),
        "column_name",
    ).select(
        "column_name",
        "column_no",
        "semantic_type",
        "description",
        (col("known_at") != "after_discharge").alias("available"),
        "n_distinct",
        "n_missing",
        safe_divide(col("n_missing") * 100, "n_rows").alias("missing_pct"),
        "n_not_measured",
        (col("n_distinct") == 1).alias("is_constant"),
        "top_value",
    )


def summarise_missing_values(value_counts_df: DataFrame) -> DataFrame:
    """For each column with missing values, return their count and the readmission rate with and without a value."""
    missing = is_missing("raw_value")
    rates_df = value_counts_df.groupBy("column_name").agg(
        sum_where("n_rows", missing).alias("n_missing"),
        safe_divide(sum_where("n_rows", missing) * 100, F.sum("n_rows")).alias(
            "missing_pct"
        ),
        safe_divide(
            sum_where("n_positive", missing), sum_where("n_rows", missing)
        ).alias("rate_missing"),
        safe_divide(
            sum_where("n_positive", ~missing), sum_where("n_rows", ~missing)
        ).alias("rate_present"),
    )
    return rates_df.filter(col("n_missing") > 0).withColumns(
        {
            "difference": col("rate_missing") - col("rate_present"),
            "supported": col("n_missing") >= MIN_SUPPORT,
        }
    )


def compare_null_policies(value_counts_df: DataFrame) -> DataFrame:
    """Return the columns whose null count differs between the default null markers and the '?' marker."""
    null_counts_df = value_counts_df.groupBy("column_name").agg(
        sum_where(
            "n_rows", isnull("raw_value") | is_one_of("raw_value", DEFAULT_NULL_MARKERS)
        ).alias("n_default"),
        sum_where("n_rows", is_missing("raw_value")).alias("n_adjusted"),
    )
    difference = col("n_adjusted") - col("n_default")
    global_window = Window.partitionBy()
    return null_counts_df.filter(difference != 0).withColumns(
        {
            "difference": difference,
            "total_overcounted": F.sum(greatest(-difference, lit(0))).over(
                global_window
            ),
            "total_undetected": F.sum(greatest(difference, lit(0))).over(global_window),
        }
    )


def profile_drug_columns(value_counts_df: DataFrame) -> DataFrame:
    """Identify the columns that contain only dosage statuses and report how often each drug was prescribed."""
    value = col("raw_value")
    is_dosage = when(~is_missing(value), value.isin(*schema.PRESCRIBED_STATUSES, "No"))
    n_used = sum_where("n_rows", value.isin(*schema.PRESCRIBED_STATUSES))
    usage_class = (
        when(n_used == 0, "unused")
        .when(n_used <= VERY_RARE_THRESHOLD, "very_rare")
        .when(n_used < MIN_SUPPORT, "rare")
        .otherwise("common")
    )
    usage_df = value_counts_df.groupBy("column_name").agg(
        bool_and(is_dosage).alias("is_drug"),
        *[
            sum_where("n_rows", value == status).alias(f"n_{status.lower()}")
            for status in schema.PRESCRIBED_STATUSES
        ],
        n_used.alias("n_used"),
        safe_divide(n_used, F.sum("n_rows")).alias("used_share"),
        usage_class.alias("usage_class"),
    )
    # Exclude these two flags, which would be misclassified as drugs if they contained only 'No'.
    return usage_df.filter(
        col("is_drug") & ~col("column_name").isin("med_change", "diabetesmed")
    ).drop("is_drug")


def find_columns_to_drop(value_counts_df: DataFrame) -> DataFrame:
    """Return the columns to exclude from the models: a fixed list, plus constant and near-constant drug columns.

    The ID columns are never missing, so the value counts need not include them.
    """
    value = col("raw_value")
    is_drug = col("column_name").isin(*schema.DRUG_COLUMNS)
    profile_df = value_counts_df.groupBy("column_name").agg(
        count_if(~is_missing(value)).alias("n_values"),
        when(
            is_drug, sum_where("n_rows", value.isin(*schema.PRESCRIBED_STATUSES))
        ).alias("n_used"),
        safe_divide(sum_where("n_rows", is_missing(value)), F.sum("n_rows")).alias(
            "missing_share"
        ),
    )
    reason = (
        translate("column_name", ALWAYS_DROPPED_COLUMNS)
        .when(col("n_values") == 1, "Valor constante")
        .when(col("n_used").between(1, MIN_SUPPORT - 1), "Casi constante")
    )
    return (
        fill_missing_column_profiles(
            profile_df, [*ALWAYS_DROPPED_COLUMNS, *schema.DRUG_COLUMNS]
        )
        .select("column_name", reason.alias("reason"), "n_used", "missing_share")
        .filter(isnotnull("reason"))
        .fillna(0.0, ["missing_share"])
    )


def find_perfect_predictor_values(
    value_counts_df: DataFrame, min_rows: int = MIN_SUPPORT
) -> DataFrame:
    """Return the values of candidate predictors that occur in at least ``min_rows`` rows, all with the same label."""
    is_single_class = (col("n_positive") == 0) | (col("n_positive") == col("n_rows"))
    return (
        value_counts_df.filter(
            ~col("column_name").isin(*schema.ID_COLUMNS, "readmitted")
            & ~is_missing("raw_value")
        )
        .filter((col("n_rows") >= min_rows) & is_single_class)
        .select(
            "column_name",
            "raw_value",
            "n_rows",
            safe_divide("n_positive", "n_rows").alias("rate"),
        )
    )


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of exact duplicate rows and of null, repeated and conflicting ``key`` values.

    Keys are counted first, so that only rows with a duplicate key are shuffled in full and compared.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(key))
    duplicate_keys_df = (
        hashed_df.groupBy("_key_hash")
        .count()
        .filter(col("count") > 1)
        .select("_key_hash")
    )
    candidates_df = lookup_join(
        hashed_df, duplicate_keys_df, ["_key_hash"], "left_semi"
    )
    variants_df = candidates_df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts_df = variants_df.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_variants")
    )
    n_rows = col("n_rows")
    n_variants = col("n_variants")
    has_key = isnotnull(key)
    duplicate_counts_df = key_counts_df.agg(
        zeroifnull(F.sum(n_rows - n_variants)).alias("n_identical"),
        sum_where(n_rows - 1, has_key).alias("n_repeated_ids"),
        count_if(has_key & (n_variants > 1)).alias("n_conflicting_ids"),
    )
    totals_df = df.agg(
        count("*").alias("n_rows"), count_if(~has_key).alias("n_null_ids")
    )
    return totals_df.crossJoin(duplicate_counts_df).select(
        "n_rows", "n_identical", "n_null_ids", "n_repeated_ids", "n_conflicting_ids"
    )
