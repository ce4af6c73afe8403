"""Follow-up worklists: discharges ranked by risk, with a capacity cutoff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from aftercare.functions.cells import safe_divide, sum_where
from aftercare.functions.clinical import risk_level
from aftercare.operators.evaluation import SWEEP_PERCENTS
from aftercare.operators.joins import lookup_join
from aftercare.operators.ordering import (
    get_latest_records,
    with_row_numbers_for_small_groups,
    with_running_totals,
)
from aftercare.schema import HISTORIC_BASE_RATE
from aftercare.sources.storage import materialise

DEFAULT_CAPACITY = 20
N_TOP_FACTORS = 5
UNIT_DAY_KEY = ("unit_id", "discharge_date")
WORKLIST_COLUMNS = (
    "encounter_id",
    "submission_id",
    *UNIT_DAY_KEY,
    "servicio_alta",
    "p",
    "risk_level",
)


def get_latest_discharges(forms: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the latest form per encounter, regardless of unit or date. Forms with a null ``encounter_id`` are dropped."""
    forms = forms.filter(isnotnull("encounter_id"))
    return get_latest_records(
        forms, ["encounter_id"], ["submitted_at", "submission_id"], *extra_cols
    ).drop("submitted_at")


def get_latest_capacities(declarations: DataFrame) -> DataFrame:
    """Return the latest non-negative ``capacity`` declared for each unit and day."""
    valid_declarations = declarations.filter(col("capacity") >= 0)
    return get_latest_records(
        valid_declarations, UNIT_DAY_KEY, ["declared_at", "declaration_id"]
    ).select(*UNIT_DAY_KEY, "capacity")


def apply_capacity_cutoff(ranked: DataFrame) -> DataFrame:
    """Fill null ``capacity`` with the default and flag rows whose ``place`` is within capacity as ``covered``."""
    filled = ranked.fillna(DEFAULT_CAPACITY, ["capacity"])
    return filled.withColumn("covered", col("place") <= col("capacity"))


def build_daily_worklists(
    scored: DataFrame, capacities: DataFrame, **subgroup_keys: Sequence[str]
) -> DataFrame:
    """Rank scored encounters per unit and day and apply the capacity cutoff. Each keyword adds a rank within extra keys."""
    ranked = with_row_numbers_for_small_groups(
        materialise(scored), UNIT_DAY_KEY, [desc("p"), "encounter_id"], **subgroup_keys
    )
    return apply_capacity_cutoff(lookup_join(ranked, capacities, UNIT_DAY_KEY))


def summarise_worklists(worklists: DataFrame, worklist_key: Sequence[str]) -> DataFrame:
    """Summarise each worklist's size, capacity, share of risk covered and number of uncovered high-risk discharges."""
    is_covered = col("covered")
    return worklists.groupBy(*worklist_key).agg(
        count("*").alias("n_discharges"),
        F.max("capacity").alias("capacity"),
        count_if(is_covered).alias("n_covered"),
        safe_divide(sum_where("p", is_covered), F.sum("p")).alias("risk_covered"),
        count_if(~is_covered & (col("risk_level") == "alto")).alias("n_high_uncovered"),
    )


def find_capacity_thresholds(
    scored: DataFrame, capacities: DataFrame, served_threshold: float
) -> DataFrame:
    """Find each unit's lowest whole-percent threshold whose alerts fit its total capacity across all days.

    Only counts per day and threshold are shuffled, and no row-level ranking is needed.
    """
    alert_counts = [count_if(col("p") >= percent / 100) for percent in SWEEP_PERCENTS]
    daily_counts = scored.groupBy(*UNIT_DAY_KEY).agg(
        count("*").alias("n_listed"),
        count_if(col("p") >= served_threshold).alias("n_alerts_served"),
        array(*alert_counts).alias("alerts"),
    )
    daily_counts = lookup_join(daily_counts, capacities, UNIT_DAY_KEY).fillna(
        DEFAULT_CAPACITY, ["capacity"]
    )
    by_threshold = (
        daily_counts.select("*", posexplode("alerts").alias("step", "n_alerts"))
        .groupBy("unit_id", (col("step") + SWEEP_PERCENTS[0]).alias("threshold_pct"))
        .agg(
            F.sum("n_listed").alias("n_listed"),
            count("*").alias("n_days"),
            F.sum("capacity").alias("total_capacity"),
            F.sum("n_alerts_served").alias("n_alerts_served"),
            F.sum("n_alerts").alias("n_alerts"),
            count_if(col("n_alerts") > col("capacity")).alias("n_days_over"),
        )
    )
    feasible_threshold = when(
        col("n_alerts") <= col("total_capacity"),
        struct("threshold_pct", "n_alerts", "n_days_over"),
    )
    unit_cols = "unit_id", "n_listed", "n_days", "total_capacity", "n_alerts_served"
    return (
        by_threshold.groupBy(*unit_cols)
        .agg(F.min(feasible_threshold).alias("lowest"))
        .select(*unit_cols, "lowest.*")
    )


def audit_worklist_outcomes(worklists: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Evaluate each unit's capacity cutoff on the worklist encounters that have a label ``y`` in ``outcomes``."""
    has_label = isnotnull("y")
    is_positive = col("y") == 1
    is_covered = col("covered")
    precision = safe_divide("n_caught", "n_covered")
    # Force a sort-merge join: Spark underestimates two columns of a wide, well-compressed table and would broadcast all labels.
    labels = outcomes.select("encounter_id", "y").distinct().hint("merge")
    return (
        worklists.join(labels, "encounter_id", "left")
        .groupBy("unit_id")
        .agg(
            count("*").alias("n_listed"),
            count_if(has_label).alias("n_known"),
            count_if(is_positive).alias("n_positive"),
            count_if(has_label & is_covered).alias("n_covered"),
            count_if(is_positive & is_covered).alias("n_caught"),
        )
        .withColumns(
            {
                "coverage": safe_divide("n_caught", "n_positive"),
                "precision": precision,
                "lift": safe_divide(precision, safe_divide("n_positive", "n_known")),
            }
        )
    )


def select_top_risk_factors(
    explanations: DataFrame,
    passthrough_cols: Sequence[str],
    n_factors: int = N_TOP_FACTORS,
) -> DataFrame:
    """Explode each row's top ``factors`` by absolute contribution, with their rank in ``place``."""
    sortable_factors = transform(
        "factors",
        lambda factor: struct(-F.abs(factor.contribution), factor.alias("factor")),
    )
    top_factors = explanations.select(
        *passthrough_cols,
        posexplode(F.slice(sort_array(sortable_factors), 1, n_factors)),
    )
    return top_factors.select(
        *passthrough_cols, (col("pos") + 1).alias("place"), "col.factor.*"
    )


def rank_by_risk(
    scores: DataFrame, group_cols: Sequence[str], base_rate: float = HISTORIC_BASE_RATE
) -> DataFrame:
    """Rank encounters by their highest score within each group, adding the risk band and cumulative share of risk."""
    max_scores = (
        scores.filter(col("p").between(0, 1))
        .groupBy(*group_cols, "encounter_id")
        .agg(F.max("p").alias("p"))
    )
    ranked = with_running_totals(
        max_scores, group_cols, [desc("p"), "encounter_id"], place=lit(1), risk=col("p")
    )
    return ranked.select(
        *max_scores.columns,
        "place",
        risk_level("p", high_from=2 * base_rate, medium_from=base_rate).alias(
            "risk_band"
        ),
        (col("p") / base_rate).alias("times_base"),
        safe_divide("risk", "risk_total").alias("risk_covered"),
    )
