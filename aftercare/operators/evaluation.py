"""Exact evaluation metrics for scored rows, computed for any number of models at once.

Scores have a label ``y``, a probability ``p`` and optionally ``n_copies``. ``groups`` are the
grouping columns that identify each evaluation set, such as the model, fold or subgroup.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    rint,
    row_number,
    sequence,
    stddev_pop,
    stddev_samp,
    when,
    zeroifnull,
)

from aftercare.functions.cells import safe_divide, sum_where
from aftercare.functions.class_metrics import CONFUSION_COLUMNS, class_metrics
from aftercare.operators.blocks import repartition_by_row_count
from aftercare.operators.copies import row_multiplicity
from aftercare.operators.joins import lookup_join_materialised
from aftercare.operators.ordering import get_earliest_records, with_running_totals
from aftercare.schema import DECISION_THRESHOLD
from aftercare.sources.storage import materialise

SWEEP_PERCENTS = range(5, 95)
TOP_PERCENTS = (10, 20, 30, 40, 50)
THRESHOLD_CRITERIA = ("f1", "f2", "f05", "balanced_accuracy", "recall", "precision")
FOLD_METRICS = (
    "recall",
    "precision",
    "f1",
    "f2",
    "balanced_accuracy",
    "roc_auc",
    "pr_auc",
    "fn",
    "fp",
)

SCORE_BANDS = 1 << 10
MAX_BAND_ROWS = 1_000_000

ESTIMATE_BINS = 1 << 16
CROWDED_SHARE = 0.001


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a probability in [0, 1], dropping failed calls and missing values."""
    return scores.filter(col("y").isin(0, 1) & col("p").between(0, 1))


def score_counts(scores: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_rows`` and ``n_positive`` for each combination of the keys."""
    weight = row_multiplicity(scores)
    return scores.groupBy(*keys).agg(
        F.sum(weight).alias("n_rows"), F.sum(weight * col("y")).alias("n_positive")
    )


def _cumulative_curve(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` to per-score counts, using each distinct ``p`` as an inclusive threshold."""
    negatives = col("n_rows") - col("n_positive")
    return with_running_totals(
        counts, groups, [desc("p")], tp=col("n_positive"), fp=negatives
    )


def _bucketed_curve(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the cumulative curve in one shuffle. Tied scores may remain separate rows with equal ``tp`` and ``fp``.

    Each narrow bucket of ``p`` is summed independently, starting from an offset row with the totals of
    all higher buckets. If a bucket is too large for one task, ties are aggregated and range-partitioned instead.
    """
    bucket = floor(nanvl("p", lit(float("inf"))) * -SCORE_BANDS).alias("_band")
    buckets_df = materialise(score_counts(scores, *groups, bucket))
    n_rows, max_bucket_rows = buckets_df.agg(
        zeroifnull(F.sum("n_rows")), zeroifnull(F.max("n_rows"))
    ).first()
    if max_bucket_rows > MAX_BAND_ROWS:
        return _cumulative_curve(score_counts(scores, *groups, "p"), groups)

    count_exprs = {
        "n_rows": row_multiplicity(scores),
        "n_positive": row_multiplicity(scores) * col("y"),
    }
    df = scores.select(
        *groups, bucket, "p", *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    offset_window = (
        Window.partitionBy(*groups)
        .orderBy(asc_nulls_last("_band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = buckets_df.withColumns(
        {name: F.sum(name).over(offset_window) for name in count_exprs}
        | {"_opens": lit(True)}
    )
    df = repartition_by_row_count(
        df.unionByName(offsets_df, allowMissingColumns=True), n_rows, "_band", *groups
    )
    bucket_window = Window.partitionBy("_band", *groups).orderBy(
        desc("_opens"), desc("p")
    )
    increments = {"tp": col("n_positive"), "fp": col("n_rows") - col("n_positive")}
    cumulative_df = df.withColumns(
        {name: F.sum(expr).over(bucket_window) for name, expr in increments.items()}
    )
    return cumulative_df.filter(isnull("_opens"))


def _auc_aggregates() -> tuple[Column, Column]:
    """Return aggregate expressions over a curve for ROC AUC (ties count as half) and average precision.

    Precision is summed as a rounded part and a remainder so that floating-point rounding does not depend on row order.
    """
    tp = col("tp")
    fp = col("fp")
    positives = col("n_positive").cast("double")
    negatives = col("n_rows") - positives
    n_pairs = F.sum(positives) * F.sum(negatives)
    net_concordant = F.sum(negatives * tp - positives * fp)
    precision = safe_divide(tp, tp + fp)
    rounded = rint(precision * 2**26) / 2**26
    precision_sum = F.sum(positives * rounded) + F.sum(
        positives * (precision - rounded)
    )
    return safe_divide((n_pairs + net_concordant) / 2, n_pairs), zeroifnull(
        safe_divide(precision_sum, F.sum(positives))
    )


def _confusion_aggregates(is_flagged: Column) -> list[Column]:
    positives = col("n_positive")
    negatives = col("n_rows") - positives
    cases = (
        (positives, is_flagged),
        (negatives, is_flagged),
        (positives, ~is_flagged),
        (negatives, ~is_flagged),
    )
    return [
        sum_where(*case).alias(name) for name, case in zip(CONFUSION_COLUMNS, cases)
    ]


def evaluate(
    scores: DataFrame,
    groups: Sequence[str],
    thresholds: Sequence[float] = (DECISION_THRESHOLD,),
) -> DataFrame:
    """Compute confusion counts, class metrics, ROC AUC, PR AUC and Brier score per group and ``threshold``."""
    p, positives = col("p"), col("n_positive")
    roc_auc, pr_auc = _auc_aggregates()
    squared_errors = positives * (1 - p) * (1 - p) + (col("n_rows") - positives) * p * p
    totals_df = (
        _bucketed_curve(scores, groups)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy(*groups, "threshold")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            safe_divide(F.sum(positives), F.sum("n_rows")).alias("base_rate"),
            *_confusion_aggregates(p >= col("threshold")),
            roc_auc.alias("roc_auc"),
            pr_auc.alias("pr_auc"),
            safe_divide(F.sum(squared_errors), F.sum("n_rows")).alias("brier"),
        )
    )
    metrics = class_metrics()
    return totals_df.withColumns(metrics).select(
        *groups,
        "threshold",
        "n_rows",
        "base_rate",
        *CONFUSION_COLUMNS,
        *metrics,
        "roc_auc",
        "pr_auc",
        "brier",
    )


def precision_recall_points(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return _cumulative_curve(score_counts(scores, *groups, "p"), groups).select(
        *groups,
        col("p").alias("threshold"),
        "tp",
        "fp",
        safe_divide("tp", col("tp") + col("fp")).alias("precision"),
        coalesce(safe_divide("tp", "tp_total"), lit(1.0)).alias("recall"),
    )


def sweep_thresholds(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute confusion counts and class metrics at every whole-percent threshold from 5 to 94 in a single pass."""
    # p * 100 may round across an integer boundary, so the nearest percent is checked against p itself.
    nearest_pct = rint(col("p") * 100)
    floor_pct = when(col("p") >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    threshold_pcts = sequence(lit(SWEEP_PERCENTS[0]), lit(SWEEP_PERCENTS[-1]))
    return (
        score_counts(scores, *groups, floor_pct.cast("int").alias("reached"))
        .withColumn("threshold_pct", explode(threshold_pcts))
        .groupBy(*groups, "threshold_pct")
        .agg(*_confusion_aggregates(col("reached") >= col("threshold_pct")))
        .withColumns(class_metrics())
    )


def select_best_thresholds(
    sweep_df: DataFrame,
    groups: Sequence[str],
    criteria: Sequence[str] = THRESHOLD_CRITERIA,
) -> DataFrame:
    """Select the best threshold per group and criterion. Ties at four decimal places go to the lowest threshold."""
    unpivoted_df = sweep_df.unpivot(
        [*groups, "threshold_pct", *CONFUSION_COLUMNS],
        list(criteria),
        "criterion",
        "score",
    )
    best_df = get_earliest_records(
        unpivoted_df, [*groups, "criterion"], [-bround("score", 4), "threshold_pct"]
    )
    return best_df.select(
        *groups, "criterion", "threshold_pct", "score", *CONFUSION_COLUMNS
    )


def compute_error_costs(
    sweep_df: DataFrame,
    groups: Sequence[str],
    false_alarm_cost: float,
    miss_cost: float,
) -> DataFrame:
    """Compute false positive and false negative costs at each threshold and flag the cheapest threshold."""
    cost_fp = col("fp") * float(false_alarm_cost)
    cost_fn = col("fn") * float(miss_cost)
    cost_window = Window.partitionBy(*groups).orderBy("total_cost", "threshold_pct")
    return (
        sweep_df.select(*groups, "threshold_pct", "fp", "fn")
        .withColumns(
            {"cost_fp": cost_fp, "cost_fn": cost_fn, "total_cost": cost_fp + cost_fn}
        )
        .withColumn("is_cheapest", row_number().over(cost_window) == 1)
    )


def calibration(
    scores: DataFrame, groups: Sequence[str], n_quantiles: int = 10
) -> DataFrame:
    """Compare predicted and observed risk in bins bounded by interpolated score quantiles.

    A score is at most edge k exactly when its first sorted position is at most k(n-1)/n_quantiles,
    so bins are assigned by position without computing the edges. The lowest score is assigned to
    the bin that ends at the first edge above it.
    """
    cumulative_df = with_running_totals(
        score_counts(scores, *groups, "p"), groups, ["p"], seen=col("n_rows")
    )
    upper_edge = F.expr(
        f"""CASE WHEN seen_total = 1 THEN 1
                 WHEN seen = n_rows THEN {n_quantiles} * (n_rows - 1) div nullif(seen_total - 1, 0) + 1
                 ELSE ({n_quantiles} * (seen - n_rows) - 1) div nullif(seen_total - 1, 0) + 1 END"""
    )
    summary_df = cumulative_df.groupBy(*groups, upper_edge.alias("group_no")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("p").alias("min_p"),
        F.max("p").alias("max_p"),
        safe_divide(F.sum(col("p") * col("n_rows")), F.sum("n_rows")).alias("mean_p"),
        safe_divide(F.sum("n_positive"), F.sum("n_rows")).alias("observed"),
    )
    group_no = row_number().over(Window.partitionBy(*groups).orderBy("group_no"))
    return summary_df.withColumns(
        {"group_no": group_no, "difference": col("observed") - col("mean_p")}
    )


def lift_table(
    scores: DataFrame, groups: Sequence[str], top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute coverage, precision and lift for the riskiest ``top_pct`` percent, with total ``n_rows`` and ``n_positive``."""
    counts = score_counts(scores, *groups, "p", "encounter_id", "y")
    cumulative_df = with_running_totals(
        counts, groups, [desc("p"), "encounter_id", "y"], seen=col("n_rows")
    )
    n_top = F.expr("bround(seen_total * top_pct, -2) div 100")
    remaining_capacity = col("n_top") - (col("seen") - col("n_rows"))
    captured = least("n_positive", greatest(remaining_capacity, lit(0)))
    precision = safe_divide("n_caught", "n_top")
    return (
        cumulative_df.withColumn("top_pct", explode(lit(list(top_percents))))
        .withColumn("n_top", n_top)
        .groupBy(*groups, "top_pct", "n_top")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_positive").alias("n_positive"),
            F.sum(captured).alias("n_caught"),
        )
        .withColumns(
            {
                "coverage": safe_divide("n_caught", "n_positive"),
                "precision": precision,
                "lift": safe_divide(precision, safe_divide("n_positive", "n_rows")),
            }
        )
    )


def summarise_folds(fold_metrics_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute each ``metric``'s mean and population and sample standard deviations, given one record per fold."""
    values_df = fold_metrics_df.select(
        *groups, *[col(name).cast("double") for name in FOLD_METRICS]
    )
    return (
        values_df.unpivot(list(groups), None, "metric", "value")
        .groupBy(*groups, "metric")
        .agg(
            count("value").alias("n_folds"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("std_population"),
            stddev_samp("value").alias("std_sample"),
        )
    )


def estimate_ranking_metrics(
    scores: DataFrame, groups: Sequence[str], top_fraction: float = 0.1
) -> DataFrame:
    """Approximate ROC AUC, PR AUC and the score cutoff for ``top_fraction`` using a histogram instead of a sort.

    Scores in the same bin are treated as ties. A bin is expanded to exact scores only if it has
    multiple distinct scores and holds over 0.1% of a group's rows or positives. This keeps the
    ROC AUC error below 0.0005 for any score distribution.
    """
    binned_df = scores.withColumn("bin", floor(col("p") * ESTIMATE_BINS))
    bins_df = binned_df.groupBy(*groups, "bin").agg(
        F.min("p").alias("lowest"),
        F.max("p").alias("p"),
        count("*").alias("n_rows"),
        F.sum("y").alias("n_positive"),
    )
    group_window = Window.partitionBy(*groups)
    has_many_rows, has_many_positives = (
        col(name) > CROWDED_SHARE * F.sum(name).over(group_window)
        for name in ("n_rows", "n_positive")
    )
    bins_df = materialise(
        bins_df.withColumn(
            "crowded", (col("lowest") < col("p")) & (has_many_rows | has_many_positives)
        )
    )
    dense_bins_df = bins_df.filter("crowded").select(*groups, "bin")
    dense_scores_df = lookup_join_materialised(
        binned_df, dense_bins_df, [*groups, "bin"], "left_semi"
    )
    exact_counts_df = score_counts(dense_scores_df, *groups, "p")
    counts = materialise(
        bins_df.filter(~col("crowded"))
        .select(*exact_counts_df.columns)
        .unionByName(exact_counts_df)
    )

    roc_auc, pr_auc = _auc_aggregates()
    covers_top_fraction = col("tp") + col("fp") >= top_fraction * (
        col("tp_total") + col("fp_total")
    )
    return (
        _cumulative_curve(counts, groups)
        .groupBy(*groups)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_positive").alias("n_positive"),
            roc_auc.alias("approx_roc_auc"),
            pr_auc.alias("approx_pr_auc"),
            F.max(when(covers_top_fraction, col("p"))).alias("approx_top_cut"),
        )
    )
