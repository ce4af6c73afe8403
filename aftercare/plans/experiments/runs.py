"""Jobs on the ``tracking_runs`` table, which the training jobs also write to their output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from aftercare.operators import run_log
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import read_table


def run_log_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending logging calls into the experiment log, and return all entries of the updated log.

    Metric values must be finite numbers. Rejected calls are written to ``ignored_calls`` with a reason.
    The merge is idempotent: reapplying the same calls leaves the updated log unchanged.
    """
    output = Output.at(spark, output_dir, "run_log_merge")
    runs, calls = (
        read_table(spark, data_dir, name)
        for name in ("tracking_runs", "tracking_calls")
    )
    validated_calls = materialise(run_log.vet_calls(calls, runs))
    output.table(
        "ignored_calls",
        validated_calls.filter(isnotnull("reason")).select(*calls.columns, "reason"),
    )
    return run_log.log_entries(
        output.table("updated_runs", run_log.apply_calls(runs, validated_calls))
    )


def run_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged threshold sweeps as ordered precision-recall points."""
    return run_log.threshold_points(read_table(spark, data_dir, "tracking_runs"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run of each logged sweep, using the selection rule for its study type."""
    return run_log.sweep_winners(read_table(spark, data_dir, "tracking_runs"))


def sweep_effect_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parameters varied in each logged sweep and the resulting range of each metric."""
    return run_log.sweep_effects(read_table(spark, data_dir, "tracking_runs"))


def search_results_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each experiment's forest hyperparameter searches into one ranked table, deduplicated by configuration."""
    ranked_configs = run_log.rank_configurations(
        run_log.tried_configurations(read_table(spark, data_dir, "tracking_runs"))
    )
    output = Output.at(spark, output_dir, "search_results_merge")
    return output.report(
        "merged_searches", ranked_configs, order=["experiment", "place"]
    )


def refinement_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each experiment's next search grid from the hyperparameter values adjacent to its best configuration."""
    evaluated_configs = run_log.tried_configurations(
        read_table(spark, data_dir, "tracking_runs")
    )
    return run_log.next_candidates(materialise(evaluated_configs))
