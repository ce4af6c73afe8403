"""Jobs that register the served forest and verify that the deployed package still matches the registered one."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.models.lineage import (
    compare_facts,
    package_identity,
    register_served,
    registered_facts,
)
from aftercare.models.package import load_served_nodes
from aftercare.models.served import ServedForest
from aftercare.models.tracking import RunTracker
from aftercare.operators.cohort import build_cohort
from aftercare.operators.evaluation import evaluate
from aftercare.operators.features import build_form_predictors
from aftercare.operators.run_log import logged
from aftercare.sources.storage import Output
from aftercare.sources.tables import (
    read_encounters,
    read_table,
    create_small_dataframe,
    ensure_min_partitions,
)

RUN_NAME = "served_model"
RATES = ("precision", "recall", "roc_auc", "pr_auc")


def served_model_lineage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_dir: str | None = None,
) -> DataFrame:
    """Register a snapshot of the served forest with its checksum and full-cohort metrics, and return the logged run."""
    output = Output.at(spark, output_dir, "served_model_lineage")
    snapshot = output.next_version("registered_packages")
    tracker = RunTracker(output, "served-model", "bosque-formulario")
    nodes = snapshot.table("nodes", load_served_nodes(spark, data_dir, package_dir))
    register_served(
        tracker,
        RUN_NAME,
        _collect_package_metadata(nodes, read_encounters(spark, data_dir)),
        snapshot.folder,
    )

    def cast_metrics(data_type: str, *names: str) -> list:
        return [logged("metrics", name).cast(data_type).alias(name) for name in names]

    return tracker.read_back().select(
        logged("tags", "modelo").alias("model_version"),
        *cast_metrics("double", "threshold"),
        *cast_metrics("bigint", "n_trees", "n_nodes"),
        logged("tags", "md5").alias("md5"),
        *cast_metrics("bigint", "n_bytes", "n_rows", "fn"),
        *cast_metrics("double", *RATES),
    )


def served_model_check(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    package_dir: str | None = None,
) -> DataFrame:
    """Compare the deployed package's checksum, size and metrics with its registered run, one row per field.

    ``run_dir`` is the output directory of ``served_model_lineage``. If omitted, the ``forest_nodes`` table is
    registered first.
    """
    if run_dir is None:
        run_dir = Output.at(spark, None, "served_model_check").folder
        served_model_lineage(spark, data_dir, run_dir)
    registered_metadata = registered_facts(
        read_table(spark, run_dir, "tracking_runs"), RUN_NAME
    )
    deployed_metadata = _collect_package_metadata(
        load_served_nodes(spark, data_dir, package_dir),
        read_encounters(spark, data_dir),
    )
    result_schema = "fact string, registered string, found string, matches boolean"
    return create_small_dataframe(
        spark, compare_facts(registered_metadata, deployed_metadata), result_schema
    )


def _collect_package_metadata(nodes: DataFrame, encounters: DataFrame) -> dict:
    model = ServedForest.from_nodes(nodes)
    metrics_row = evaluate(
        model.score(
            build_form_predictors(build_cohort(ensure_min_partitions(encounters)))
        ),
        [],
        [model.threshold],
    ).first()
    metrics = (
        {name: metrics_row[name] for name in ("n_rows", "fn", *RATES)}
        if metrics_row
        else {"n_rows": 0, "fn": 0}
    )
    return package_identity(nodes) | metrics
