"""Experiment tracking for the logistic regression sweeps, logged as nested runs."""

from collections.abc import Sequence
from dataclasses import replace
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame, SparkSession

from aftercare.models import logistic_study as grids
from aftercare.models.logistic import LogisticSettings
from aftercare.models.logistic_study import EVEN_ODDS, LogisticStudy
from aftercare.models.tracking import RunTracker
from aftercare.operators.run_log import logged
from aftercare.schema import COUNT_COLUMNS
from aftercare.sources.storage import Output
from aftercare.sources.tables import read_encounters, ensure_min_partitions

SweepFamily = Literal["base", "regularisation", "weight", "threshold", "elastic_net"]


class Trial(NamedTuple):
    """Hyperparameters and decision threshold for a single run."""

    settings: LogisticSettings
    threshold: float = EVEN_ODDS


class Sweep(NamedTuple):
    """Trials keyed by run name, optionally nested under a parent run."""

    parent: str | None
    trials: dict[str, Trial]
    tag: str = "regresion-logistica"
    numbers: tuple[str, ...] = COUNT_COLUMNS


SWEEPS: dict[SweepFamily, Sweep] = {
    "base": Sweep(
        None, {"V1_base": Trial(grids.PLAIN), "V2_balanceada": Trial(grids.BALANCED)}
    ),
    "regularisation": Sweep(
        "V3_barrido_C",
        {f"V3_C_{c}": Trial(replace(grids.BALANCED, c=c)) for c in grids.C_VALUES},
    ),
    "weight": Sweep(
        "V4_barrido_peso",
        {
            f"V4_peso_{weight}": Trial(replace(grids.FINAL, positive_weight=weight))
            for weight in grids.POSITIVE_WEIGHTS
        },
    ),
    "threshold": Sweep(
        "V5_barrido_umbral",
        {
            f"V5_umbral_{threshold}": Trial(grids.FINAL, threshold)
            for threshold in grids.THRESHOLDS
        },
    ),
    "elastic_net": Sweep(
        "V6_rejilla_elasticnet",
        {
            f"V6_C{settings.c}_l1{settings.l1_ratio}_peso{settings.positive_weight}": Trial(
                settings
            )
            for settings in grids.ELASTIC_NET_GRID
        },
        tag="elasticnet",
        numbers=grids.ELASTIC_NET_NUMBERS,
    ),
}


def logistic_experiment_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[SweepFamily] = get_args(SweepFamily),
) -> DataFrame:
    """Run and log the selected sweep families, and return the runs read back from the log."""
    study = LogisticStudy.prepare(
        ensure_min_partitions(read_encounters(spark, data_dir))
    )
    sweeps = [SWEEPS[family] for family in families]
    records = _evaluate_trials(study, sweeps)

    tracker = RunTracker(
        Output.at(spark, output_dir, "logistic_experiment_log"),
        "logistic-regression",
        sweeps[0].tag,
    )
    for sweep in sweeps:
        tags = {"familia": sweep.tag}
        parent_run = sweep.parent and tracker.add(
            sweep.parent, {"version": _parse_version(sweep.parent)}, tags=tags
        )
        for name, trial in sweep.trials.items():
            params = {
                "version": _parse_version(name),
                "umbral": trial.threshold,
                **trial.settings.logged(),
            }
            tracker.add(name, params, records[sweep.numbers, trial], tags, parent_run)
    tracker.save()

    runs_df = tracker.read_back()
    parent_runs_df = runs_df.selectExpr(
        "run_id AS parent_run_id", "run_name AS parent_name"
    )
    return runs_df.join(parent_runs_df, "parent_run_id", "left").select(
        "run_name",
        "parent_name",
        logged("tags", "familia").alias("family"),
        *[
            logged("metrics", name).alias(name)
            for name in ("roc_auc", "pr_auc", "precision", "recall")
        ],
    )


def _parse_version(run_name: str) -> str:
    return run_name.partition("_")[0]


def _evaluate_trials(
    study: LogisticStudy, sweeps: Sequence[Sweep]
) -> dict[tuple, dict]:
    """Return evaluation records keyed by (numeric features, trial).

    Sweeps with the same numeric features share a design matrix and fitted models.
    """
    records = {}
    for numeric_features in dict.fromkeys(sweep.numbers for sweep in sweeps):
        trials = [
            trial
            for sweep in sweeps
            if sweep.numbers == numeric_features
            for trial in sweep.trials.values()
        ]
        settings, thresholds = (list(dict.fromkeys(values)) for values in zip(*trials))
        for record in study.validate(settings, thresholds, numeric_features):
            records[
                numeric_features,
                Trial(settings[record.pop("setting_no")], record["threshold"]),
            ] = record
    return records
