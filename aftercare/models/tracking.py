"""Record training runs in an append-only experiment log."""

import math
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from numbers import Real

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aftercare import __version__
from aftercare.sources.storage import Output
from aftercare.sources.tables import create_small_dataframe, get_table_path

RUN_SCHEMA = """
    run_id string, parent_run_id string, experiment string, run_name string, status string, started_at timestamp,
    params array<struct<entry_key: string, entry_value: string>>,
    metrics array<struct<entry_key: string, entry_value: double>>,
    tags array<struct<entry_key: string, entry_value: string>>
"""


class RunTracker:
    """Buffer a job's runs and append them to the ``tracking_runs`` table in its output folder.

    Jobs that share an output folder share the log, and the experiment queries can read that folder
    as their input. Runs are tagged with the Spark settings ``spark.aftercare.codeVersion`` and
    ``spark.aftercare.author``, which default to the package version and the Spark user.
    """

    def __init__(self, output: Output, experiment: str, family: str) -> None:
        self._spark = output.spark
        self._path = get_table_path(output.folder, "tracking_runs")
        self._experiment = experiment
        self._tags = {
            "familia": family,
            "commit": self._spark.conf.get("spark.aftercare.codeVersion", __version__),
            "autor": self._spark.conf.get(
                "spark.aftercare.author", self._spark.sparkContext.sparkUser()
            ),
        }
        self._run_ids: list[str] = []
        self._unsaved: list[tuple] = []

    def add(
        self,
        name: str,
        params: Mapping | None = None,
        metrics: Mapping | None = None,
        tags: Mapping | None = None,
        parent_run_id: str | None = None,
    ) -> str:
        """Buffer a finished run and return its ID. Non-numeric and non-finite metrics are dropped."""
        metric_pairs = list(extract_numeric_metrics(metrics or {}).items())
        entries = (
            _to_string_pairs(params or {}),
            metric_pairs,
            _to_string_pairs({**self._tags, **(tags or {})}),
        )
        self._run_ids.append(run_id := uuid.uuid4().hex)
        self._unsaved.append(
            (
                run_id,
                parent_run_id,
                self._experiment,
                name,
                "FINISHED",
                datetime.now(UTC),
                *entries,
            )
        )
        return run_id

    def save(self) -> None:
        """Append the runs buffered since the last save to the log as a single Parquet file."""
        create_small_dataframe(self._spark, self._unsaved, RUN_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(self._path)
        self._unsaved = []

    def read_back(self) -> DataFrame:
        """Read this job's saved runs from the log."""
        return (
            self._spark.read.schema(RUN_SCHEMA)
            .parquet(self._path)
            .filter(col("run_id").isin(self._run_ids))
        )


def extract_numeric_metrics(record: Mapping) -> dict[str, float]:
    """Return the finite numeric entries of a record as floats, excluding booleans."""
    metrics = {
        key: value
        for key, value in record.items()
        if isinstance(value, Real) and not isinstance(value, bool)
    }
    return {key: float(value) for key, value in metrics.items() if math.isfinite(value)}


def _to_string_pairs(entries: Mapping) -> list[tuple[str, str]]:
    return [(key, str(value)) for key, value in entries.items()]
