"""Helpers for building small inputs and comparing results. All patient data here is synthetic."""

import csv
import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from aftercare.reference_sql import get_reference_sql
from aftercare.schema import (
    COUNT_COLUMNS,
    FORM_CATEGORICAL_PREDICTORS,
    FORM_NUMERIC_PREDICTORS,
    TEXT_COLUMNS,
)

TEST_DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
SMALL = str(TEST_DATA_DIR / "sf0.001")
MEDIUM = str(TEST_DATA_DIR / "sf0.01")
FIRST_DAY = date(2025, 2, 3)


def timestamp_at_minute(minute: int) -> datetime:
    """Return the UTC timestamp the given number of minutes after the start of FIRST_DAY."""
    return datetime(2025, 2, 3, tzinfo=UTC) + timedelta(minutes=minute)


def encounter(
    encounter_id: int, patient_nbr: int | None = None, **cells: str | None
) -> dict:
    """Build a valid raw encounter record, overriding the given columns."""
    defaults = dict.fromkeys(TEXT_COLUMNS, "No") | dict.fromkeys(COUNT_COLUMNS, "1")
    defaults |= {
        "age": "[60-70)",
        "discharge_disposition_id": "1",
        "diag_1": "428",
        "readmitted": "NO",
    }
    defaults |= {"a1cresult": "None", "max_glu_serum": "None"}
    return {
        "encounter_id": encounter_id,
        "patient_nbr": patient_nbr or encounter_id,
        **defaults,
        **cells,
    }


def make_form(
    submission_id: int, encounter_id: int | None, **overrides: object
) -> dict:
    """Build a valid form submission, overriding the given fields."""
    return {
        "submission_id": submission_id,
        "encounter_id": encounter_id,
        "unit_id": 1,
        "discharge_date": FIRST_DAY,
        "submitted_at": timestamp_at_minute(submission_id),
        "rango_edad": "[70-80)",
        "tipo_admision": "Emergency",
        "servicio_alta": "GeneralWard",
        "dias_estancia": "4",
        "num_diagnosticos": "6",
        "num_medicamentos": "12",
        "ingresos_previos": "1",
        "urgencias_previas": "0",
        "resultado_a1c": "No medido",
        "cambio_medicacion": "Sí",
    } | overrides


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows as a Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), pq.read_schema(f"{SMALL}/{table_name}.parquet")
        ),
        path,
    )


def make_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Create an input directory with the given tables, symlinking the rest from the smallest dataset."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for source in Path(SMALL).glob("*.parquet"):
        if source.stem in tables:
            write_rows(data_dir / source.name, source.stem, tables[source.stem])
        else:
            (data_dir / source.name).symlink_to(source)
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(job_name: str, data_dir: str) -> list[dict]:
    """Run the job's reference SQL in DuckDB and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(get_reference_sql(job_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def read_part_files(directory: Path) -> str:
    """Concatenate the Spark part files in a directory, in file name order."""
    return "".join(path.read_text() for path in sorted(directory.glob("part-*")))


def read_csv_rows(directory: Path) -> list[dict]:
    """Read the records from a directory of CSV part files, in order."""
    return [
        row
        for path in sorted(directory.glob("part-*"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def read_logged_runs(output_dir: Path) -> list[dict]:
    """Read the runs logged in an output directory, converting params, metrics and tags to dictionaries."""
    runs = read_table_rows(str(output_dir), "tracking_runs")
    entry_columns = ("params", "metrics", "tags")
    return [
        run
        | {name: dict(entry.values() for entry in run[name]) for name in entry_columns}
        for run in runs
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)

    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_floats = [repr(value) for value in values if not isinstance(value, float)]
        return non_floats, [
            f"{value:.6f}" for value in values if isinstance(value, float)
        ]

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert left.keys() == right.keys()
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not differences, f"{differences} in {left}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def roc_auc(y: Iterable[int], p: Iterable[float]) -> float:
    """Compute ROC AUC by brute force, as the fraction of correctly ranked positive-negative pairs."""
    y, p = np.array(list(y)), np.array(list(p))
    return float((np.sign(p[y == 1, None] - p[y == 0]).mean() + 1) / 2)


def traverse_tree(nodes: Mapping, row: Mapping, tree_no: int) -> float:
    """Return the probability at the leaf a row reaches in one tree. `nodes` is keyed by (tree_no, node_no)."""
    node_no = 1
    while (node := nodes[tree_no, node_no])["node_kind"] != "leaf":
        value = row[node["feature"]]
        node_no = 2 * node_no + (
            value > node["cut"]
            if node["node_kind"] == "at_most"
            else value != node["category"]
        )
    return node["p"]


def compute_expected_cohort_scores(data_dir: str) -> pd.DataFrame:
    """Score the cohort rows with non-null numeric form predictors by traversing each packaged tree."""
    nodes = {
        (node["tree_no"], node["node_no"]): node
        for node in read_table_rows(data_dir, "forest_nodes")
    }
    tree_nos = sorted({tree_no for tree_no, _ in nodes})
    cohort_pdf = pd.DataFrame(run_reference_sql("working_cohort", data_dir)).dropna(
        subset=list(FORM_NUMERIC_PREDICTORS)
    )
    records = cohort_pdf.fillna(
        dict.fromkeys(FORM_CATEGORICAL_PREDICTORS, "?")
    ).to_dict("records")
    tree_scores = [
        np.array([traverse_tree(nodes, record, tree_no) for record in records])
        for tree_no in tree_nos
    ]
    return cohort_pdf.assign(p=sum(tree_scores) / len(tree_nos))
