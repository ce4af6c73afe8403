"""Command-line interface: ``python -m aftercare <job> <data_dir> [options]``.

Each keyword parameter of a job is exposed as an option of its subcommand.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Literal, Union, get_args, get_origin

from pyspark.sql import SparkSession

from aftercare.errors import AftercareError
from aftercare.jobs import JOBS
from aftercare.session import build_session
from aftercare.sources.manifest import VERIFIED
from aftercare.sources.storage import materialise

# SQL predicates that select the failed rows from each validation job's result.
FAILED_ROW_FILTERS = {
    "manifest_verify": f"status != '{VERIFIED}'",
    "extract_load_checks": "true",
    "served_model_check": "NOT matches",
}
PROBLEMS_FOUND, JOB_FAILED = 1, 2


def _argparse_kwargs(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin in (Union, UnionType):
        return _argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_argparse_kwargs(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="aftercare", description="Readmission risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        module_doc = inspect.getdoc(inspect.getmodule(job))
        subparser = subparsers.add_parser(
            name, help=summary, description=description, epilog=module_doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result", help="new folder to write the returned table to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            help_text = None if param.default is None else "default: %(default)s"
            subparser.add_argument(
                flag,
                default=param.default,
                help=help_text,
                **_argparse_kwargs(param.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job and return the exit code: 0 on success, 1 if a check found problems, 2 if the job failed."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, result_dir, n_rows_to_show = (
        options.pop(key) for key in ("job", "result", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("aftercare").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(f"aftercare {name}")
    try:
        result = jobs[name](spark, options.pop("data_dir"), **options)
    except AftercareError as error:
        print(f"{name} failed: {error}", file=sys.stderr)
        return JOB_FAILED
    if result_dir:
        result.write.parquet(result_dir)
        result = spark.read.parquet(result_dir)
    if name not in FAILED_ROW_FILTERS:
        result.show(n_rows_to_show, truncate=60)
        return 0
    failed_rows = materialise(result.filter(FAILED_ROW_FILTERS[name]))
    failed_rows.show(n_rows_to_show, truncate=False)
    n_failed = failed_rows.count()
    print(f"{n_failed} problems")
    return PROBLEMS_FOUND if n_failed else 0
