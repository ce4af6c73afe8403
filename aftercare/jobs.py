"""Registry of the jobs available from the CLI, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from aftercare.plans.evaluation import calibration, metrics, prioritisation, thresholds
from aftercare.plans.experiments import runs
from aftercare.plans.exploration import columns, patients, rates, report
from aftercare.plans.ingestion import catalog, cohort, extracts, manifests
from aftercare.plans.preparation import balancing, features, splits
from aftercare.plans.serving import daily, forms, lineage, shifts
from aftercare.plans.training import (
    comparisons,
    forest,
    form_model,
    logistic,
    logistic_log,
    nested,
    release,
    search,
)
from aftercare.streaming import discharges, forms as form_streams

_MODULES = (
    *(manifests, extracts, catalog, cohort),
    *(columns, patients, rates, report),
    *(features, splits, balancing),
    *(metrics, thresholds, calibration, prioritisation, runs),
    *(forms, shifts, daily, lineage, form_streams, discharges),
    *(logistic, logistic_log, form_model, forest, comparisons, search, nested, release),
)


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    """Return the modules' public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(_MODULES)
