"""Tests for approximate column profiling."""

import pandas as pd

from aftercare.plans.exploration.columns import cardinality_estimate
from aftercare.plans.exploration.report import exploration_report
from aftercare.schema import COUNT_COLUMNS
from tests.support import MEDIUM, collect_as_dicts


def test_cardinality_estimates_are_within_tolerance(spark):
    encounters = pd.read_parquet(f"{MEDIUM}/encounters.parquet")
    estimates = collect_as_dicts(cardinality_estimate(spark, MEDIUM))
    assert sorted(row["column_name"] for row in estimates) == sorted(encounters)
    for row in estimates:
        non_missing = (
            encounters[row["column_name"]].dropna().loc[lambda values: values != "?"]
        )
        assert row["n_present"] == len(non_missing)
        assert (
            abs(row["approx_distinct"] - non_missing.nunique())
            <= 0.03 * non_missing.nunique()
        )
        if row["column_name"] in COUNT_COLUMNS:
            numbers = non_missing[non_missing.str.fullmatch("[0-9]{1,9}")].astype(int)
            median = row["approx_median"]
            assert (numbers < median).mean() <= 0.51 and (
                numbers > median
            ).mean() <= 0.51
        else:
            assert row["approx_median"] is None
