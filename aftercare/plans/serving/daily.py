"""Jobs that build each unit's daily follow-up worklist and evaluate past worklists against outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aftercare.models.package import load_served_forest
from aftercare.models.served import ServedForest
from aftercare.operators import worklists
from aftercare.operators.cohort import build_cohort
from aftercare.operators.forms import valid_forms
from aftercare.operators.joins import lookup_join
from aftercare.operators.worklists import UNIT_DAY_KEY
from aftercare.schema import FORM_PREDICTORS
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import read_encounters, read_table, ensure_min_partitions


def daily_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package_dir: str | None = None,
    discharge_date: date | None = None,
    service: str | None = None,
) -> DataFrame:
    """Rank discharges by risk within each unit and day, and flag those within the unit's declared capacity.

    The worklists are partitioned by date and clustered by unit and service to enable data skipping.
    If ``discharge_date`` is given, only that partition is built and overwritten. That date (by default
    the latest) is also exported as a sorted CSV, filtered to ``service`` if given.
    """
    output = Output.at(spark, output_dir, "daily_worklist")
    worklists_df = _load_daily_worklists(
        spark, data_dir, package_dir, discharge_date, service_place=["servicio_alta"]
    )
    worklists_df = worklists_df.select(
        *worklists.WORKLIST_COLUMNS, "place", "service_place", "capacity", "covered"
    )
    clustered_df = worklists_df.orderBy(
        "discharge_date", "unit_id", "servicio_alta", "place"
    )
    if discharge_date is None:
        written_df = output.table(
            "daily_lists", clustered_df, partition_by=["discharge_date"]
        )
        discharge_date = written_df.agg(F.max("discharge_date")).first()[0]
    else:
        partition_path = f"daily_lists/discharge_date={discharge_date:%Y-%m-%d}"
        partition_df = output.table(partition_path, clustered_df.drop("discharge_date"))
        written_df = partition_df.withColumn(
            "discharge_date", lit(discharge_date)
        ).select(*worklists_df.columns)

    export_df = written_df.filter(col("discharge_date") == discharge_date)
    if service is not None:
        export_df = export_df.filter(col("servicio_alta") == service)
    output.csv("daily_export", export_df.orderBy("unit_id", "place"))
    return written_df


def followup_outcome_audit(
    spark: SparkSession, data_dir: str, package_dir: str | None = None
) -> DataFrame:
    """Compare the early readmissions that each unit's past worklists captured within capacity to a random baseline."""
    worklists_df = _load_daily_worklists(spark, data_dir, package_dir)
    return worklists.audit_worklist_outcomes(
        worklists_df, build_cohort(read_encounters(spark, data_dir))
    )


def capacity_matched_threshold(
    spark: SparkSession, data_dir: str, package_dir: str | None = None
) -> DataFrame:
    """Find each unit's lowest threshold whose alerts fit its capacity, and compare with the served threshold's alerts."""
    model = load_served_forest(spark, data_dir, package_dir)
    scored_df = _score_latest_discharges(spark, data_dir, model)
    return worklists.find_capacity_thresholds(
        scored_df, _read_capacities(spark, data_dir), model.threshold
    )


def _load_daily_worklists(
    spark: SparkSession,
    data_dir: str,
    package_dir: str | None,
    day: date | None = None,
    **within: Sequence[str],
) -> DataFrame:
    scored_df = _score_latest_discharges(
        spark, data_dir, load_served_forest(spark, data_dir, package_dir), day
    )
    return worklists.build_daily_worklists(
        scored_df, _read_capacities(spark, data_dir, day), **within
    )


def _read_capacities(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    capacities = read_table(spark, data_dir, "unit_capacity")
    return worklists.get_latest_capacities(
        capacities.filter(col("discharge_date") == day) if day else capacities
    )


def _score_latest_discharges(
    spark: SparkSession, data_dir: str, model: ServedForest, day: date | None = None
) -> DataFrame:
    """Score only the latest valid form of each encounter, restricted to discharges on ``day`` if given."""
    forms = valid_forms(
        ensure_min_partitions(read_table(spark, data_dir, "shift_rows"))
    )
    forms = forms.select(
        "encounter_id",
        "submission_id",
        "submitted_at",
        *UNIT_DAY_KEY,
        "servicio_alta",
        *FORM_PREDICTORS,
    )
    if day is None:
        latest_forms = worklists.get_latest_discharges(forms)
    else:
        # A correction may change the discharge date, so deduplicate across all of an encounter's forms before filtering.
        date_filter = col("discharge_date") == day
        encounter_ids = forms.filter(date_filter).select("encounter_id").distinct()
        latest_forms = worklists.get_latest_discharges(
            lookup_join(forms, encounter_ids, ["encounter_id"], "left_semi")
        ).filter(date_filter)
    return model.score(latest_forms).select(*worklists.WORKLIST_COLUMNS)
