"""Jobs that examine the grain of the data: how rows, encounters and patients relate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aftercare.operators import rates
from aftercare.operators.cohort import build_cohort
from aftercare.operators.joins import union_all
from aftercare.operators.profiling import count_duplicates
from aftercare.sources.tables import read_encounters, read_table


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of stays per patient, including how many stays belong to returning patients."""
    return rates.summarise_stay_distribution(
        rates.count_stays_per_patient(read_encounters(spark, data_dir))
    )


def patient_encounter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by number of stays, with a single bucket for five or more."""
    return rates.compute_stay_histogram(
        rates.count_stays_per_patient(read_encounters(spark, data_dir))
    )


def repeat_patient_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare early readmission rates of one-time and returning patients, which motivate splitting by patient."""
    return rates.compute_returning_patient_rates(
        rates.count_stays_per_patient(build_cohort(read_encounters(spark, data_dir)))
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether ``encounter_id`` is a unique key of the encounter and discharge form tables."""
    return union_all(
        count_duplicates(read_table(spark, data_dir, name), "encounter_id").select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("encounters", "shift_rows")
    )
