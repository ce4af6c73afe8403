"""The lookup catalog of admission and discharge codes."""

from pyspark.sql import DataFrame, SparkSession

from aftercare.operators.profiling import compute_value_counts
from aftercare.schema import CODED_COLUMNS
from aftercare.sources.catalog import parse_catalog_entries, with_code_usage
from aftercare.sources.files import read_lines
from aftercare.sources.storage import Output
from aftercare.sources.tables import read_encounters, read_table


def code_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_file: str | None = None,
) -> DataFrame:
    """Parse the concatenated code tables and count each code's occurrences in the encounters.

    If given, the text file ``catalog_file`` is read instead of the ``code_lines`` table.
    """
    lines = (
        read_lines(spark, catalog_file)
        if catalog_file
        else read_table(spark, data_dir, "code_lines")
    )
    code_usage = with_code_usage(
        parse_catalog_entries(lines),
        compute_value_counts(read_encounters(spark, data_dir), CODED_COLUMNS),
    )
    return Output.at(spark, output_dir, "code_catalog").table(
        "code_catalog", code_usage
    )
