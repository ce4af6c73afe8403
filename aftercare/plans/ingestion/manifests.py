"""Checksum manifests that let the sender and receiver verify the integrity of the raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from aftercare.errors import DataCheckError
from aftercare.operators.ordering import with_row_number
from aftercare.sources.files import delivered_files, manifest_lines
from aftercare.sources.manifest import SEPARATOR, fingerprints, verify_files
from aftercare.sources.storage import Output, materialise
from aftercare.sources.tables import create_small_dataframe

HEADER = (
    "# SHA-256 fingerprints of the raw files.",
    "# Check them with the manifest_verify job or `sha256sum -c`.",
)


def manifest_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Compute the SHA-256 checksum of every raw file and write the manifest, ordered by path.

    Files are read from ``files_dir`` if given, otherwise from the ``raw_files`` table.
    """
    checksums = materialise(fingerprints(delivered_files(spark, data_dir, files_dir)))
    if checksums.isEmpty():
        raise DataCheckError("there is no file to fingerprint")
    entries = with_row_number(
        checksums.withColumn("line", concat_ws(SEPARATOR, "sha256", "path")),
        [],
        ["path"],
        "entry_no",
    )
    header = create_small_dataframe(
        spark, enumerate(HEADER, -len(HEADER)), "entry_no bigint, line string"
    )
    lines = header.unionByName(entries.select(*header.columns)).orderBy("entry_no")
    Output.at(spark, output_dir, "manifest_write").text(
        "manifest", lines.select("line")
    )
    return entries


def manifest_verify(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """Verify the raw files against the manifest, reporting each as matching, changed, missing or unregistered.

    If given, ``files_dir`` and the text file ``manifest`` are read instead of the ``raw_files`` and
    ``manifest_lines`` tables, respectively.
    """
    return verify_files(
        delivered_files(spark, data_dir, files_dir),
        manifest_lines(spark, data_dir, manifest),
    )
