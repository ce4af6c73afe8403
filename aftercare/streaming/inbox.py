"""Streaming source for form submissions, and helpers for running streaming queries."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from aftercare.operators.forms import FORM_FIELDS
from aftercare.sources.storage import Output, is_file, materialise
from aftercare.sources.tables import get_table_path

SUBMISSION_SCHEMA = (
    "submission_id bigint, encounter_id bigint, unit_id bigint, discharge_date date, submitted_at timestamp, "
    + ", ".join(f"{field} string" for field in FORM_FIELDS)
)
FILES_PER_BATCH = 1000
POLL_INTERVAL = "30 seconds"


def read_submission_stream(
    spark: SparkSession, data_dir: str, inbox_dir: str | None, files_per_batch: int
) -> DataFrame:
    """Read form submissions as a stream, deduplicated by ``submission_id``."""
    source_path = inbox_dir or get_table_path(data_dir, "shift_rows")
    if is_file(spark, source_path):
        # The file source requires a directory or a glob, so express a single file as a glob pattern.
        parent_dir, separator, file_name = source_path.rpartition("/")
        source_path = f"{parent_dir}{separator}{{{file_name}}}"
    forms_df = (
        spark.readStream.schema(SUBMISSION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )
    return forms_df.mapInArrow(_deduplicate_locally, forms_df.schema).dropDuplicates(
        ["submission_id"]
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to reduce shuffle volume from retries; stateful deduplication has no map-side step."""
    for batch in batches:
        yield batch.take(np.unique(batch["submission_id"], return_index=True)[1])


def build_foreach_batch_writer(
    rows: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode writer that materialises each micro-batch for ``process_batch``, which must be idempotent."""

    def materialise_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # State is only committed once a batch is fully consumed, even when replaying one applied before a restart.
        process_batch(materialise(batch_df.hint("rebalance")), batch_id)

    return rows.writeStream.outputMode("update").foreachBatch(materialise_and_process)


def run(writer: DataStreamWriter, output: Output, name: str, continuous: bool) -> None:
    """Run a streaming query until it terminates, resuming from its checkpoint in the output directory."""
    trigger = (
        {"processingTime": POLL_INTERVAL} if continuous else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", output.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
