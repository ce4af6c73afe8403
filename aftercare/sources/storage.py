"""Shared storage: scratch space under ``spark.checkpoint.dir`` and job output directories."""

import json
import logging
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from aftercare.errors import AftercareError, MissingArtifactError

logger = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise AftercareError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="aftercare-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint, which survives executor loss.

    Upstream shuffle files are cleaned up immediately. Otherwise an iterative job would fill the executors'
    disks long before garbage collection triggered the cleanup.
    """
    get_shared_dir(df.sparkSession)
    aliased_df = df.alias("materialised")
    checkpointed_df = aliased_df.checkpoint()
    aliased_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a percent-encoded URI with scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_path_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _move(spark: SparkSession, source_path: str, target_path: str) -> None:
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, source_path
    ), _resolve_hadoop_path(spark, target_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise AftercareError(f"could not move {source_path} to {target_path}")


@dataclass(frozen=True)
class Output:
    """A job's output directory, with one subdirectory per result. Existing data is never deleted.

    A rerun writes to a staging directory before replacing the previous result, so a failed write
    leaves that result intact. Replaced results are archived under ``history/<time>/``.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None, job_name: str) -> "Output":
        """Create an ``Output`` at ``output_dir``, defaulting to a unique path under the shared directory."""
        output_dir = (
            output_dir
            or f"{get_shared_dir(spark)}/aftercare/{job_name}-{uuid.uuid4().hex}"
        )
        logger.info("%s writes to %s", job_name, output_dir)
        return cls(spark, output_dir.rstrip("/"))

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, which also truncates its lineage."""
        self._save(name, df.write.format("parquet").partitionBy(*partition_by))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        # Spark moves partition columns to the end on read, so restore the original column order.
        return stored_df.select(*df.columns) if partition_by else stored_df

    def csv(self, name: str, df: DataFrame) -> None:
        """Write CSV with a header. Sort order is preserved across the numbered part files."""
        self._save(name, df.write.format("csv").options(**_CSV_OPTIONS))

    def report(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Write a CSV report sorted by ``order``, and return the checkpointed DataFrame to avoid recomputation."""
        df = materialise(df)
        self.csv(name, df.orderBy(*order) if order else df)
        return df

    def document(self, name: str, content: Mapping) -> None:
        """Write job metadata, such as metrics or a model card, as a single JSON object."""
        self.text(
            name, self.spark.range(1, numPartitions=1).select(lit(json.dumps(content)))
        )

    def read_document(self, name: str) -> dict:
        """Read a JSON object written by ``document``."""
        return json.loads(self.spark.read.text(self.path(name)).first().value)

    def text(self, name: str, lines_df: DataFrame) -> None:
        """Write a single string column as plain text, one line per row."""
        self._save(name, lines_df.write.format("text"))

    def next_version(self, name: str) -> "Output":
        """Return the next version directory under ``name``, for multi-part results that must not overwrite earlier ones."""
        version = max(map(int, self._versions(name)), default=0) + 1
        return Output(self.spark, self.path(f"{name}/{version:06d}"))

    def latest_version(self, name: str, last_part: str) -> "Output":
        """Return the latest version directory under ``name`` whose ``last_part`` was written successfully."""
        for version in reversed(self._versions(name)):
            if is_write_complete(
                self.spark, self.path(f"{name}/{version}/{last_part}")
            ):
                return Output(self.spark, self.path(f"{name}/{version}"))
        raise MissingArtifactError(f"no complete version in {self.path(name)}")

    def _versions(self, name: str) -> list[str]:
        return [
            child
            for child in list_child_names(self.spark, self.path(name))
            if child.isdigit()
        ]

    def _save(self, name: str, writer: DataFrameWriter) -> None:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        path = self.path(name)
        if not exists(self.spark, path):
            writer.save(path)
            return
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_path = self.path(f"incoming/{write_id}")
        writer.save(staging_path)
        _move(self.spark, path, self.path(f"history/{write_id}/{name}"))
        _move(self.spark, staging_path, path)
