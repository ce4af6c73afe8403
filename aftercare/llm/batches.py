"""Helpers for splitting a task's Arrow batches into size-bounded chunks and for working with ragged arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 18
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default of 10,000 rows is large for documents."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each at most ``chunk_bytes`` in size excluding its last text."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64) + 64
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets((np.cumsum(sizes) - sizes) // chunk_bytes)
        )
    )


def map_in_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows in chunks, so that task memory scales only with the longest ``text``."""

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )

    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(apply_in_chunks, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker and caches the result."""
    cache = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "result" not in cache.value:
            cache.value["result"] = cloudpickle.loads(cache.value["build"])()
        return cache.value["result"]

    return get_or_create


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that no key spans two batches. Each key must have few rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if len(buffer) and (last_run_start := run_offsets(np.asarray(buffer[key]))[-2]):
            yield buffer[:last_run_start]
            buffer = buffer[last_run_start:]
    if buffer is not None and len(buffer):
        yield buffer


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start(keys)), len(keys))


def is_run_start(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the first element of each run of equal keys."""
    mask = np.ones(len(keys), bool)
    mask[1:] = keys[1:] != keys[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for each i."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary array whose element i holds the bytes of the next ``sizes[i]`` values."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )
