"""Histogram binning of random forest training data, with bins learned independently for each sample."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, posexplode, when, xxhash64

from aftercare.operators.blocks import to_list_array, to_matrix
from aftercare.operators.copies import expand_duplicates
from aftercare.operators.ordering import with_running_totals
from aftercare.sources.storage import materialise

MAX_BINS = 32


@dataclass(frozen=True)
class Bins:
    """A sample's non-constant feature ``columns``, numeric first, and the upper edges of their bins."""

    columns: np.ndarray
    ends: list[np.ndarray]
    n_numbers: int

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bins in each column."""
        return np.array(list(map(len, self.ends)))

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each column's first bin when the bins of all columns are concatenated."""
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def n_bytes(self) -> int:
        """The approximate size in bytes of a bit-packed row, including its label."""
        return ceil(sum((int(size) - 1).bit_length() for size in self.sizes) / 8) + 1

    def features(self, one_hot: bool) -> np.ndarray:
        """Return the candidate split features: one per column, or with ``one_hot`` one per numeric column and category.

        The three rows hold each feature's column, first bin and number of histogram cells. A
        one-hot category has two cells (one-vs-rest).
        """
        candidates = []
        for column, size in enumerate(self.sizes):
            is_one_hot = one_hot and column >= self.n_numbers
            candidates += (
                [(column, category, 2) for category in range(size)]
                if is_one_hot
                else [(column, 0, size)]
            )
        return np.transpose(candidates)


def learn_bins(df: DataFrame, n_numeric: int) -> dict[int, Bins]:
    """Compute bins per ``sample``: one per distinct value, or exact quantiles for high-cardinality numeric columns."""
    values = df.select(
        "sample", "n_copies", posexplode("features").alias("column", "value")
    )
    counts = values.groupBy("sample", "column", "value").agg(
        F.sum("n_copies").alias("n_rows")
    )
    ranked = with_running_totals(
        counts, ["sample", "column"], ["value"], seen=col("n_rows"), place=lit(1)
    )
    has_own_bin = (col("column") >= n_numeric) | (col("place_total") <= MAX_BINS)
    bin_no = when(has_own_bin, col("place")).otherwise(
        expr(f"(seen - n_rows / 2) * {MAX_BINS} / seen_total")
    )
    upper_edges = ranked.groupBy("sample", "column", floor(bin_no)).agg(F.max("value"))

    edges_by_sample = defaultdict(lambda: defaultdict(list))
    for sample, column, _, edge in sorted(upper_edges.collect()):
        edges_by_sample[sample][column].append(edge)

    def build_bins(edges: dict[int, list[float]]) -> Bins:
        columns = np.array(
            [column for column in edges if len(edges[column]) > 1] or [0]
        )
        return Bins(
            columns,
            [np.float32(edges[column]) for column in columns],
            np.count_nonzero(columns < n_numeric),
        )

    return {sample: build_bins(edges) for sample, edges in edges_by_sample.items()}


def bin_rows(df: DataFrame, bins: Mapping[int, Bins]) -> DataFrame:
    """Return one row per copy, with ``sample``, ``y``, ``bins`` and a pseudorandom ``key`` that depends only on content."""
    # Spark hashes tinyint and int identically, so the keys do not depend on this choice.
    fits_int8 = all(
        sample_bins.sizes.max() <= np.iinfo(np.int8).max
        for sample_bins in bins.values()
    )
    dtype, element_type = (np.int8, "tinyint") if fits_int8 else (np.int32, "int")

    def assign_bins(batches):
        for batch in batches:
            for sample in np.unique(batch["sample"]):
                sample_batch = batch.filter(np.asarray(batch["sample"]) == sample)
                sample_bins = bins[sample]
                columns = to_matrix(sample_batch["features"]).T[sample_bins.columns]
                bin_indices = np.array(
                    list(map(np.searchsorted, sample_bins.ends, columns)), dtype
                ).T
                yield sample_batch.drop_columns("features").append_column(
                    "bins", to_list_array(bin_indices)
                )

    projected = df.select(
        "sample", col("y").cast("int"), col("n_copies").cast("bigint"), "features"
    )
    binned = projected.mapInArrow(
        assign_bins, f"sample int, y int, n_copies bigint, bins array<{element_type}>"
    )
    deduplicated = materialise(
        binned.groupBy("sample", "y", "bins").agg(F.sum("n_copies").alias("n_copies"))
    )
    return expand_duplicates(deduplicated).select(
        "sample", "y", "bins", xxhash64("bins", "y", "copy_no").alias("key")
    )
