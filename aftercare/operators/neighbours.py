"""Approximate k-nearest-neighbour search over numeric and categorical predictors, with cost proportional to row count.

The squared distance is the sum of squared numeric differences, plus 2 for each categorical mismatch,
as with one-hot encoding. The same algorithm is used for all input sizes:

1. Partition the feature space into cells with similar row counts, and assign each target row to its cell.
2. Search each query row's own cell to get an upper bound on the distance to its k-th neighbour.
3. Probe the closest few cells that lie well within that bound.

Distance accumulates over many predictors, while crossing a cell boundary involves only one or two, so a cell
near the bound rarely contains a closer neighbour. Skipping such cells is the only approximation.
Adjacent cells form a region, and a query is shuffled to a region once, however many of its cells it probes.
A region with too many targets or queries is split into blocks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from aftercare.operators.blocks import (
    to_matrix,
    replicate_to_blocks,
    repartition_by_row_count,
    assign_block,
)
from aftercare.operators.joins import lookup_join_materialised
from aftercare.operators.space_cells import MISMATCH_COST, Cells
from aftercare.sources.storage import materialise

CELLS_VISITED = 12
REACH_SHARE = 0.25
LEVELS_PER_REGION = 5
TARGETS_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 65_536
BLOCKS_PER_TASK = 2
_BLOCK = ("region", "across", "down")
_FOUND = pa.schema(
    {"id": pa.int64(), "neighbour_id": pa.int64(), "squared_distance": pa.float64()}
)
_PAIRS_PER_TILE = 1 << 18
_EXACT_IN_PRODUCTS = 1 << 20


def to_feature_vectors(
    rows: DataFrame, key: str, numbers: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return ``id`` and ``vector`` per row: the integer features, then a 52-bit hash of each categorical feature."""
    vector = array(
        *numbers, *[shiftrightunsigned(xxhash64(name), 12) for name in categorical_cols]
    )
    return rows.select(
        col(key).alias("id"), vector.cast("array<double>").alias("vector")
    )


def find_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    n_numbers: int,
    k: int,
    n_cells: int = CELLS_VISITED,
    reach_share: float = REACH_SHARE,
) -> DataFrame:
    """Return ``id``, ``neighbour_id`` and ``squared_distance`` for each query's k nearest targets, excluding itself.

    Besides its own cell, a query probes up to ``n_cells`` cells within ``reach_share`` times its squared distance bound.
    The search is exact when ``reach_share`` is 1 and ``n_cells`` is large enough.
    """
    # Keep k + 1 targets per distinct vector: at most k can be neighbours, and one more may be the query itself.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    targets = materialise(
        targets.withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    cell_index = Cells.around(targets, n_numbers)
    targets = materialise(cell_index.locate(targets))
    queries = materialise(cell_index.locate(queries))
    n_queries = queries.count()
    local_probes_df = queries.select(
        "id", "vector", lit(np.inf).alias("reach"), array("cell").alias("cells")
    )
    local_neighbours_df = materialise(
        _select_top_k_neighbours(
            _search_blocks(local_probes_df, targets, n_numbers, k), n_queries, k
        )
    )
    if not cell_index.storeys:
        return local_neighbours_df

    kth_distance = when(count("*") == k, F.max("squared_distance")).alias("reach")
    bounds_df = (
        repartition_by_row_count(local_neighbours_df, n_queries, "id")
        .groupBy("id")
        .agg(kth_distance)
        .hint("merge")
    )
    bounded_queries_df = (
        repartition_by_row_count(queries, n_queries, "id")
        .join(bounds_df, "id", "left")
        .fillna(np.inf, ["reach"])
    )
    nearby_probes_df = materialise(
        cell_index.nearby(
            bounded_queries_df.withColumn("radius", col("reach") * reach_share), n_cells
        )
    )
    return _select_top_k_neighbours(
        local_neighbours_df.unionByName(
            _search_blocks(nearby_probes_df, targets, n_numbers, k)
        ),
        n_queries,
        k,
    )


def _search_blocks(
    visits: DataFrame, targets: DataFrame, n_numbers: int, k: int
) -> DataFrame:
    """For each query and block, return the k nearest targets in its ``cells`` with squared distance below ``reach``."""

    def get_region(cell: Column) -> Column:
        return shiftright(cell, LEVELS_PER_REGION)

    def count_blocks(rows: DataFrame, block_size: int, name: str) -> DataFrame:
        return rows.groupBy("region").agg(ceil(count("*") / block_size).alias(name))

    visits = visits.withColumn(
        "region", explode(array_distinct(transform("cells", get_region)))
    )
    targets = targets.withColumn("region", get_region(col("cell")))
    query_block_counts_df = count_blocks(visits, QUERIES_PER_BLOCK, "n_across")
    layout_df = materialise(
        query_block_counts_df.join(
            count_blocks(targets, TARGETS_PER_BLOCK, "n_down"), "region"
        )
    )
    n_query_blocks = col("n_across")
    n_target_blocks = col("n_down")
    id_hash = xxhash64("id")
    n_blocks = layout_df.agg(
        zeroifnull(F.sum(n_query_blocks * n_target_blocks))
    ).first()[0]
    n_tasks = max(
        n_blocks // BLOCKS_PER_TASK,
        min(n_blocks, visits.sparkSession.sparkContext.defaultParallelism),
        1,
    )

    def group_by_block(
        points_df: DataFrame, query_block: Column, target_block: Column
    ) -> GroupedData:
        assigned_df = lookup_join_materialised(
            points_df, layout_df, ["region"], "inner"
        )
        assigned_df = assigned_df.withColumn("across", query_block).withColumn(
            "down", target_block
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return (
            assigned_df.toDF(*assigned_df.columns)
            .repartition(n_tasks, *_BLOCK)
            .groupBy(*_BLOCK)
        )

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _nearest_in_block(queries, candidates.sort_by("id"), n_numbers, k)

    grouped_queries = group_by_block(
        visits,
        assign_block(id_hash, n_query_blocks),
        replicate_to_blocks(n_target_blocks),
    )
    blocks = grouped_queries.cogroup(
        group_by_block(
            targets,
            replicate_to_blocks(n_query_blocks),
            assign_block(id_hash, n_target_blocks),
        )
    )
    return blocks.applyInArrow(
        search_block, "id bigint, neighbour_id bigint, squared_distance double"
    )


def _nearest_in_block(
    queries: pa.Table, candidates: pa.Table, n_numbers: int, k: int
) -> pa.Table:
    cell_lists = queries["cells"].combine_chunks()
    candidate_cells = np.asarray(candidates["cell"])
    query_idx = np.asarray(pc.list_parent_indices(cell_lists))
    probed_cells = np.asarray(cell_lists.flatten())
    queries = queries.select(["id", "vector", "reach"]).combine_chunks()
    cell_results = [_FOUND.empty_table()]
    for cell in np.intersect1d(probed_cells, candidate_cells):
        cell_queries = queries.take(query_idx[probed_cells == cell])
        cell_results.append(
            _nearest_in_cell(
                cell_queries, candidates.filter(candidate_cells == cell), n_numbers, k
            )
        )
    sort_cols = "id", "squared_distance", "neighbour_id"
    neighbours = pa.concat_tables(cell_results).sort_by(
        [(name, "ascending") for name in sort_cols]
    )
    ids = np.asarray(neighbours["id"])
    return neighbours.filter(np.arange(len(ids)) - ids.searchsorted(ids) < k)


def _nearest_in_cell(
    queries: pa.Table, candidates: pa.Table, n_numbers: int, k: int
) -> pa.Table:
    ids, candidate_ids, distance_bounds = (
        np.asarray(column)
        for column in (queries["id"], candidates["id"], queries["reach"])
    )
    vectors = to_matrix(queries["vector"])
    candidate_vectors = to_matrix(candidates["vector"])
    compute_distances = _build_distance_function(candidate_vectors, n_numbers)
    nearest_idx = np.empty((len(ids), k), int)
    distances = np.empty((len(ids), k))
    batch_size = max(_PAIRS_PER_TILE // len(candidate_ids), 1)
    for start in range(0, len(ids), batch_size):
        batch = slice(start, start + batch_size)
        tile = compute_distances(vectors[batch])
        tile[ids[batch, None] == candidate_ids] = np.inf
        row_idx = np.arange(len(tile))
        for rank in range(k):
            nearest_idx[batch, rank] = best_idx = tile.argmin(axis=1)
            distances[batch, rank] = tile[row_idx, best_idx]
            tile[row_idx, best_idx] = np.inf
    row_idx, rank = np.nonzero(distances < distance_bounds[:, None])
    return pa.table(
        {
            "id": ids[row_idx],
            "neighbour_id": candidate_ids[nearest_idx[row_idx, rank]],
            "squared_distance": distances[row_idx, rank],
        }
    )


def _build_distance_function(candidates: np.ndarray, n_numbers: int):
    """Return a function that computes squared distances to the candidates using two matrix multiplications."""
    numeric = candidates[:, :n_numbers]
    categorical = candidates[:, n_numbers:]
    categories = [np.unique(column) for column in categorical.T]
    feature_idx = np.repeat(
        np.arange(len(categories)), [len(values) for values in categories]
    )
    categories = np.concatenate([[], *categories])
    indicators = (categorical[:, feature_idx] == categories).T * np.float32(
        -MISMATCH_COST
    )
    squared_norms = (numeric**2).sum(axis=1)

    def compute_distances(queries: np.ndarray) -> np.ndarray:
        query_numeric = queries[:, :n_numbers]
        distances = query_numeric @ (-2 * numeric.T)
        distances += squared_norms
        distances += (query_numeric**2).sum(axis=1, keepdims=True)
        for row_idx in np.flatnonzero(
            (np.abs(query_numeric) > _EXACT_IN_PRODUCTS).any(axis=1)
        ):
            distances[row_idx] = ((numeric - query_numeric[row_idx]) ** 2).sum(axis=1)
        mismatch_costs = (queries[:, n_numbers + feature_idx] == categories).astype(
            np.float32
        ) @ indicators
        mismatch_costs += MISMATCH_COST * categorical.shape[1]
        distances += mismatch_costs
        return distances

    return compute_distances


def _select_top_k_neighbours(
    neighbours_df: DataFrame, n_queries: int, k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy("squared_distance", "neighbour_id")
    )
    return (
        repartition_by_row_count(neighbours_df, n_queries, "id")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .drop("rank")
    )
