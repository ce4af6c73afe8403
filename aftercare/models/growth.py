"""Distributed training of many forests at once: top levels from partitioned rows, then subtrees from shuffled rows.

At each top level, every row block computes histograms for the open nodes of every tree. The histograms are
shuffled by tree group (``grove_no``) and summed, and each node takes its best split. A node whose packed rows
fit in a bundle (one task's input) becomes a subtree root. Once the top levels are complete, its rows are shuffled
once to a task that grows the whole subtree. These are the two phases of Panda et al., "PLANET" (2009).
One job covers all folds and settings of a study, and the trees stay in a DataFrame rather than in one process.
Memory per task is bounded by the block or bundle size, regardless of the sample size.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aftercare.models.binning import bin_rows, learn_bins
from aftercare.models.groves import TreeGroup, RowBlock
from aftercare.models.node_rows import NodeRows, RowLayout
from aftercare.models.search_space import ForestSettings
from aftercare.models.trees import NODE_ARRAYS
from aftercare.operators.blocks import (
    to_matrix,
    replicate_to_blocks,
    cogroup_streaming,
    assign_block,
)
from aftercare.operators.joins import union_all
from aftercare.operators.resampling import ClassSizes
from aftercare.sources.storage import materialise
from aftercare.sources.tables import create_small_dataframe

MIN_BLOCKS = 4
VALUES_PER_BLOCK = 16_000_000
BYTES_PER_BUNDLE = 32_000_000
TREES_PER_GROVE = 25
LEAVES_PER_GROVE = 200_000
WALKS_PER_TASK = 200_000_000
WALKS_PER_VISIT = 4_000_000
# Each tree shuffles its own rows to its subtrees, so trees run in batches to keep only one batch's rows on disk.
WAVE_VALUES_PER_CORE = 500_000_000
MIN_WAVE_TREES = 16
TASKS_PER_CORE = 2

_STATE = "grove_no int, sample int, is_open boolean, tests binary, frontier binary, paths binary, counts binary"
_TALLIES = "grove_no int, gaps binary, tallies binary"
_TOPS = "grove_no int, sample int, tests binary, counts binary, stems binary, paths binary, bundles binary"
_BUNDLES = "grove_no int, bundle int, paths binary, lengths binary, words binary"
_BRANCHES = "grove_no int, paths binary, tests binary, counts binary"
_TREES = f"sample int, growth_no int, tree_no int, {NODE_ARRAYS}"


def grow_trees(
    rows: DataFrame,
    n_numbers: int,
    sample_sizes: Mapping[int, ClassSizes],
    forest_settings: Sequence[ForestSettings],
    seed: int,
) -> DataFrame:
    """Train on ``features``, ``y`` and ``n_copies``; materialise a row per ``sample``, ``growth_no`` and ``tree_no``."""
    bins = learn_bins(rows, n_numbers)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    max_values = max(
        sizes.total * len(bins[sample].columns)
        for sample, sizes in sample_sizes.items()
    )
    n_blocks = max(ceil(max_values / VALUES_PER_BLOCK), MIN_BLOCKS)
    groups = [
        TreeGroup(sample, growth_no, trees, settings, sizes, bins[sample], seed)
        for sample, sizes in sorted(sample_sizes.items())
        for growth_no, settings in enumerate(forest_settings)
        for trees in _tree_ranges(settings, sizes.total, n_blocks)
    ]
    blocks_df = _build_row_blocks(bin_rows(rows, bins), n_blocks)
    top_levels_df = _grow_top_levels(blocks_df, n_blocks, dict(enumerate(groups)))
    return union_all(
        [
            materialise(_grow_subtrees(blocks_df, n_blocks, batch, top_levels_df))
            for batch in _batch_tree_groups(groups, n_cores)
        ]
    )


def _grow_top_levels(
    blocks: DataFrame, n_blocks: int, groves: Mapping[int, TreeGroup]
) -> DataFrame:
    """Grow each tree group down to its subtree roots and assign those to bundles of roughly equal size."""
    spark = blocks.sparkSession
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    initial_states = [
        {"grove_no": group_id, "sample": group.sample, **_packed(group.roots())}
        for group_id, group in groves.items()
    ]
    active_df = create_small_dataframe(spark, initial_states, _STATE)
    level_dfs = []
    for depth in count():
        frontier_df = active_df.select("grove_no", "sample", "tests", "frontier")
        histograms_df = _visit_blocks(
            blocks,
            n_blocks,
            groves,
            frontier_df,
            partial(_compute_block_histograms, groves, depth),
            _TALLIES,
        )
        split_fn = partial(_split_nodes, groves, n_blocks, depth)
        level_df = materialise(
            cogroup_streaming(
                active_df, histograms_df, col("grove_no"), n_cores, split_fn, _STATE
            )
        )
        level_dfs.append(
            level_df.selectExpr(
                "grove_no",
                f"{depth} AS depth",
                "counts",
                "if(is_open, NULL, tests) AS tests",
            )
        )
        active_df = level_df.filter("is_open").drop("counts")
        if active_df.isEmpty():
            break
    grouped_levels = union_all(level_dfs).groupBy("grove_no")
    return materialise(
        grouped_levels.applyInArrow(lambda parts: _top(groves, n_blocks, parts), _TOPS)
    )


def _grow_subtrees(
    blocks: DataFrame, n_blocks: int, groves: Mapping[int, TreeGroup], tops: DataFrame
) -> DataFrame:
    """Grow the subtrees of consecutively numbered tree groups and return the completed trees."""
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    tops = tops.filter(col("grove_no").between(min(groves), max(groves)))
    first_bundles = dict(
        zip(groves, accumulate(map(_count_bundles, groves.values()), initial=0))
    )
    route_fn = partial(_route_rows_to_bundles, groves, first_bundles)
    routed_df = _visit_blocks(
        blocks, n_blocks, groves, tops.drop("counts"), route_fn, _BUNDLES
    )
    bundles = routed_df.repartitionById(TASKS_PER_CORE * n_cores, "bundle").groupBy(
        "bundle"
    )
    subtrees_df = bundles.applyInArrow(
        lambda parts: _grow_bundle(groves, parts), _BRANCHES
    )
    nodes_df = subtrees_df.unionByName(
        tops.select("grove_no", "tests", "counts"), allowMissingColumns=True
    )
    grouped_nodes = nodes_df.repartitionById(n_cores, "grove_no").groupBy("grove_no")
    return grouped_nodes.applyInArrow(
        lambda parts: _attach_subtrees(groves, parts), _TREES
    )


def _visit_blocks(
    blocks: DataFrame,
    n_blocks: int,
    groves: Mapping[int, TreeGroup],
    visits: DataFrame,
    work: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup each tree group's row in ``visits`` with every block of its sample and call ``work(block, visits)``."""
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    sample_ids = {group.sample for group in groves.values()}
    n_tasks = (
        ceil(
            sum(len(group.trees) * group.sizes.total for group in groves.values())
            / WALKS_PER_TASK
            / n_cores
        )
        * n_cores
    )
    n_replicas = ceil(max(n_tasks / len(sample_ids), n_cores) / n_blocks)
    blocks = blocks.filter(col("sample").isin(*sample_ids)).withColumn(
        "share", replicate_to_blocks(n_replicas)
    )
    visits = visits.withColumns(
        {
            "block": replicate_to_blocks(n_blocks),
            "share": assign_block(col("grove_no"), n_replicas),
        }
    )
    cogroup_key = (
        (col("sample") * n_blocks + col("block")) * n_replicas + col("share")
    ).cast("int")
    return cogroup_streaming(blocks, visits, cogroup_key, n_tasks, work, schema)


def _batch_tree_groups(
    groves: Sequence[TreeGroup], n_cores: int
) -> Iterator[dict[int, TreeGroup]]:
    """Yield batches of consecutive tree groups keyed by index, each just large enough to keep all cores busy."""
    batch, n_trees, n_values = {}, 0, 0
    for group_id, group in enumerate(groves):
        if n_trees >= MIN_WAVE_TREES and n_values >= n_cores * WAVE_VALUES_PER_CORE:
            yield batch
            batch, n_trees, n_values = {}, 0, 0
        batch[group_id] = group
        n_trees += len(group.trees)
        n_values += len(group.trees) * group.sizes.total * len(group.bins.columns)
    yield batch


def _stem_rows(grove: TreeGroup, n_blocks: int) -> int:
    """Return the row limit for a subtree root: the rows per bundle or per block, whichever is larger."""
    return grove.sizes.total // min(_count_bundles(grove, 1), n_blocks)


def _count_bundles(grove: TreeGroup, n_trees: int | None = None) -> int:
    """Return the number of bundles for the packed rows of ``n_trees`` trees (default: all trees in the group)."""
    n_bytes = (n_trees or len(grove.trees)) * grove.sizes.total * grove.bins.n_bytes
    return max(ceil(n_bytes / BYTES_PER_BUNDLE), MIN_BLOCKS)


def _tree_ranges(settings: ForestSettings, n_rows: int, n_blocks: int) -> list[range]:
    """Split the tree indices into one range per group. Larger trees and larger blocks give smaller groups."""
    max_leaves = min(2**settings.max_depth, n_rows // settings.min_leaf + 1)
    group_size = max(
        min(
            LEAVES_PER_GROVE // max_leaves,
            WALKS_PER_VISIT * n_blocks // n_rows,
            TREES_PER_GROVE,
        ),
        1,
    )
    return [
        range(settings.n_trees)[start : start + group_size]
        for start in range(0, settings.n_trees, group_size)
    ]


def _build_row_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    def serialise_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("y")
        # Column-major order compresses better and is faster to convert to bitsets and packed words.
        keys = np.asarray(block["key"]).view(np.uint64)
        values = np.asfortranarray(to_matrix(block["bins"]))
        arrays = _packed({"values": values, "y": np.asarray(block["y"]), "keys": keys})
        return pa.Table.from_pylist(
            [block.select(["sample", "block"])[:1].to_pylist()[0] | arrays]
        )

    blocks = rows.withColumn("block", assign_block(col("key"), n_blocks)).groupBy(
        "sample", "block"
    )
    return materialise(
        blocks.applyInArrow(
            serialise_block,
            "sample long, block long, values binary, y binary, keys binary",
        )
    )


def _read_block(groves: Mapping[int, TreeGroup], block: dict) -> RowBlock:
    bins = next(
        group.bins for group in groves.values() if group.sample == block["sample"]
    )
    return RowBlock(bins, *_deserialise_arrays(block, "values", "y", "keys"))


def _compute_block_histograms(
    groves: Mapping[int, TreeGroup], depth: int, block: dict, visits: Iterator[dict]
) -> Iterator[dict]:
    row_block = _read_block(groves, block)
    for state in visits:
        histogram = groves[state["grove_no"]].histogram(
            *_deserialise_arrays(state, "tests", "frontier"), depth, row_block
        )
        nonzero_cells = np.flatnonzero(histogram > 0)
        sparse_histogram = _packed(
            {
                "gaps": np.diff(nonzero_cells, prepend=0),
                "tallies": histogram[nonzero_cells],
            }
        )
        yield {"grove_no": state["grove_no"], **sparse_histogram}


def _split_nodes(
    groves: Mapping[int, TreeGroup],
    n_blocks: int,
    depth: int,
    state: dict,
    parts: Iterator[dict],
) -> Iterator[dict]:
    group, (tests, frontier, paths) = groves[state["grove_no"]], _deserialise_arrays(
        state, "tests", "frontier", "paths"
    )
    histogram = np.zeros(2 * group.cell_starts(frontier)[-1], np.int64)
    for index_deltas, cell_counts in (
        _deserialise_arrays(part, "gaps", "tallies") for part in parts
    ):
        histogram[np.cumsum(index_deltas, dtype=np.intp)] += cell_counts
    next_state = group.split(tests, frontier, paths, depth, histogram)
    n_rows = next_state["counts"].sum(axis=0)[
        next_state["frontier"][:, 0] - next_state["tests"].shape[1]
    ]
    next_state |= {
        name: next_state[name][n_rows > _stem_rows(group, n_blocks)]
        for name in ("frontier", "paths")
    }
    yield state | _packed(next_state) | {"is_open": len(next_state["paths"]) > 0}


def _top(groves: Mapping[int, TreeGroup], n_blocks: int, levels: pa.Table) -> pa.Table:
    levels = levels.sort_by("depth").to_pylist()
    group, [tests] = groves[levels[0]["grove_no"]], _deserialise_arrays(
        levels[-1], "tests"
    )
    counts = np.hstack([pickle.loads(level["counts"]) for level in levels]).astype(
        np.int64
    )
    paths = group.paths(tests)
    subtree_roots = group.stems(tests, paths, counts, _stem_rows(group, n_blocks))
    n_rows = counts.sum(axis=0)[subtree_roots]
    bundle_sizes = np.zeros(_count_bundles(group))
    bundle_ids = np.zeros(len(subtree_roots), int)
    for subtree in np.argsort(-n_rows, kind="stable"):
        bundle_ids[subtree] = bundle_sizes.argmin()
        bundle_sizes[bundle_ids[subtree]] += n_rows[subtree]
    arrays = _packed(
        {
            "tests": tests,
            "counts": counts,
            "stems": subtree_roots,
            "paths": paths[subtree_roots],
            "bundles": bundle_ids,
        }
    )
    return _single_row_table(
        {"grove_no": levels[0]["grove_no"], "sample": group.sample}, arrays
    )


def _route_rows_to_bundles(
    groves: Mapping[int, TreeGroup],
    first_bundles: Mapping[int, int],
    block: dict,
    tops: Iterator[dict],
) -> Iterator[dict]:
    row_block = _read_block(groves, block)
    for top_levels in tops:
        group_id, (tests, subtree_roots, paths, bundle_ids) = top_levels[
            "grove_no"
        ], _deserialise_arrays(top_levels, "tests", "stems", "paths", "bundles")
        if not len(subtree_roots):
            continue
        subtree_rows = groves[group_id].rows_at(
            tests,
            subtree_roots,
            int(paths.astype(np.uint32).max()).bit_length() - 1,
            row_block,
        )
        for bundle_id in np.unique(bundle_ids).tolist():
            in_bundle = np.flatnonzero(bundle_ids == bundle_id)
            arrays = _packed(
                {
                    "paths": paths[in_bundle],
                    "lengths": np.array(
                        [len(subtree_rows[subtree]) for subtree in in_bundle]
                    ),
                }
            )
            words = b"".join(subtree_rows[subtree] for subtree in in_bundle)
            yield {
                "grove_no": group_id,
                "bundle": first_bundles[group_id] + bundle_id,
                "words": words,
                **arrays,
            }


def _grow_bundle(groves: Mapping[int, TreeGroup], parts: pa.Table) -> pa.Table:
    group_id = parts["grove_no"][0].as_py()
    paths = pickle.loads(parts["paths"][0].as_py()).astype(np.uint64)
    layout = RowLayout(groves[group_id].bins)
    lengths = np.array(list(map(pickle.loads, parts["lengths"].to_pylist())), np.intp)
    rows_by_block = [
        np.split(
            np.frombuffer(words.as_buffer(), layout.kind).reshape(-1, layout.n_words),
            np.cumsum(block_lengths)[:-1],
        )
        for words, block_lengths in zip(parts["words"], lengths)
    ]
    rows = NodeRows(
        layout,
        np.concatenate(
            [part for subtree_parts in zip(*rows_by_block) for part in subtree_parts]
        ),
        lengths.sum(axis=0),
    )
    return _single_row_table(
        {"grove_no": group_id}, _packed(groves[group_id].branches(paths, rows.merged()))
    )


def _attach_subtrees(groves: Mapping[int, TreeGroup], parts: pa.Table) -> pa.Table:
    top_levels, *subtrees = sorted(
        parts.to_pylist(), key=lambda part: part["paths"] is not None
    )
    subtrees = [
        _deserialise_arrays(subtree, "paths", "tests", "counts") for subtree in subtrees
    ]
    return pa.table(
        groves[top_levels["grove_no"]].tree_columns(
            *_deserialise_arrays(top_levels, "tests", "counts"), subtrees
        )
    )


def _single_row_table(
    numbers: Mapping[str, int], arrays: Mapping[str, bytes]
) -> pa.Table:
    int_columns = {name: np.int32([value]) for name, value in numbers.items()}
    return pa.table(int_columns | {name: [payload] for name, payload in arrays.items()})


def _packed(arrays: Mapping[str, np.ndarray]) -> dict[str, bytes]:
    """Serialise non-negative integer arrays, downcasting each to the smallest dtype that holds its values."""
    return {
        name: pickle.dumps(array.astype(np.min_scalar_type(array.max(initial=0))))
        for name, array in arrays.items()
    }


def _deserialise_arrays(row: Mapping, *names: str) -> list[np.ndarray]:
    return [pickle.loads(row[name]) for name in names]
