"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Groups are connected components and only need enough edges to stay connected, so no step materialises
all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated.
2. Each document that shares an LSH bucket is compared with a single *hub*, the most central
   document in its buckets. This resolves typical groups of any size with one comparison per document.
3. Buckets that still contain more than one group are split into tiles of bounded size. Each task compares
   the cross-group pairs in a tile and returns only the edges that merge two groups.

Every comparison prunes on signatures first, then verifies on the full shingle sets, which are shuffled
only when needed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from aftercare.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    map_in_chunks,
    concat_ranges,
    run_offsets,
    make_text_udf,
    align_batches_by_key,
)
from aftercare.llm.components import connected_components
from aftercare.llm.expressions import unwrap_documents, wrap_documents
from aftercare.llm.minhash import BAND_BYTES, VALUES_PER_BAND, MinHashSimilarity
from aftercare.operators.joins import (
    lookup_join,
    lookup_join_materialised,
    union_all,
    with_group_aggregates,
)
from aftercare.sources.storage import materialise

TILE_SIZE = 128
# When sizing tiles, a document counts as one unit of load per this many shingles, rounded up.
_SHINGLES_PER_LOAD = 2048
_PAIRS_PER_STEP = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    A text that is null or has no words has no shingles and matches nothing. Rows with the same id are treated
    as one document, with the matches of all their texts. A row with a null id has no component and is kept.
    ``tile_side`` only controls task size and does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary"
    sketches = materialise(
        map_in_chunks(texts, partial(_compute_signatures, similarity), schema)
    )

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = materialise(
        valid_sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("doc_id").alias("id")
        )
    )
    exact_edges = valid_sketches.select("fingerprint", "doc_id").join(
        distinct_sketches.select("fingerprint", "id"), "fingerprint"
    )
    edge_dfs = [
        exact_edges.select("doc_id", "id"),
        *_find_similar_pairs(texts, distinct_sketches, similarity, tile_side),
    ]

    roots = connected_components(
        union_all(df.toDF("left", "right") for df in edge_dfs)
    ).toDF("doc_id", "root")
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep one row per group, the one with the smallest id, and all rows with a null id. The schema is unchanged."""
    id_counts = (
        find_near_duplicate_groups(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialise(id_counts.filter("NOT kept OR count > 1"))
    rows = wrap_documents(docs, "doc_id")
    deduplicated = lookup_join_materialised(
        rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = affected_ids.filter("kept").select("doc_id")
    if repeated_ids.count():
        canonical_row = min_by("document", xxhash64(to_json("document"))).alias(
            "document"
        )
        repeated_rows = lookup_join_materialised(
            rows, repeated_ids, ["doc_id"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("doc_id").agg(canonical_row)
        )
    return unwrap_documents(deduplicated)


def _find_similar_pairs(
    texts: DataFrame, sketches: DataFrame, similarity: MinHashSimilarity, tile_side: int
) -> list[DataFrame]:
    members = materialise(_find_colliding_buckets(sketches, similarity))
    centrality = members.groupBy("id").agg(F.sum("n_members").alias("centrality"))
    candidates = materialise(sketches.drop("fingerprint").join(centrality, "id"))
    candidate_texts = _filter_by_ids(texts.toDF("id", "text"), candidates.select("id"))
    shingle_udf = make_text_udf(partial(_shingle_lists, similarity), "array<bigint>")
    shingle_sets = materialise(
        candidate_texts.select("id", shingle_udf("text").alias("shingles"))
    )

    hub_edges = materialise(
        _link_to_hubs(members, candidates, shingle_sets, similarity)
    )
    grouped = members.join(hub_edges, "id", "left").withColumn(
        "group", coalesce("hub", "id")
    )
    tiles = _tiles(
        materialise(grouped.drop("hub", "n_members")),
        candidates.drop("centrality"),
        tile_side,
    )
    filtered_tiles = materialise(
        _map_tiles(tiles, partial(_filter_candidate_rows, similarity), tiles.schema)
    )
    with_shingles = filtered_tiles.join(
        _filter_by_ids(shingle_sets, filtered_tiles.select("id")), "id"
    )
    # Materialise the edges, because a recomputed task may pick different edges to merge the same groups.
    return [
        hub_edges,
        materialise(
            _map_tiles(
                with_shingles,
                partial(_verify_candidate_pairs, similarity),
                "left long, right long",
            )
        ),
    ]


def _filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on ``ids`` to avoid shuffling texts or shingle sets that are not needed."""
    return lookup_join(rows, ids.toDF("id").distinct(), ["id"], "left_semi")


def _find_colliding_buckets(
    sketches: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return one row per member of each LSH bucket that contains more than one document."""
    band = explode(sequence(lit(0), lit(similarity.n_values // VALUES_PER_BAND - 1)))
    bucket = xxhash64(
        "band", substring("signature", col("band") * BAND_BYTES + 1, BAND_BYTES)
    )
    load = ceil(col("n_shingles") / _SHINGLES_PER_LOAD)
    entries = sketches.withColumn("band", band).select(
        bucket.alias("bucket"), "band", "id", load.alias("load")
    )
    return with_group_aggregates(
        entries, ["bucket"], "id", n_members=count("*")
    ).filter("n_members > 1")


def _link_to_hubs(
    members: DataFrame,
    candidates: DataFrame,
    shingle_sets: DataFrame,
    similarity: MinHashSimilarity,
) -> DataFrame:
    """Return an (``id``, ``hub``) edge for each document that is a near-duplicate of its hub.

    Hubs are chosen by total bucket size, because the original of many copies falls in their largest buckets.
    """
    scored_members = members.select("bucket", "id").join(
        candidates.select("id", "centrality"), "id"
    )
    scored_members = with_group_aggregates(
        scored_members, ["bucket"], "id", best=F.max(struct("centrality", "id"))
    )
    pairs = scored_members.groupBy("id").agg(F.max("best")["id"].alias("hub"))

    def join_pair_attributes(rows: DataFrame, attributes: DataFrame) -> DataFrame:
        hub_attributes = attributes.toDF(
            "hub", *[f"hub_{name}" for name in attributes.columns[1:]]
        )
        return rows.join(attributes, "id").join(hub_attributes, "hub")

    @arrow_udf("boolean")
    def passes_pruning(
        size: pa.Array, signature: pa.Array, hub_size: pa.Array, hub_signature: pa.Array
    ) -> pa.Array:
        signatures = _to_signature_matrix(pa.concat_arrays([signature, hub_signature]))
        indices = np.arange(len(size))
        return pa.array(
            np.isin(
                indices,
                similarity.credible(
                    signatures,
                    np.append(size, hub_size),
                    indices,
                    indices + len(indices),
                ),
            )
        )

    with_signatures = join_pair_attributes(
        pairs.filter("id != hub"), candidates.select("id", "n_shingles", "signature")
    )
    candidate_pairs = with_signatures.filter(
        passes_pruning("n_shingles", "signature", "hub_n_shingles", "hub_signature")
    )
    sizes = (
        F.size(array_intersect("shingles", "hub_shingles")),
        F.size("shingles"),
        F.size("hub_shingles"),
    )
    is_match = similarity.is_link(*[size.cast("bigint") for size in sizes])
    return (
        join_pair_attributes(candidate_pairs.select("id", "hub"), shingle_sets)
        .filter(is_match)
        .select("id", "hub")
    )


def _tiles(members: DataFrame, candidates: DataFrame, tile_side: int) -> DataFrame:
    """Split each bucket into tiles that cover every pair involving a member outside its largest group.

    Those members (``is_stray``) form the probe side. Each tile pairs one block of probes with one block
    of the bucket's full membership.
    """
    groups = members.groupBy("bucket", "group").agg(F.sum("load").alias("load"))
    bucket_stats = groups.groupBy("bucket").agg(
        F.max(struct("load", "group"))["group"].alias("main_group"),
        ceil((F.sum("load") - F.max("load")) / tile_side).alias("n_down"),
        ceil(F.sum("load") / tile_side).alias("n_across"),
    )
    rows = lookup_join(
        members, bucket_stats.filter("n_down > 0"), ["bucket"], "inner"
    ).join(candidates, "id")
    rows = rows.withColumn("is_stray", col("group") != col("main_group"))
    rows = rows.withColumn(
        "is_probe", explode(array_distinct(array(lit(False), "is_stray")))
    )

    def assign_blocks(n_blocks_col: str, is_partitioned: Column) -> Column:
        hashed_block = array(pmod(xxhash64("id"), n_blocks_col))
        return explode(
            when(is_partitioned, hashed_block).otherwise(
                sequence(lit(0), col(n_blocks_col) - 1)
            )
        )

    rows = rows.withColumn("down", assign_blocks("n_down", col("is_probe")))
    rows = rows.withColumn("across", assign_blocks("n_across", ~col("is_probe")))
    tile = xxhash64("bucket", "down", "across").alias("tile")
    return rows.select(
        tile, "is_probe", "is_stray", "band", "group", "id", "n_shingles", "signature"
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, align_batches_by_key(batches, "tile"))

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "is_probe")
        .mapInArrow(process_partition, schema)
    )


def _compute_signatures(
    similarity: MinHashSimilarity, docs: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = similarity.shingle_sets(docs["text"])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "signature": to_binary_array(
                similarity.signatures(shingle_sets),
                np.full(len(shingle_sets), similarity.n_values),
            ),
        }
    )


def _shingle_lists(similarity: MinHashSimilarity, texts: pa.Array) -> pa.Array:
    shingle_sets = similarity.shingle_sets(texts)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, shingle_sets))),
        np.concatenate(shingle_sets).view(np.int64),
    )


def _to_signature_matrix(column: pa.Array) -> np.ndarray:
    return flatten_bytes(column)[0].view(np.uint16).reshape(len(column), -1)


def _iter_candidate_pairs(
    similarity: MinHashSimilarity, rows: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (probe, target) row indices of pairs that pass pruning, each only in the first band it shares."""
    tile, band, group, sizes = (
        np.asarray(rows[name]) for name in ("tile", "band", "group", "n_shingles")
    )
    is_probe, outside_main_group = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("is_probe", "is_stray")
    )
    signatures = _to_signature_matrix(rows["signature"])
    band_keys = signatures.view(np.uint64)
    probes = np.flatnonzero(is_probe)
    tile_offsets = run_offsets(tile)
    tile_index = np.searchsorted(tile_offsets, probes, "right") - 1
    target_starts = tile_offsets[tile_index]
    n_targets = np.add.reduceat(~is_probe, tile_offsets[:-1], dtype=np.int64)[
        tile_index
    ]
    for start, end in pairwise(run_offsets(np.cumsum(n_targets) // _PAIRS_PER_STEP)):
        left = probes[start:end].repeat(n_targets[start:end])
        right = concat_ranges(n_targets[start:end], target_starts[start:end])
        is_canonical_pair = ~outside_main_group[right] | (group[left] < group[right])
        left = left[is_canonical_pair]
        right = right[is_canonical_pair]
        is_first_band = (band_keys[left] == band_keys[right]).argmax(axis=1) == band[
            left
        ]
        left = left[is_first_band]
        right = right[is_first_band]
        candidate_indices = similarity.credible(signatures, sizes, left, right)
        yield left[candidate_indices], right[candidate_indices]


def _filter_candidate_rows(
    similarity: MinHashSimilarity, rows: pa.RecordBatch
) -> pa.RecordBatch:
    is_candidate = np.zeros(len(rows), bool)
    for left, right in _iter_candidate_pairs(similarity, rows):
        is_candidate[left] = is_candidate[right] = True
    return rows.filter(is_candidate)


def _verify_candidate_pairs(
    similarity: MinHashSimilarity, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs whose groups are already merged."""
    group = np.asarray(rows["group"])
    sizes = np.asarray(rows["shingles"].value_lengths(), np.int64)
    shingles = np.asarray(rows["shingles"].flatten()).view(np.uint64)
    starts = sizes_to_offsets(sizes)
    merged_group = group.copy()
    for left, right in _iter_candidate_pairs(similarity, rows):
        for start, end in pairwise(run_offsets(left)):
            probe, targets = left[start], right[start:end]
            targets = targets[merged_group[targets] != merged_group[probe]]
            probe_shingles = shingles[starts[probe] : starts[probe + 1]]
            target_shingles = shingles[concat_ranges(sizes[targets], starts[targets])]
            is_shared = (
                probe_shingles.take(
                    np.searchsorted(probe_shingles, target_shingles), mode="clip"
                )
                == target_shingles
            )
            n_shared = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[targets])[:-1], dtype=np.int64
            )
            matched_groups = merged_group[
                targets[similarity.is_link(n_shared, sizes[probe], sizes[targets])]
            ]
            if len(matched_groups):
                merged_group[np.isin(merged_group, matched_groups)] = merged_group[
                    probe
                ]
    edges = np.unique(
        np.column_stack([group, merged_group])[group != merged_group], axis=0
    )
    return pa.record_batch({"left": edges[:, 0], "right": edges[:, 1]})
