"""Pack chunks of tokenised documents into training sequences with little padding.

Spark computes a histogram of chunk lengths, ``packing_plan`` turns it into layouts, and each
chunk is assigned a slot based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aftercare.errors import DataCheckError
from aftercare.llm.expressions import unwrap_documents, wrap_documents
from aftercare.llm.packing_plan import MAX_DEPTH, Layout, plan_layouts
from aftercare.llm.tokens import TOKEN_ID_DTYPE
from aftercare.operators.joins import lookup_join
from aftercare.sources.storage import Output
from aftercare.sources.tables import create_small_dataframe

TOKENS_PER_SHARD = 1_000_000

_MIN_SHARD_ROWS = 128
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint, offset bigint"


def pack_chunks(
    chunks: DataFrame,
    window: int,
    max_depth: int = MAX_DEPTH,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Add each chunk's zero-based ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    Chunks must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Their other columns are
    shuffled once. Duplicate rows each get their own slot, and empty input produces no sequences. The two
    broadcast tables (lengths and slots) are bounded by the context window, regardless of corpus size.
    """
    spark = chunks.sparkSession
    # Write to Parquet so the chunks are computed once and their lengths can be read without the token ids.
    path = Output.at(spark, None, "packing").path("pieces")
    indexed_chunks = wrap_documents(
        chunks,
        col("length").cast("bigint"),
        monotonically_increasing_id().alias("piece_no"),
    )
    indexed_chunks.write.parquet(path, compression="zstd")
    staged_chunks = spark.read.schema(indexed_chunks.schema).parquet(path)

    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(staged_chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise DataCheckError(
            f"{histogram[None]} pieces have no length from 1 to {window}"
        )
    slots = create_small_dataframe(
        spark, _slots(plan_layouts(histogram, window, max_depth)), _SLOT_SCHEMA
    )

    chunk_slots = _rank_within_length(staged_chunks, histogram, tokens_per_shard).join(
        broadcast(slots), "length"
    )
    return unwrap_documents(
        chunk_slots.filter("first_rank <= rank AND rank < end_rank"),
        sequence_id=expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=expr("offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids`` padded to ``window`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        token_ids,
        window * TOKEN_ID_DTYPE.itemsize,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    boundaries = col("pieces.doc_id").alias("doc_ids"), col("pieces.length").alias(
        "lengths"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", padded_ids.alias("ids"), *boundaries)
    )


def _slots(layouts: Iterable[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each layout entry, assigning it the next range of ranks for its chunk length."""
    next_rank, first_sequence = Counter(), 0
    for length_counts, n_sequences in layouts:
        offset = 0
        for length, per_sequence in length_counts:
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * n_sequences, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences


def _rank_within_length(
    chunks: DataFrame, histogram: dict[int, int], tokens_per_shard: int
) -> DataFrame:
    """Rank chunks from 0 within each length. Frequent lengths, such as the full window, are sharded to avoid skew."""
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_shard_rows = max(sum(histogram.values()) / n_partitions, _MIN_SHARD_ROWS)
    shard_counts = [
        (length, ceil(n / min(target_shard_rows, tokens_per_shard / length)))
        for length, n in histogram.items()
    ]
    shard_counts_df = broadcast(
        create_small_dataframe(
            chunks.sparkSession, shard_counts, "length bigint, n_shards bigint"
        )
    )
    sharded = chunks.join(shard_counts_df, "length").withColumn(
        "shard", pmod(xxhash64("piece_no"), "n_shards")
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("before"))
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "document.doc_id", "document.start", "piece_no"
    )
    ranked = sharded.withColumn("rank", row_number().over(shard_window) - 1)
    return lookup_join(ranked, shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("before") + col("rank")
    )
