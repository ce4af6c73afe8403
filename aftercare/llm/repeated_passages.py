"""Deduplicate repeated passages using a sparse suffix array.

1. Count the seeds of all texts (see ``suffix_array``). A seed that occurs only once cannot be part of a repeat.
2. Shuffle the remaining seeds with their context words, then sort and compare those suffixes in each task.
3. Salt very frequent seeds across several blocks to limit skew. An aggregation then compares the first
   occurrence of each distinct window in each block, so duplicates across blocks are still found.
4. Merge the repeated spans per document and remove them from its text.

Words are compared by hash: 64 bits for a seed, and 32 bits for each context word.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from aftercare.functions.randomness import mix_bits
from aftercare.llm.batches import (
    to_binary_array,
    is_run_start,
    map_in_chunks,
    iter_chunk_slices,
    concat_ranges,
    align_batches_by_key,
)
from aftercare.llm.expressions import id_nulls_last, unwrap_documents, wrap_documents
from aftercare.llm.suffix_array import Contexts, PassageConfig, Seeds, classify_windows
from aftercare.llm.text import Words
from aftercare.operators.joins import lookup_join, with_group_aggregates
from aftercare.sources.storage import materialise

SUFFIXES_PER_BLOCK = 128

_DOCUMENT_KEY = ("id", "version")
_SEED_COUNT_SCHEMA = "seed long, owner long, n int"
_SUFFIX_SCHEMA = "seed long, part int, is_split boolean, id long, version long, position int, left binary, right binary"
_MATCH_SCHEMA = "id long, version long, start int, end int, seed long, window long"


def mark_repeats(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    suffixes_per_block: int = SUFFIXES_PER_BLOCK,
) -> DataFrame:
    """Remove repeated passages from ``text``, and add ``removed_spans`` and ``n_removed_words``.

    A word is removed if it is in a window of ``passages.min_words`` words that also starts earlier, either
    in a document with a smaller id or in the same document, so the first occurrence is kept. Matching is
    case-sensitive and ignores the whitespace between words. Each span has zero-based word offsets
    ``start`` (inclusive) and ``end`` (exclusive).

    Every row is returned. Null text stays null, and a fully duplicated text becomes empty. Null ids
    rank last. Rows with the same id and text are treated as one document and get the same result.
    ``suffixes_per_block`` only affects task size.
    """
    stripped = _strip_repeated_spans(docs, passages, suffixes_per_block)
    spans = arrays_zip(col("starts").alias("start"), col("ends").alias("end"))
    n_words = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return unwrap_documents(
        stripped,
        text=col("text"),
        removed_spans=coalesce(spans, array()),
        n_removed_words=zeroifnull(n_words),
    )


def remove_repeats(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove passages as ``mark_repeats`` does, but keep the input columns and drop fully duplicated documents.

    If there is an ``n_chars`` column, it is recomputed for texts that change.
    """
    is_unchanged = col("starts").isNull()
    stripped = _strip_repeated_spans(docs, passages, SUFFIXES_PER_BLOCK).filter(
        is_unchanged | (col("text") != "")
    )
    updated_cols = {"text": col("text")}
    if dtype := dict(docs.dtypes).get("n_chars"):
        updated_cols["n_chars"] = when(is_unchanged, col("document.n_chars")).otherwise(
            length("text").try_cast(dtype)
        )
    return unwrap_documents(stripped, **updated_cols)


def _strip_repeated_spans(
    docs: DataFrame, passages: PassageConfig, suffixes_per_block: int
) -> DataFrame:
    """Return each ``document`` with the ``starts`` and ``ends`` of its repeated spans (null if none) and its new ``text``."""
    key_cols = id_nulls_last().alias("id"), xxhash64("text").alias("version")
    suffixes = _build_shared_seed_suffixes(
        docs.select(*key_cols, "text"), passages, suffixes_per_block
    )
    docs_with_spans = lookup_join(
        wrap_documents(docs, *key_cols),
        _merge_spans(_find_repeated_spans(suffixes, passages)),
        _DOCUMENT_KEY,
    )
    # Marked non-deterministic only so that a filter on the new text does not evaluate the UDF a second time.
    remove_spans_udf = arrow_udf(_remove_spans, "string").asNondeterministic()
    affected_text = when(col("starts").isNotNull(), col("document.text"))
    return docs_with_spans.withColumn(
        "text",
        coalesce(remove_spans_udf(affected_text, "starts", "ends"), "document.text"),
    )


def _build_shared_seed_suffixes(
    texts: DataFrame, passages: PassageConfig, suffixes_per_block: int
) -> DataFrame:
    # Group seeds by text as well as id: any number of different texts may share an id or have a null id.
    texts = texts.withColumn("owner", xxhash64(*_DOCUMENT_KEY))
    counts = map_in_chunks(
        texts.select("owner", "text"),
        partial(_count_seeds, passages),
        _SEED_COUNT_SCHEMA,
    )
    counts = materialise(counts)
    shared_seeds = with_group_aggregates(
        counts, ["seed"], "owner", total=F.sum("n")
    ).filter("total > 1")
    n_parts = ceil(col("total") / suffixes_per_block).cast("int").alias("n_parts")
    seeds_by_doc = shared_seeds.groupBy("owner").agg(
        collect_set(struct("seed", n_parts)).alias("wanted")
    )
    texts_with_seeds = lookup_join(
        texts,
        seeds_by_doc.select("owner", "wanted.seed", "wanted.n_parts"),
        ["owner"],
        "inner",
    )

    def extract_partition_suffixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in _deduplicate_batches(batches):
            yield from (
                _extract_suffixes(passages, docs[chunk_slice])
                for chunk_slice in iter_chunk_slices(docs["text"])
            )

    return texts_with_seeds.mapInArrow(extract_partition_suffixes, _SUFFIX_SCHEMA)


def _find_repeated_spans(suffixes: DataFrame, passages: PassageConfig) -> DataFrame:
    def compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_by_key(batches, "block"):
            yield from _compare_suffixes(passages, batch)

    blocks = suffixes.withColumn("block", xxhash64("seed", "part")).drop("part")
    matches = materialise(
        blocks.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(compare_blocks, _MATCH_SCHEMA)
    )

    location = struct(*_DOCUMENT_KEY, "start")
    candidates = matches.filter("window IS NOT NULL")
    candidates_with_first = with_group_aggregates(
        candidates, ["seed", "window"], location, first=F.min(location), n=count("*")
    )
    cross_block_duplicates = candidates_with_first.filter("n > 1").filter(
        location > col("first")
    )
    span_cols = *_DOCUMENT_KEY, "start", "end"
    return (
        matches.filter("window IS NULL")
        .select(*span_cols)
        .union(cross_block_duplicates.select(*span_cols))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into disjoint ``starts`` and ``ends`` by sorting both and finding gaps between neighbours."""
    starts = col("all_starts")
    ends = col("all_ends")
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list("start")).alias("all_starts"),
        sort_array(collect_list("end")).alias("all_ends"),
    )
    return spans_by_doc.select(
        *_DOCUMENT_KEY,
        F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        ).alias("starts"),
        F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        ).alias("ends"),
    )


def _count_seeds(passages: PassageConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    seeds = Seeds(docs["text"], passages)
    order = np.lexsort([seeds.hash, seeds.owner])
    starts = np.flatnonzero(
        is_run_start(seeds.hash[order]) | is_run_start(seeds.owner[order])
    )
    first_indices = order[starts]
    counts = np.diff(starts, append=len(order)).astype(np.int32)
    return pa.record_batch(
        {
            "seed": seeds.hash[first_indices],
            "owner": docs["owner"].take(seeds.owner[first_indices]),
            "n": counts,
        }
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate documents within a partition, since all copies would be shuffled to the same blocks."""
    first_seen: dict[tuple[int, int], tuple[int, int]] = {}
    for batch_idx, docs in enumerate(batches):
        keys = enumerate(zip(*(docs[name].to_pylist() for name in _DOCUMENT_KEY)))
        yield docs.filter(
            np.array(
                [
                    first_seen.setdefault(key, (batch_idx, i)) == (batch_idx, i)
                    for i, key in keys
                ]
            )
        )


def _extract_suffixes(passages: PassageConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per occurrence of a shared seed, with the left and right context words its windows cover."""
    seeds = Seeds(docs["text"], passages)
    shared_hashes = np.asarray(docs["seed"].flatten())
    order = np.argsort(shared_hashes)
    lookup_indices = order.take(
        np.searchsorted(shared_hashes, seeds.hash, sorter=order), mode="clip"
    )
    matched = np.flatnonzero(shared_hashes[lookup_indices] == seeds.hash)
    n_parts = np.asarray(docs["n_parts"].flatten())[lookup_indices[matched]]

    word_hashes = seeds.word_hashes.astype(np.uint32)
    word_indices = seeds.word_no[matched]
    doc_indices = seeds.owner[matched]
    n_left = seeds.n_left[matched]
    n_right = seeds.n_right[matched]
    position = seeds.position[matched]
    ids = np.asarray(docs["id"])[doc_indices]
    versions = np.asarray(docs["version"])[doc_indices]
    return pa.record_batch(
        {
            "seed": seeds.hash[matched],
            "part": (
                mix_bits((ids + versions + position).view(np.uint64)).view(np.int64)
                % n_parts
            ).astype(np.int32),
            "is_split": n_parts > 1,
            "id": ids,
            "version": versions,
            "position": position.astype(np.int32),
            "left": to_binary_array(
                word_hashes[-concat_ranges(n_left, 1 - word_indices)], n_left
            ),
            "right": to_binary_array(
                word_hashes[concat_ranges(n_right, word_indices + passages.seed_words)],
                n_right,
            ),
        }
    )


def _compare_suffixes(
    passages: PassageConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within their block, then the windows of salted seeds that need a cross-block comparison."""
    blocks, ids, versions, positions = (
        np.asarray(batch[name]) for name in ("block", *_DOCUMENT_KEY, "position")
    )
    corpus_order = np.lexsort([positions, versions, ids])
    is_new_location = np.any(
        [is_run_start(key[corpus_order]) for key in (positions, versions, ids)], axis=0
    )
    left = Contexts(batch["left"], passages.reach)
    right = Contexts(batch["right"], passages.reach)
    is_first, is_repeat = classify_windows(
        blocks, corpus_order[is_new_location], left, right, passages.reach
    )

    def build_matches(
        rows: np.ndarray,
        max_left: np.ndarray,
        min_left: np.ndarray,
        seed_hashes,
        window_hashes,
    ) -> pa.RecordBatch:
        start = positions[rows] - max_left
        end = positions[rows] - min_left + passages.min_words
        span = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
        return pa.record_batch(
            {
                "id": ids[rows],
                "version": versions[rows],
                **span,
                "seed": seed_hashes,
                "window": window_hashes,
            }
        )

    # All windows of a seed overlap at the seed, so the repeated ones form a single span.
    repeat_rows = np.flatnonzero(is_repeat.any(axis=1))
    nulls = pa.nulls(len(repeat_rows), pa.int64())
    yield build_matches(
        repeat_rows,
        passages.reach - is_repeat[repeat_rows, ::-1].argmax(axis=1),
        is_repeat[repeat_rows].argmax(axis=1),
        nulls,
        nulls,
    )

    salted_rows = np.flatnonzero(
        batch["is_split"].to_numpy(zero_copy_only=False) & is_first.any(axis=1)
    )
    indices, n_left = np.nonzero(is_first[salted_rows])
    window_hashes = (
        left.prefix_hashes(salted_rows, 0)[indices, n_left]
        + right.prefix_hashes(salted_rows, 1)[indices, passages.reach - n_left]
    )
    yield build_matches(
        salted_rows[indices],
        n_left,
        n_left,
        batch["seed"].take(salted_rows[indices]),
        window_hashes.view(np.int64),
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace. A span at the end of the text also loses its leading whitespace."""
    results: list[bytes | None] = [None] * len(texts)
    starts = starts.to_pylist()
    ends = ends.to_pylist()
    for chunk_slice in iter_chunk_slices(texts):
        words = Words(texts[chunk_slice])
        data = words.data.tobytes()
        for text_idx in np.flatnonzero(words.counts):
            row, (text_start, text_end) = (
                chunk_slice.start + text_idx,
                words.text_bounds[text_idx : text_idx + 2],
            )
            word_starts = np.append(
                words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]],
                text_end,
            )
            retained_ranges = zip(
                [text_start, *word_starts[ends[row]]],
                [*word_starts[starts[row]], text_end],
            )
            cleaned_text = b"".join(data[start:end] for start, end in retained_ranges)
            results[row] = (
                cleaned_text.rstrip()
                if ends[row][-1] == words.counts[text_idx]
                else cleaned_text
            )
    return pa.array(results, pa.binary()).view(pa.string())
