"""Tests for sequence packing: plan invariants, solver optimality and token round trips."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from aftercare.errors import DataCheckError
from aftercare.llm.packing import assemble_sequences, pack_chunks
from aftercare.llm.packing_plan import (
    filling_combinations,
    plan_layouts,
    solve_repeat_counts,
)
from aftercare.llm.tokens import TOKEN_ID_DTYPE, WordCache, tokenize_into_chunks
from aftercare.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def validate_plan_and_get_padding(
    histogram: dict[int, int], context_length: int
) -> float:
    layouts = plan_layouts(histogram, context_length)
    packed_counts = Counter()
    for chunks, count in layouts:
        assert (
            count > 0
            and 0
            < sum(length * n_chunks for length, n_chunks in chunks)
            <= context_length
        )
        for length, n_chunks in chunks:
            packed_counts[length] += n_chunks * count
    assert packed_counts == histogram
    return 1 - sum(length * n for length, n in packed_counts.items()) / max(
        context_length * sum(count for _, count in layouts), 1
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_covers_histogram_exactly(histogram):
    validate_plan_and_get_padding(histogram, 40)


@pytest.mark.parametrize("scale", [1, 10**6])
def test_padding_is_low_for_typical_histogram(scale):
    lengths = np.random.default_rng(1).lognormal(6.4, 1, 50_000).astype(int) % 4096 + 1
    assert (
        validate_plan_and_get_padding(
            {length: n * scale for length, n in Counter(lengths.tolist()).items()}, 4096
        )
        < 0.01
    )


def test_least_squares_finds_perfect_packing_where_greedy_fails():
    assert (
        validate_plan_and_get_padding({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == 0
    )


def test_repeat_counts_satisfy_kkt_conditions():
    combinations = filling_combinations(30, 3)
    counts = np.random.default_rng(2).integers(0, 500, 31).astype(float)
    repeats = solve_repeat_counts(combinations, counts)
    design_matrix = np.array(
        [np.bincount(combination, minlength=31) for combination in combinations]
    ) * np.arange(31)
    neg_gradient = design_matrix @ (counts * np.arange(31) - repeats @ design_matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-3
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_round_trip_through_packed_sequences(spark, like_a_cluster, name):
    rng = random.Random(3)
    context_length = 64
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    regular_texts = [generate_text(rng, rng.randrange(90), "bb") for _ in range(200)]
    texts = [*EDGE_CASE_TEXTS, "It'S ΟΔΟΣ <|endoftext|>x ́a 1.5", *regular_texts]
    docs = documents(
        spark, [*texts, texts[-1]], [*range(len(texts)), len(texts) - 1]
    ).withColumn("length", lit(0))
    chunks_df = tokenize_into_chunks(docs, path, context_length, end_id=2).withColumn(
        "rank", lit("mine")
    )
    packed_df = pack_chunks(chunks_df, context_length, tokens_per_shard=1000)
    sequence_rows = assemble_sequences(packed_df, context_length).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE) for row in sequence_rows
    }

    tokens_by_doc = defaultdict(list)
    next_offsets = Counter()
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == next_offsets[chunk.sequence_id] and chunk.rank == "mine"
        next_offsets[chunk.sequence_id] += chunk.length
        tokens_by_doc[chunk.doc_id] += enumerate(
            sequences[chunk.sequence_id][chunk.offset :][: chunk.length], chunk.start
        )
    assert sorted(sequences) == list(range(len(next_offsets))) and {
        len(ids) for ids in sequences.values()
    } == {context_length}
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for doc_id, encoding in enumerate(encodings):
        n_rows = 2 if doc_id == len(texts) - 1 else 1
        assert sorted(tokens_by_doc[doc_id]) == sorted(
            list(enumerate([*encoding.ids, 2])) * n_rows
        )


def test_undersized_word_cache_matches_tokenizer():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    rng = random.Random(4)
    cache = WordCache(tokenizer, slot_bits=4, max_ids=500)
    fragments = [
        *"aZs'.,!?<=1 \n\x1f\x00éΣİ😀",
        "\u0301",
        "\u0338",
        "\u00a0",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30)))
            for _ in range(rng.randint(1, 9))
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = cache(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_rejects_chunk_longer_than_context_length(spark):
    with pytest.raises(DataCheckError):
        pack_chunks(
            create_small_dataframe(
                spark, [(1, 0, 65)], "doc_id bigint, start bigint, length bigint"
            ),
            64,
        )
