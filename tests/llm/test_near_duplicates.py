"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from aftercare.llm.components import connected_components
from aftercare.llm.minhash import MinHashSimilarity
from aftercare.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from aftercare.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)


def shingles(text: str | None) -> set:
    tokens = words((text or "").encode().lower().decode())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_duplicates(texts: list) -> list[tuple]:
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def numbered(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def test_groups_match_brute_force_with_small_tiles(spark, like_a_cluster):
    rng = random.Random(1)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 70)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Few WORDS", "few\twords", "few words more", "É", "é"],
        *[numbered(0, 40), numbered(0, 31), numbered(100, 140), numbered(100, 130)],
        *[numbered(start, start + 60) for start in range(1000, 1200, 7)],
        *[apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(150)],
        *[
            f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}"
            for _ in range(60)
        ],
        *[
            long_text,
            apply_random_edits(rng, long_text, 300),
            apply_random_edits(rng, long_text, 900),
        ],
        *[generate_text(rng, 30)] * 50,
    ]
    rng.shuffle(texts)
    actual = find_near_duplicate_groups(documents(spark, texts), tile_side=8).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(texts)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    similarity = MinHashSimilarity()

    def count_candidate_pairs(shift: int) -> int:
        texts = [
            numbered(start + offset, start + offset + 144)
            for start in range(0, 300_000, 1000)
            for offset in (0, shift)
        ]
        signatures = similarity.signatures(similarity.shingle_sets(pa.array(texts)))
        left = np.arange(0, 600, 2)
        return len(similarity.credible(signatures, np.full(600, 140), left, left + 1))

    assert (count_candidate_pairs(20), count_candidate_pairs(70)) == (300, 0)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(2).sample(range(-50, 50), 100)
    edges_df = create_small_dataframe(
        spark,
        [*zip(nodes, nodes[1:]), (70, 70), (80, 81), (81, 80)],
        "left bigint, right bigint",
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(-49, 50), -50
    ) | {81: 80}


def test_high_degree_node_gets_correct_component_regardless_of_id(
    spark, like_a_cluster
):
    edges_df = spark.range(1, 3001, numPartitions=6).selectExpr(
        "id AS left", "if(id % 2 = 0, 0, 9999) AS right"
    )
    expected = {node: node % 2 for node in [*range(2, 3001), 9999]}
    assert dict(connected_components(edges_df).collect()) == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = numbered(0, 50)
    text_b = numbered(100, 150)
    docs = documents(
        spark,
        [text_a, text_a, text_a, text_b, text_b, None, None],
        [3, 3, 5, None, 8, 9, 10],
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("kept", "id", "count", "document")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (0, 3, 8, 9, 10)
    ]
