"""Tests for suffix-array deduplication against a brute-force n-gram scan."""

import random

import pytest
from pyspark.sql.functions import lit

from aftercare.llm.repeated_passages import mark_repeats, remove_repeats
from aftercare.llm.suffix_array import PassageConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    words,
)


def assert_matches_brute_force(
    spark, texts: list, config: PassageConfig, suffixes_per_block: int
) -> None:
    results = collect_by_doc_id(
        mark_repeats(documents(spark, texts), config, suffixes_per_block)
    )
    seen, n = set(), config.min_words
    for doc_id, text in enumerate(texts):
        tokens, removed_positions = words(text), set()
        for i in range(len(tokens) - n + 1):
            if (ngram := tuple(tokens[i : i + n])) in seen:
                removed_positions.update(range(i, i + n))
            seen.add(ngram)
        row = results[doc_id]
        assert [
            i for span in row.removed_spans for i in range(span.start, span.end)
        ] == sorted(removed_positions)
        assert row.n_removed_words == len(removed_positions)
        assert words(row.text) == [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        assert removed_positions or row.text == text


@pytest.mark.parametrize("suffixes_per_block", [3, 10_000])
def test_finds_all_repeats_with_small_vocabulary(
    spark, like_a_cluster, suffixes_per_block
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    assert_matches_brute_force(
        spark, texts, PassageConfig(min_words=12, seed_words=3), suffixes_per_block
    )


def test_removes_only_repeats_of_at_least_min_words(spark):
    rng = random.Random(2)
    passages = [generate_text(rng, n_words) for n_words in (30, 49, 50, 51, 130)]
    long_text = generate_text(rng, 60_000)
    texts_with_repeats = [
        f"{generate_text(rng, i % 60)}\n{rng.choice(passages)} {generate_text(rng, rng.randrange(60))}"
        for i in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *texts_with_repeats,
        long_text,
        apply_random_edits(rng, long_text, 500),
        "on and " * 300,
        "again " * 200,
        passages[-1],
    ]
    assert_matches_brute_force(spark, texts, PassageConfig(), 8)


@pytest.mark.parametrize("shared_id", [None, 7])
def test_deduplicates_passage_across_texts_with_same_id(spark, shared_id):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [f"before{i} {passage} after{i}" for i in range(300)]
    results = mark_repeats(documents(spark, texts, [shared_id] * len(texts))).collect()
    assert sorted(row.n_removed_words for row in results) == [0] + [60] * 299


def test_remove_repeats_preserves_schema_and_drops_emptied_documents(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [
        passage,
        passage,
        f"é before\n{passage}\n\nafter",
        passage,
        f"last {passage} ",
        None,
        "",
    ]
    docs = documents(spark, texts, [1, 1, 2, 3, None, 4, 5])
    docs = docs.withColumns(
        {name: lit("mine") for name in ("starts", "id", "version", "document")}
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(
        (row.doc_id or 0, row.text, row.n_chars)
        for row in deduplicated_df.filter("starts = 'mine'").collect()
    ) == [
        (0, "last", 4),
        *[(1, passage, len(passage))] * 2,
        (2, "é before\nafter", 14),
        (4, None, None),
        (5, "", 0),
    ]
