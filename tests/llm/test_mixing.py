"""Tests for source mixing against a reference water-filling implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from aftercare.llm.mixing import mix_sources, named_weights, rotating_weights
from aftercare.sources.tables import create_small_dataframe
from tests.llm.corpus import words

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes: dict) -> dict:
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        level = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if source not in capped and level * weights[source] > 3 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, level * weights[source]) for source in sizes
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    n_docs = {"hot": 900, "Z": 4, "": 30, "é": 70, "😀": 150, "￮": 45, None: 100}
    records = [
        ("w " * rng.randrange(60), source)
        for source, n in n_docs.items()
        for _ in range(n)
    ]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate([*records, (None, "hot"), (None, "wordless")])
    ]


def test_sampled_sizes_approximate_capped_targets(spark, like_a_cluster, rows):
    docs = create_small_dataframe(spark, rows, SCHEMA).withColumns(
        {name: lit("mine") for name in ("ticket", "target")}
    )
    mix = mix_sources(docs, rotating_weights([1, 2, 3]))
    draws = sorted(mix.draws.collect())
    sizes = defaultdict(int)
    sampled_sizes = Counter()
    for (_, text, source), draw in zip(rows, draws, strict=True):
        assert (
            draw.size == len(words(text))
            and draw.taken == draw.repeats * draw.size
            and draw.repeats <= 3
        )
        sizes[source] += draw.size
        sampled_sizes[source] += draw.taken
    targets = compute_expected_targets(sizes)
    assert {draw.source: draw.target for draw in draws} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )
    assert mix.documents.dtypes == docs.dtypes
    repeats = {draw.doc_id: draw.repeats for draw in draws if draw.repeats}
    assert Counter(row.doc_id for row in mix.documents.collect()) == repeats
    assert (
        sorted(
            mix_sources(
                docs.repartition(5), rotating_weights([1, 2, 3])
            ).draws.collect()
        )
        == draws
    )


def test_respects_max_epochs_when_target_size_is_unreachable(spark):
    docs = create_small_dataframe(
        spark,
        [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x"), (2, "d " * 99, "y")],
        SCHEMA,
    )
    draws = mix_sources(docs, named_weights({"x": 1}), max_epochs=2).draws.collect()
    assert sorted((draw.source, draw.target, draw.repeats) for draw in draws) == [
        ("x", 10, 2)
    ] * 3 + [("y", 0, 0)]
