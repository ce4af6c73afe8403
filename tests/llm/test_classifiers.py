"""Tests for the quality, toxicity and language models on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from aftercare.errors import DataCheckError
from aftercare.llm.fitting import sample_texts
from aftercare.llm.language import LanguageModel
from aftercare.llm.quality_classifier import QualityModel
from aftercare.llm.toxicity import ToxicityModel
from aftercare.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    save_and_reload,
    words,
)

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic insults, invented for these tests.
TOXIC_WORDS = ("gruxwit", "snorfhead", "blagpox")


def score_texts(model, spark, texts: list) -> np.ndarray:
    scored_df = save_and_reload(spark, model).score(
        documents(spark, texts).withColumn("score", lit("mine"))
    )
    return np.array(
        [row.score for row in sorted(scored_df.select("doc_id", "score").collect())]
    )


def corrupt_text(rng: random.Random, text: str) -> str:
    """Return a low-quality version of the text by uppercasing it, inserting symbols or repeating words."""
    return rng.choice(
        [
            text.upper(),
            text.replace(" ", " >> "),
            " ".join(f"{word} " * 6 for word in words(text)[:30]),
        ]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, map(str, range(300)), [None, *[1] * 100, *range(199)])
    partitionings = docs, docs.coalesce(1)
    samples = [
        sorted(sample_texts(df, df.select("doc_id"), 20, "test", 1).collect())
        for df in partitionings
    ]
    assert (
        samples[0] == samples[1] and 10 < len(samples[0]) == len(dict(samples[0])) <= 20
    )


@pytest.mark.parametrize("good_share", [0.5, 0.85])
def test_quality_model_learns_without_negative_labels(spark, good_share):
    rng = random.Random(1)
    is_good = np.array([rng.random() < good_share for _ in range(1300)])
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in is_good]
    texts = [
        text if good else corrupt_text(rng, text) for text, good in zip(texts, is_good)
    ]
    positive_ids_df = create_small_dataframe(
        spark, zip([None, *np.flatnonzero(is_good[:400]).tolist()]), "doc_id bigint"
    )
    model = QualityModel.fit(
        documents(spark, [*texts[:1000], *EDGE_CASE_TEXTS]), positive_ids_df
    )
    scores = score_texts(
        model, spark, [*texts[1000:], generate_text(rng, 50_000), *EDGE_CASE_TEXTS]
    )
    assert model.prior == pytest.approx(good_share, abs=0.06)
    assert np.mean((scores[:300] >= 0.5) == is_good[1000:]) > 0.97
    assert (
        scores[300] >= 0.5
        and scores[301] == scores[302]
        and ((0 <= scores) & (scores <= 1)).all()
    )


def test_detects_toxicity_anywhere_in_text(spark):
    rng = random.Random(2)
    is_toxic = np.array([rng.random() < 0.2 for _ in range(800)])
    texts = [
        generate_text(rng, rng.randint(10, 200))
        + f" {rng.choice(TOXIC_WORDS)}" * int(toxic)
        for toxic in is_toxic
    ]
    labels_df = create_small_dataframe(
        spark,
        [*enumerate(map(int, is_toxic[:600])), (None, 1), (3, None), (9999, 1)],
        LABELS_SCHEMA,
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    long_text = generate_text(rng, 50_000)
    scores = score_texts(
        model,
        spark,
        [
            *texts[600:],
            long_text,
            f"{long_text} {' '.join(TOXIC_WORDS).upper()}",
            *EDGE_CASE_TEXTS,
        ],
    )
    assert ((scores[:200] >= 0.5) == is_toxic[600:]).all()
    assert scores[200] < 0.5 <= scores[201] and (scores[202:] < 0.5).all()


def test_models_return_defaults_for_empty_or_single_class_training_data(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["some text", None])
    assert score_texts(
        QualityModel.fit(empty_df, empty_df), spark, ["a", None]
    ).tolist() == [0.5, 0.5]
    assert score_texts(
        ToxicityModel.fit(empty_df, create_small_dataframe(spark, [], LABELS_SCHEMA)),
        spark,
        ["a", None],
    ).tolist() == [0, 0]
    single_class_model = ToxicityModel.fit(
        docs, create_small_dataframe(spark, [(0, 1)], LABELS_SCHEMA)
    )
    assert (
        score_texts(single_class_model, spark, ["a"]).tolist() == [1]
        and single_class_model.score(empty_df).collect() == []
    )
    assert {
        row.language for row in LanguageModel.fit(empty_df).identify(docs).collect()
    } == {"und"}


def test_identifies_languages_and_rejects_low_confidence_texts(spark):
    rng = random.Random(3)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1], k=400)
    rows = [
        (i, generate_text(rng, rng.randint(8, 200), language), language)
        for i, language in enumerate(languages)
    ]
    null_rows = [(None, "x", None), (1, None, "dd")]
    train_df = create_small_dataframe(
        spark, rows[:300] + null_rows, "doc_id bigint, text string, lang string"
    )
    edge_cases = [
        None,
        "",
        "12 34 ?!",
        "qqq",
        generate_text(rng, 100) + " " + generate_text(rng, 40_000, "bb").upper(),
    ]
    docs = documents(
        spark, [*edge_cases, *(text for _, text, _ in rows[300:])]
    ).withColumn("margin", lit("mine"))
    predictions = [
        row
        for _, row in sorted(
            collect_by_doc_id(
                save_and_reload(spark, LanguageModel.fit(train_df)).identify(docs)
            ).items()
        )
    ]
    assert [row.language for row in predictions] == ["und"] * 4 + ["bb"] + languages[
        300:
    ]
    assert [row.closest_language for row in predictions[:4]] == ["und"] * 3 + ["aa"]
    assert all(0 <= row.score <= 1 and 0 <= row.margin <= 1 for row in predictions)
    with pytest.raises(DataCheckError):
        LanguageModel.fit(train_df, max_languages=2)
