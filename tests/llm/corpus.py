"""Helpers for building small synthetic corpora, plus edge-case texts that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aftercare.llm.fitting import Model
from aftercare.sources.storage import Output
from aftercare.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables and function words for three synthetic test languages.
SYLLABLES = {
    "aa": "ba ter mon sil ra ken dor ith wen lo".split(),
    "bb": "zü krä pfo schi gu ölt nach ung rix öm".split(),
    "cc": "ми ра сто ве ко ны ли до бу ша".split(),
}
FUNCTION_WORDS = {
    "aa": ("the", "of", "and"),
    "bb": ("der", "und", "mit"),
    "cc": ("и", "в", "на"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\x00 b",
    "no break here",
    "😀 𝒳 é İ ß",
    "z" * 70_000,
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(FUNCTION_WORDS[language])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0]
        for _ in range(n_words)
    ).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    edited_words = words(text)
    for i in rng.sample(range(len(edited_words)), n_edits):
        edited_words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited_words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition documents DataFrame with three sources. Ids start at 0 unless ``ids`` is given."""
    rows = [
        (
            i if ids is None else ids[i],
            text,
            "aa",
            f"s{i % 3}",
            None if text is None else len(text),
        )
        for i, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def save_and_reload[M: Model](spark: SparkSession, model: M) -> M:
    model.save(output := Output.at(spark, None, "model"))
    return model.load(output)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
