"""Tests for the quality rules against metrics computed in plain Python."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from aftercare.llm.quality_rules import Rule, apply_rules, keep_passing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "# ", "\r\n"], [9, 5, 2, 1, 1], k=n))
        for n in range(0, 120, 3)
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, generate_text(rng, 30_000) * 2]
    results = collect_by_doc_id(apply_rules(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == compute_expected_metrics(text)


def test_each_rule_rejects_bad_text_and_accepts_clean_text(spark):
    clean_text = generate_text(random.Random(2), 200)
    # Corrupted versions of the synthetic text, keyed by the rule each should fail.
    bad_texts = {
        "length": " ".join(words(clean_text)[:19]),
        "repeated_passages": f"{clean_text} {clean_text}",
        "word_length": " ".join(word * 4 for word in words(clean_text)),
        "symbols": clean_text.replace(" ", " | "),
        "capitals": clean_text.upper(),
        "stop_words": " ".join(f"{word}x" for word in words(clean_text)),
        "doubled_words": " ".join(f"{word} {word}" for word in words(clean_text)),
        "duplicate_lines": clean_text + "\nread more" * 30,
        "line_length": clean_text.replace(" ", "\n"),
    }
    results = collect_by_doc_id(
        apply_rules(documents(spark, [*bad_texts.values(), clean_text]))
    )
    assert all(
        rule in results[doc_id].broken_rules and not results[doc_id].kept
        for doc_id, rule in enumerate(bad_texts)
    )
    assert results[len(bad_texts)].kept


def test_ratio_threshold_is_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", per="n_words", at_most=0.3)]
    assert collect_by_doc_id(
        keep_passing(
            documents(spark, ["# " * 3 + "a " * 7, "# " * 4 + "a " * 9]), rules
        )
    ).keys() == {0}


def test_preserves_extra_columns_and_duplicate_rows(spark):
    docs = documents(
        spark, [generate_text(random.Random(3), 80)] * 2 + [None], [7, 7, None]
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("kept", "document", "verdict", "odd.name")}
    )
    assert keep_passing(docs).collect() == docs.filter("doc_id = 7").collect()
    assert [(row.kept, row.document) for row in apply_rules(docs).collect()] == [
        (True, "mine")
    ] * 2 + [(False, "mine")]
    assert apply_rules(documents(spark, [])).count() == 0


def test_plan_has_no_shuffle_or_python_udf(spark, capsys):
    keep_passing(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
