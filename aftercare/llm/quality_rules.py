"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

The job is a scan with no shuffle and no Python. Its cost per text is linear, but for a sort in
those texts that repeat a passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from aftercare.llm.expressions import (
    let,
    unwrap_documents,
    with_struct_fields,
    wrap_documents,
)
from aftercare.llm.text import WORD_PATTERN, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have in is it not of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans de du en est et il la le les pas pour que qui sur un une "
    "con del el es las lo los no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a ``measure``, or on its ratio to the measure ``per``."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, measures: Column) -> Column:
        """Compare in whole numbers, so that a ratio on its bound passes and zero is never divided by."""
        amount = measures[self.measure]
        unit = measures[self.per] if self.per else 1

        def excess(bound: float) -> Column:
            numerator, denominator = Fraction(str(bound)).as_integer_ratio()
            return amount * denominator - unit * numerator

        too_low = lit(False) if self.at_least is None else excess(self.at_least) < 0
        return too_low if self.at_most is None else too_low | (excess(self.at_most) > 0)


BASE_RULES = (
    Rule("length", "n_words", at_least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.3),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("doubled_words", "n_doubled_words", per="n_words", at_most=0.3),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("line_length", "n_words", per="n_lines", at_least=3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's measures, the names of its ``broken_rules``, and ``kept`` if there are none.

    The measures are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``,
    ``n_stop_words``, ``n_doubled_words`` (equal to the word before), ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (inside a run of ``REPEAT_WINDOW``
    words that the text has more than once). A null text measures like an empty one: all zeros.
    Rows are judged one by one, so repeated rows get equal verdicts.
    """
    return with_struct_fields(docs, _verdict(col("text"), rules, stop_words))


def keep_passing(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that break no rule, with their columns unchanged."""
    verdict = explode(array(_verdict(col("text"), rules, stop_words)))
    return unwrap_documents(
        wrap_documents(docs, verdict.alias("verdict")).filter("verdict.kept")
    )


def _verdict(text: Column, rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    def judged(measures: Column) -> Column:
        broken = array_compact(
            array(*[when(rule.is_broken(measures), rule.name) for rule in rules])
        )
        return measures.withField(
            "broken_rules", broken.cast("array<string>")
        ).withField("kept", size(broken) == 0)

    return let(_compute_text_measures(coalesce(text, lit("")), stop_words), judged)


def _compute_text_measures(text: Column, stop_words: Sequence[str]) -> Column:
    def measured(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_doubled_words": size(
                F.filter(words, lambda word, at: word == get(words, at - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(worded_lines, lambda lines: measured(words, lines)),
    )


def _window_hashes(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return transform(
        first_words, lambda _, at: xxhash64(F.slice(words, at + 1, REPEAT_WINDOW))
    )


def _count_repeated_words(hashes: Column) -> Column:
    def repeated_starts(windows: Column) -> Column:
        def has_equal_neighbour(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                get(windows, at - 1)["hash"], get(windows, at + 1)["hash"]
            )

        return sort_array(F.filter(windows, has_equal_neighbour)["start"])

    def covered(starts: Column) -> Column:
        # Each window adds the words that the one before it has not covered.
        added = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, n_words: total + n_words)

    by_hash = sort_array(
        transform(
            hashes, lambda value, at: struct(value.alias("hash"), at.alias("start"))
        )
    )
    all_differ = size(array_distinct(hashes)) == size(hashes)
    return when(all_differ, 0).otherwise(let(let(by_hash, repeated_starts), covered))
