"""Expressions for parsing raw string columns, and arithmetic that behaves the same with ANSI mode on or off."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode_outer,
    from_json,
    isnotnull,
    lit,
    nullif,
    try_divide,
    when,
)

from aftercare.schema import MISSING_MARKER

DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def matches(col: Column | str, pattern: str) -> Column:
    """Check whether the entire value matches the regex. Unlike ``$``, this rejects a trailing newline."""
    return as_column(col).rlike(rf"\A(?:{pattern})\z")


def is_whole_number(col: Column | str, max_digits: int = 9) -> Column:
    """Check whether the value consists of 1 to ``max_digits`` ASCII digits."""
    return matches(col, f"[0-9]{{1,{max_digits}}}")


def parse_whole_number(col: Column | str, max_digits: int = 9) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a bigint. Return null for any other value."""
    col = as_column(col)
    return when(is_whole_number(col, max_digits), col.try_cast("bigint"))


def parse_decimal(col: Column | str) -> Column:
    """Parse an unsigned number with optional decimals as a double. Return null for any other value."""
    col = as_column(col)
    return when(matches(col, DECIMAL_PATTERN), col.try_cast("double"))


def is_one_of(col: Column | str, values: Iterable[str]) -> Column:
    """Null-safe ``isin``: return false for a null value, so that a negated filter keeps the row."""
    return isnotnull(col) & as_column(col).isin(*values)


def is_missing(col: Column | str) -> Column:
    """Check whether the value is null or the missing marker."""
    return null_to_missing_marker(col) == MISSING_MARKER


def missing_marker_to_null(col: Column | str) -> Column:
    """Replace the missing marker with null."""
    return nullif(as_column(col), lit(MISSING_MARKER))


def null_to_missing_marker(col: Column | str) -> Column:
    """Replace null with the missing marker."""
    return coalesce(as_column(col), lit(MISSING_MARKER))


def fill_missing(col: Column | str, label: str) -> Column:
    """Replace both null and the missing marker with ``label``."""
    col = as_column(col)
    return when(col != MISSING_MARKER, col).otherwise(label)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. The result supports ``otherwise``."""
    (condition, value), *rest = cases
    expr = when(condition, value)
    for condition, value in rest:
        expr = expr.when(condition, value)
    return expr


def translate(col: Column | str, mapping: Mapping) -> Column:
    """Map values through a small static lookup table. Unmapped values become null."""
    col = as_column(col)
    return case_when((col == key, value) for key, value in mapping.items())


def text_array(values: Iterable[str | None]) -> Column:
    """Build a constant string array that stays a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into downstream filters."""
    return explode_outer(array(expr))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sum_where(col: Column | str, condition: Column) -> Column:
    """Sum the column over the rows that meet the condition. Return zero if there are none."""
    return coalesce(F.sum(when(condition, as_column(col))), lit(0))
