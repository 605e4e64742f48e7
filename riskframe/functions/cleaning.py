"""Expressions that convert raw values to numbers, categories or null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches "22 Years and 1 Months", with optional Unicode whitespace between tokens.
_DURATION_PATTERN = r"(?U)([0-9]+)\s*Years\s*and\s*([0-9]+)\s*Months"


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite(name: str) -> Column:
    """Cast the named column to double, replacing NaN and infinities with null."""
    # Wide plans call this hundreds of times, and a SQL expression needs only one JVM round trip.
    cast_sql = f"CAST(`{name.replace('`', '``')}` AS DOUBLE)"
    return F.expr(
        f"CASE WHEN abs({cast_sql}) < CAST('inf' AS DOUBLE) THEN {cast_sql} END"
    )


def replace_placeholder(
    text: Column, placeholder: str, replacement: str | None = None
) -> Column:
    """Replace exact matches of ``placeholder`` with ``replacement``, which defaults to null."""
    return F.when(text == placeholder, replacement).otherwise(text)


def is_duration(text: Column) -> Column:
    """Return whether the text contains a duration that ``duration_months`` can parse."""
    return text.rlike(_DURATION_PATTERN)


def duration_months(text: Column) -> Column:
    """Parse the first "Y Years and M Months" as 12 * Y + M, or return null if there is no match."""
    years, months = (
        F.regexp_extract(text, _DURATION_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return years * 12 + months
