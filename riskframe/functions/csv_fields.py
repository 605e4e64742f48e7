"""Strict RFC 4180 parsing and validation of individual CSV lines and fields.

Spark's CSV reader silently repairs malformed quoting and trims numbers. These expressions identify
the exact error instead. The regexes never backtrack, so they are safe on lines of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

MISSING_TOKENS = ("", "NA", "NaN")

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf)\z"
)


def _unquote(field: Column) -> Column:
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def present(field: Column) -> Column:
    """Return the field, or null if it is a missing-value token."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields (null if missing). Return null for malformed quoting."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        line.rlike(_LINE_PATTERN), F.transform(F.transform(fields, _unquote), present)
    )


def matches_numeric_format(field: Column, data_type: NumericType) -> Column:
    """Return whether the field is a valid ``data_type`` literal. A cast alone is too lenient."""
    if isinstance(data_type, IntegralType):
        return field.rlike(_INTEGER_PATTERN) & (
            field.isNull() | field.try_cast(data_type).isNotNull()
        )
    return field.rlike(_DECIMAL_PATTERN)
