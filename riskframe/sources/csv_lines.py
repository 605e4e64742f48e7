"""Line-by-line validation of raw CSV exports, for both batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, NumericType, StructType

from riskframe.functions.csv_fields import matches_numeric_format, split_fields

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that downstream filters do not recompute it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return _with_column_evaluated_once(
        lines_df, "fields", split_fields(F.col("line_text"))
    )


def _is_blank_or_header(schema: StructType) -> Column:
    return F.col("line_text").isin("", ",".join(schema.names))


def validate_lines(lines_df: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Validate the ``line_text`` of every row against ``schema``.

    Adds the typed ``record``, a ``verdict`` and, for rejected lines, the first ``reason`` that
    applies: ``quoting``, ``field_count``, ``bad_number`` (with the leftmost ``bad_column``) or
    ``missing_<key>``. Empty lines and header lines are skipped at any position in the file.
    """
    raw_values = {
        name: F.get("fields", position) for position, name in enumerate(schema.names)
    }
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    parse_errors = [
        F.when(~matches_numeric_format(raw_values[f.name], f.dataType), f.name)
        for f in numeric_fields
    ]
    checked_df = _with_fields(lines_df).withColumn(
        "bad_column", F.coalesce(*parse_errors, F.lit(None))
    )

    reason = (
        F.when(_is_blank_or_header(schema), None)
        .when(F.col("fields").isNull(), "quoting")
        .when(F.size("fields") != len(schema), "field_count")
        .when(F.col("bad_column").isNotNull(), "bad_number")
        .when(raw_values[key].isNull(), f"missing_{key}")
    )
    verdict = (
        F.when(_is_blank_or_header(schema), SKIPPED)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    typed_values = [
        raw_values[field.name].try_cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return _with_column_evaluated_once(checked_df, "reason", reason).select(
        *lines_df.columns,
        F.struct(*typed_values).alias("record"),
        "reason",
        F.when(F.col("reason") == "bad_number", F.col("bad_column")).alias(
            "bad_column"
        ),
        verdict.alias("verdict"),
    )


def get_accepted_rows(
    judged: DataFrame, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return the ``keep`` columns followed by the typed record fields of each accepted line."""
    return judged.filter(F.col("verdict") == ACCEPTED).select(*keep, "record.*")


def skipped_lines(judged: DataFrame) -> DataFrame:
    """Return the line ID and file name of each empty or header line skipped by validation."""
    return judged.filter(F.col("verdict") == SKIPPED).select("line_id", "file_name")


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    rejected_df = judged.filter(F.col("verdict") == REJECTED)
    return rejected_df.select(
        "line_id", "file_name", "line_text", "reason", "bad_column"
    )


def infer_types(values_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return ``n_missing`` and the narrowest ``inferred_type`` of the string ``value`` per group.

    Integer groups with missing values are inferred as ``double``, as are all-null groups.
    """
    value = F.col("value")
    type_rank = (
        F.when(matches_numeric_format(value, LongType()), 1)
        .when(value.isNull() | matches_numeric_format(value, DoubleType()), 2)
        .otherwise(3)
    )
    return values_df.groupBy(*group_keys).agg(
        F.count_if(value.isNull()).alias("n_missing"),
        F.element_at(F.lit(["bigint", "double", "string"]), F.max(type_rank)).alias(
            "inferred_type"
        ),
    )


def infer_file_types(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Infer the column types of each file from its well-formed data lines."""
    data_lines_df = _with_fields(lines_df.filter(~_is_blank_or_header(schema)))
    values_df = data_lines_df.filter(F.size("fields") == len(schema)).select(
        "file_name", F.posexplode("fields").alias("position", "value")
    )
    return infer_types(values_df, ["file_name", "position"]).select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        F.get(F.lit(schema.names), F.col("position")).alias("column_name"),
        "n_missing",
        "inferred_type",
    )
