"""Read and write CSV folders in one dialect: a header, RFC 4180 quoting and ``inf`` for infinity.

Commas, quotes, backslashes, line breaks and leading or trailing spaces survive a round trip. Empty
strings, ``NA`` and ``NaN`` are all treated as missing and read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.csv_fields import present
from riskframe.operators.columns import floating_columns, unpivot_columns
from riskframe.sources.csv_lines import infer_types

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Multiline CSV files are not splittable across tasks, so limit the rows per file.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, compress: bool = False) -> None:
    """Write ``df`` as a new folder of CSV files, gzipped if ``compress`` is set."""
    inf_replacement = F.lit("Infinity"), F.lit("inf")
    float_exprs = {
        c: F.replace(F.col(c).cast("string"), *inf_replacement)
        for c in floating_columns(df)
    }
    writer = df.withColumns(float_exprs).write.options(
        **(_GZIP_OPTIONS if compress else {})
    )
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with ``schema``, or infer the schema from all rows.

    A header or value that does not match the schema fails the job. Use ``csv_lines`` to
    quarantine malformed lines instead.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    if schema is not None:
        reader = reader.schema(", ".join(f"`{name}` string" for name in schema.names))
    raw_df = reader.csv(path)
    raw_df = raw_df.select(
        [present(F.col(name)).alias(name) for name in raw_df.columns]
    )
    return raw_df.select(
        [F.col(f.name).cast(f.dataType) for f in schema or _infer_schema(raw_df)]
    )


def _infer_schema(df: DataFrame) -> StructType:
    type_rows = infer_types(unpivot_columns(df, df.columns), ["column_name"]).collect()
    types_by_column = {row.column_name: row.inferred_type for row in type_rows}
    column_defs = (
        f"`{name}` {types_by_column.get(name, 'string')}" for name in df.columns
    )
    return StructType.fromDDL(", ".join(column_defs))
