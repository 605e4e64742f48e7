"""Input table definitions and readers that apply their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe import credit
from riskframe.operators.columns import require_columns
from riskframe.sources import files
from riskframe.sources.csv_files import read_csv

# Cap the micro-batch size during a backlog, which bounds how much of a hot key one task receives.
MAX_BATCH_BYTES = 16 << 30


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or folder named ``<name>.parquet`` inside a data folder."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return files.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read with the declared schema, which avoids a schema inference job."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read with the inferred schema, so missing and extra columns can be detected."""
        return spark.read.parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read as a stream with the declared schema, picking up new files as they arrive."""
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(files.join(data_dir, f"{{{self.name}}}.parquet"))


RECORDS = InputTable("credit_records", credit.RECORD_SCHEMA)
FEED = InputTable("credit_feed", credit.FEED_SCHEMA)
LABELS = InputTable("label_feed", credit.LABEL_SCHEMA)
CSV_LINES = InputTable("credit_csv_lines", credit.CSV_LINE_SCHEMA)
PREDICTIONS = InputTable("outside_predictions", credit.PREDICTION_SCHEMA)


def deduplicate_deliveries(feed_df: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming feed by delivery ID."""
    return feed_df.dropDuplicates([credit.DELIVERY])


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed from ``data_dir`` and drop duplicate deliveries."""
    return deduplicate_deliveries(FEED.read(spark, data_dir))


def read_labelled(
    spark: SparkSession, path: str, label: str, file_format: str = "parquet"
) -> DataFrame:
    """Read any Spark source, renaming its ``label`` column to ``target`` and moving it last."""
    df = (
        read_csv(spark, path)
        if file_format == "csv"
        else spark.read.load(path, file_format)
    )
    require_columns(df, [label], path)
    if label != credit.TARGET and credit.TARGET in df.columns:
        raise ValueError(
            f"{path} has a column named {credit.TARGET} besides its label {label}"
        )
    feature_columns = [name for name in df.columns if name != label]
    return df.select(*feature_columns, F.col(label).alias(credit.TARGET))
