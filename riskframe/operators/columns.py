"""Column selection by type or feature tier, and unpivot helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskframe.functions.cleaning import is_finite
from riskframe.workspace import create_local_dataframe

NUMERICAL = "numerical"
CATEGORICAL = "categorical"


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the needed columns: {', '.join(missing)}")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return _columns_of_type(df, (NumericType,), exclude)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the floating-point columns, which can hold NaN and infinities, in schema order."""
    return _columns_of_type(df, (DoubleType, FloatType), ())


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return _columns_of_type(df, (StringType,), exclude)


def _columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Sequence[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in exclude
    ]


def column_kind(df: DataFrame, name: str) -> str:
    """Classify a column as numerical or categorical based on its data type."""
    return (
        NUMERICAL if isinstance(df.schema[name].dataType, NumericType) else CATEGORICAL
    )


@dataclass(frozen=True)
class Feature:
    name: str
    tier: str
    kind: str


@dataclass(frozen=True)
class FeatureCatalog:
    """A tiered feature list, resolved against a table's schema."""

    features: tuple[Feature, ...]

    @classmethod
    def resolve(
        cls, df: DataFrame, tiers: Mapping[str, Sequence[str]], strict: bool = True
    ) -> FeatureCatalog:
        """Build a catalog in tier order. Raise on missing columns if ``strict``, else skip them."""
        requested = [(name, tier) for tier, names in tiers.items() for name in names]
        if strict:
            require_columns(df, [name for name, _ in requested], "the feature table")
        available = [(name, tier) for name, tier in requested if name in df.columns]
        return cls(
            tuple(
                Feature(name, tier, column_kind(df, name)) for name, tier in available
            )
        )

    def without(self, name: str) -> FeatureCatalog:
        """Return a copy of the catalog excluding one column, such as the label."""
        return FeatureCatalog(
            tuple(feature for feature in self.features if feature.name != name)
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def numerical(self) -> list[str]:
        return [feature.name for feature in self.features if feature.kind == NUMERICAL]

    @property
    def categorical(self) -> list[str]:
        return [
            feature.name for feature in self.features if feature.kind == CATEGORICAL
        ]


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``keep``, ``column_name`` and ``value`` so that one job covers all columns."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast ``columns`` to double and unpivot them with ``unpivot_columns``."""
    to_cast = [
        name
        for name, data_type in df.dtypes
        if name in columns and data_type != "double"
    ]
    cast_df = df.withColumns({name: F.col(name).cast("double") for name in to_cast})
    return unpivot_columns(cast_df, columns, keep)


def unpivot_finite(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``unpivot_numeric`` and drop null, NaN and infinite values."""
    return unpivot_numeric(df, columns, keep).filter(is_finite(F.col("value")))


def fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add rows for columns missing from ``stats_df``, with 0 for ``counts`` and null elsewhere."""
    names_df = create_local_dataframe(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, list(counts))
