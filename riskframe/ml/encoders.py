"""Numeric scaling, categorical encoding and feature vector assembly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.cleaning import finite
from riskframe.ml.stages import FittedStage, Stage
from riskframe.operators.categories import category_counts
from riskframe.operators.columns import unpivot_finite
from riskframe.operators.joins import lookup_join
from riskframe.operators.running import with_running_totals
from riskframe.workspace import collect_if_small, create_local_dataframe, materialize

FEATURES = "features"

_CODES_SCHEMA = "column_name string, category string, code int"
_ENTRY_TYPE = "struct<slot_no: int, slot_name: string, slot_value: double>"


@dataclass(eq=False)
class Standardiser(Stage):
    """Computes each column's mean and population standard deviation, using 1 for a zero deviation.

    The fitted model outputs ``missing`` for missing values and for columns that had no finite
    training values.
    """

    columns: Sequence[str]
    missing: float | None = None

    def _fit(self, dataset: DataFrame) -> StandardiserModel:
        is_constant = F.min("value") == F.max("value")
        moments = (
            unpivot_finite(dataset, self.columns)
            .groupBy("column_name")
            .agg(
                F.when(is_constant, F.min("value")).otherwise(F.avg("value")),
                F.when(is_constant | (F.stddev_pop("value") == 0), 1.0).otherwise(
                    F.stddev_pop("value")
                ),
            )
        )
        means = dict.fromkeys(self.columns)
        stddevs = dict.fromkeys(self.columns, 1.0)
        for name, mean, stddev in moments.collect():
            means[name], stddevs[name] = mean, stddev
        return StandardiserModel(means, stddevs, self.missing)


@dataclass(eq=False)
class StandardiserModel(FittedStage):
    """Scales each column to (value - mean) / standard deviation."""

    means: dict[str, float | None]
    deviations: dict[str, float]
    missing: float | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({name: self._scaled(name) for name in self.means})

    def _scaled(self, name: str) -> Column:
        centred = finite(name) - self.means[name]
        return F.coalesce(centred / self.deviations[name], F.lit(self.missing))


def _collect_sorted_categories(categories_df: DataFrame) -> dict[str, list[str]] | None:
    """Collect each column's categories in code point order, or return ``None`` if too many."""
    table = collect_if_small(categories_df)
    if table is None:
        return None
    pairs = sorted(zip(*table.to_pydict().values(), strict=True))
    return {
        name: [value for _, value in group]
        for name, group in groupby(pairs, lambda p: p[0])
    }


@dataclass(eq=False)
class OrdinalEncoder(Stage):
    """Indexes each column's training categories from 0 in code point order, at any cardinality.

    ``key`` identifies rows and is used to salt joins on skewed categories.
    """

    columns: Sequence[str]
    key: str

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        categories_df = category_counts(dataset, self.columns).drop("n_rows")
        local_categories = _collect_sorted_categories(categories_df)
        if local_categories is None:
            ranked = with_running_totals(
                categories_df, ["column_name"], "category", {"code": F.lit(1)}
            )
            code = (F.col("code") - 1).cast("int").alias("code")
            codes = materialize(ranked.select(*categories_df.columns, code), "codes")
            counts = dict(codes.groupBy("column_name").count().collect())
        else:
            codes = create_local_dataframe(
                dataset.sparkSession,
                [
                    (name, value, code)
                    for name in local_categories
                    for code, value in enumerate(local_categories[name])
                ],
                _CODES_SCHEMA,
            )
            counts = {name: len(local_categories[name]) for name in local_categories}
        return OrdinalEncoderModel(
            {name: counts.get(name, 0) for name in self.columns}, self.key, codes
        )


@dataclass(eq=False)
class OrdinalEncoderModel(FittedStage):
    """Replaces categories with their codes. Unseen categories map to -1, and nulls stay null."""

    n_categories: dict[str, int]
    key: str
    codes: DataFrame

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``_code_<name>`` for each encoded column, with null for null or unseen categories."""
        for name in self.n_categories:
            codes = self.codes.filter(F.col("column_name") == name)
            codes = codes.select(
                F.col("category").alias(name),
                F.col("code").alias(_code_column_name(name)),
            )
            df = lookup_join(df, codes, [name], self.key, "left")
        return df

    def _transform(self, dataset: DataFrame) -> DataFrame:
        codes = {
            name: F.when(
                F.isnotnull(name), F.coalesce(_code_column_name(name), F.lit(-1))
            )
            for name in self.n_categories
        }
        return self.with_codes(dataset).withColumns(codes).select(dataset.columns)


def _code_column_name(column: str) -> str:
    return f"_code_{column}"


@dataclass(eq=False)
class DesignMatrix(Stage):
    """Assembles numeric columns and one-hot indicators into a ``features`` vector with named slots.

    Every training category gets an indicator, in code point order and with none dropped. Vectors
    are sparse when that saves space, so row size does not grow with the number of categories.
    See ``OrdinalEncoder`` for ``key``.
    """

    numerical: Sequence[str] = ()
    categorical: Sequence[str] = ()
    numbers_first: bool = True
    number_prefix: str = "numerical__"
    category_prefix: str = "categorical__"
    key: str = "id"

    def _fit(self, dataset: DataFrame) -> DesignMatrixModel:
        if self.categorical:
            encoder = OrdinalEncoder(self.categorical, self.key).fit(dataset)
        else:
            encoder = OrdinalEncoderModel(
                {},
                self.key,
                create_local_dataframe(dataset.sparkSession, [], _CODES_SCHEMA),
            )
        prefixes = self.number_prefix, self.category_prefix
        return DesignMatrixModel(
            list(self.numerical), encoder, self.numbers_first, *prefixes
        )


@dataclass(eq=False)
class DesignMatrixModel(FittedStage):
    """Adds the ``features`` vector. Null and unseen categories are encoded as all zeros."""

    numerical: list[str]
    coder: OrdinalEncoderModel
    numbers_first: bool
    number_prefix: str
    category_prefix: str

    @property
    def width(self) -> int:
        return len(self.numerical) + sum(self.coder.n_categories.values())

    @property
    def slot_names(self) -> list[str]:
        """The feature names, in vector order."""
        columns = list(self.coder.n_categories)
        codes = sorted(
            self.coder.codes.collect(), key=lambda row: (columns.index(row[0]), row[2])
        )
        numeric = [self.number_prefix + name for name in self.numerical]
        indicators = [
            f"{self.category_prefix}{name}_{category}" for name, category, _ in codes
        ]
        return self._in_order(numeric, indicators)

    def entries(
        self, df: DataFrame, key: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the features in long format: one row per numeric value or non-zero indicator."""
        numeric = [
            (1, F.lit(0), F.lit(self.number_prefix + name), F.col(name))
            for name in self.numerical
        ]
        indicators = [
            (
                count,
                F.col(_code_column_name(name)),
                F.concat(F.lit(f"{self.category_prefix}{name}_"), name),
                F.lit(1),
            )
            for name, count in self.coder.n_categories.items()
        ]
        widths, indices, names, values = zip(
            *self._in_order(numeric, indicators), strict=True
        )
        offsets = [0, *accumulate(widths[:-1])]
        entry_structs = [
            F.struct(offset + index, name, value).cast(_ENTRY_TYPE)
            for offset, index, name, value in zip(
                offsets, indices, names, values, strict=True
            )
        ]
        exploded = self.coder.with_codes(df).select(
            key, F.inline(F.array(*entry_structs)), *keep_cols
        )
        return exploded.filter(F.isnotnull("slot_no"))

    def _in_order(self, numeric: list, indicators: list) -> list:
        return numeric + indicators if self.numbers_first else indicators + numeric

    def _transform(self, dataset: DataFrame) -> DataFrame:
        counts = {
            _code_column_name(name): n
            for name, n in self.coder.n_categories.items()
            if n
        }
        df = self.coder.with_codes(dataset)
        indicator_cols = [f"{code_col}_set" for code_col in counts]
        for code_col, count in counts.items():
            # Map null and unseen values to an extra code, whose indicator is removed by dropLast.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
            df = df.fillna({code_col: count}).withMetadata(code_col, metadata)
        if counts:
            encoder = OneHotEncoder(
                inputCols=list(counts), outputCols=indicator_cols, dropLast=True
            )
            df = encoder.fit(df).transform(df)
        input_cols = self._in_order(self.numerical, indicator_cols)
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="_vector", handleInvalid="keep"
        )
        assembled = assembler.transform(df).withColumn(FEATURES, F.col("_vector"))
        return assembled.select(*dataset.drop(FEATURES).columns, FEATURES)
