"""Missing value imputation using column statistics, group values or k-nearest neighbours."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskframe.functions.cleaning import finite
from riskframe.ml.stages import FittedStage, Stage
from riskframe.neighbours import EXACT_REACH, NeighbourIndex, scan
from riskframe.neighbours.index import request_digest
from riskframe.operators.categories import compute_modes
from riskframe.operators.columns import unpivot_finite, numeric_columns, text_columns
from riskframe.operators.group_values import (
    most_frequent_value,
    first_value,
    count_group_values,
)
from riskframe.operators.joins import lookup_join
from riskframe.operators.quantiles import compute_quantiles
from riskframe.session import map_concurrently
from riskframe.workspace import (
    fits_broadcast,
    create_local_dataframe,
    materialize,
    materialize_with_cleanup,
    side_table,
)

MEDIAN = "median"
MEAN = "mean"
MOST_FREQUENT = "most_frequent"

# Target fraction of missing values that need a fallback search after the one shared across folds.
SHORT_SHARE = 1e-3


@dataclass(eq=False)
class TableImputer(Stage):
    """Computes one fill value per column: the median, the mean or the most frequent string.

    Medians are exact unless ``rank_error`` is set. Ties resolve to the smallest string, and a
    string column with no observed values uses ``fallback_text``.
    """

    strategies: Mapping[str, str]
    rank_error: float | None = None
    fallback_text: str | None = None

    @classmethod
    def by_type(
        cls, rows: DataFrame, columns: Sequence[str], **settings: Any
    ) -> TableImputer:
        """Create an imputer using the median for numeric ``columns`` and the mode for strings."""
        strategies = dict.fromkeys(numeric_columns(rows), MEDIAN)
        strategies |= dict.fromkeys(text_columns(rows), MOST_FREQUENT)
        invalid_columns = [name for name in columns if name not in strategies]
        if invalid_columns:
            raise ValueError(
                f"no numeric or text column is called {', '.join(invalid_columns)}"
            )
        return cls({name: strategies[name] for name in columns}, **settings)

    def _fit(self, dataset: DataFrame) -> TableImputerModel:
        fill_values = {
            name: self.fallback_text if strategy == MOST_FREQUENT else None
            for name, strategy in self.strategies.items()
        }
        n_values = dict.fromkeys(fill_values, 0)
        for column_stats in map_concurrently(
            dataset.sparkSession,
            lambda strategy: self._learn(dataset, strategy).collect(),
            set(self.strategies.values()),
        ):
            for name, count, fill_value in column_stats:
                fill_values[name], n_values[name] = fill_value, count
        return TableImputerModel(dict(self.strategies), fill_values, n_values)

    def _learn(self, rows: DataFrame, strategy: str) -> DataFrame:
        """Return a (name, count, fill value) row for each column that uses ``strategy``."""
        columns = [
            name
            for name, configured in self.strategies.items()
            if configured == strategy
        ]
        if strategy == MOST_FREQUENT:
            return compute_modes(rows, columns)
        values_df = unpivot_finite(rows, columns)
        if strategy == MEDIAN:
            return compute_quantiles(
                values_df, ["column_name"], {"median": 0.5}, self.rank_error
            )
        if strategy == MEAN:
            return values_df.groupBy("column_name").agg(F.count("*"), F.avg("value"))
        raise ValueError(f"unknown imputation strategy {strategy!r}")


@dataclass(eq=False)
class TableImputerModel(FittedStage):
    """Holds each column's fill value and non-missing count. Numeric columns are cast to double."""

    strategies: dict[str, str]
    fills: dict[str, float | str | None]
    n_values: dict[str, int]

    def summary(self, train_df: DataFrame) -> DataFrame:
        """Return each column's strategy, missing count in ``train_df`` and fill value."""
        n_rows, records = train_df.count(), []
        for name, strategy in self.strategies.items():
            fill_value = self.fills[name]
            number, text = (
                (None, fill_value) if strategy == MOST_FREQUENT else (fill_value, None)
            )
            records.append((name, strategy, n_rows - self.n_values[name], number, text))
        return create_local_dataframe(
            train_df.sparkSession,
            records,
            "column_name string, strategy string, n_missing bigint, "
            "fill_number double, fill_text string",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({name: self._filled(name) for name in self.fills})

    def _filled(self, name: str) -> Column:
        observed_value = (
            name if self.strategies[name] == MOST_FREQUENT else finite(name)
        )
        return F.coalesce(observed_value, F.lit(self.fills[name]))


@dataclass(eq=False)
class GroupImputer(Stage):
    """Computes fill values for each non-null ``group``.

    Columns in ``first`` use the group's first value, and columns in ``commonest`` use its mode.
    ``key`` uniquely identifies rows and defines their order.
    """

    group: str
    key: str
    first: Sequence[str] = ()
    commonest: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> GroupImputerModel:
        counts_df = count_group_values(
            dataset, self.group, [*self.first, *self.commonest], F.col(self.key)
        )
        fills_df = counts_df.groupBy(self.group).agg(
            *[first_value(name).alias(name) for name in self.first],
            *[most_frequent_value(name).alias(name) for name in self.commonest],
        )
        return GroupImputerModel(
            self.group, self.key, materialize(fills_df, "group-fills")
        )


@dataclass(eq=False)
class GroupImputerModel(FittedStage):
    """Imputes from a lookup table with one row per group. Rows in unseen groups are unchanged."""

    group: str
    key: str
    fills: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_cols = {
            name: f"_group_{name}" for name in self.fills.columns if name != self.group
        }
        # Join only the rows with missing values to avoid shuffling the rest.
        is_fillable = F.col(self.group).isNotNull() & reduce(
            or_, map(F.isnull, fill_cols)
        )
        fills_df = self.fills.withColumnsRenamed(fill_cols)
        joined_df = lookup_join(
            dataset.filter(is_fillable), fills_df, [self.group], self.key, "left"
        )
        imputed_cols = {
            name: F.coalesce(name, fill_col) for name, fill_col in fill_cols.items()
        }
        imputed_df = joined_df.withColumns(imputed_cols).select(dataset.columns)
        return dataset.filter(~is_fillable).unionByName(imputed_df)


@dataclass(eq=False)
class NeighbourImputer(Stage):
    """Imputes a numeric value from the ``k`` nearest training rows that have it (the donors).

    Distances use the original, unscaled values of the ``columns`` present in both rows
    (Troyanskaya et al., 2001), with ties broken by the smaller ``key``. Donor values are averaged,
    using inverse distance weighting if ``by_distance`` is set. Values with no donors fall back to
    the column mean. A ``reach`` below 1 makes the search approximate.
    """

    columns: Sequence[str]
    key: str
    k: int = 5
    by_distance: bool = False
    reach: float = EXACT_REACH

    def _fit(self, dataset: DataFrame) -> NeighbourImputerModel:
        n_rows, *means = _compute_count_and_means(dataset, self.columns)
        donors_df = _to_points(dataset, self.key, self.columns)
        index = NeighbourIndex.build(donors_df, n_rows, len(self.columns), self.k)
        return NeighbourImputerModel(
            list(self.columns), self.key, means, self.by_distance, self.reach, index
        )

    def per_fold(self, rows: DataFrame, fold: str, n_folds: int) -> list[FoldImputer]:
        """Return one stage per fold that imputes ``rows`` from out-of-fold neighbours.

        All folds share a single exact search over all rows, and each fold filters its own rows out
        of the results. The imputed values match those of an imputer fitted without that fold.
        """

        def exclude_fold(fold_id: int) -> Column:
            return F.slice(
                F.filter("neighbours", lambda x: x["tag"] != fold_id), 1, self.k
            )

        def compute_fold_fills() -> DataFrame:
            n_candidates = _n_sought(self.k, n_folds)
            donors_df = _to_points(
                rows, self.key, self.columns, F.col(fold).alias("tag")
            )
            index = NeighbourIndex.build(
                donors_df, rows.count(), len(self.columns), n_candidates
            )
            knn_df = index.search(_requests(rows, self.columns))
            knn_df = knn_df.withColumns(
                {f"near_{i}": exclude_fold(i) for i in range(n_folds)}
            )
            limit_reached = F.size("neighbours") == n_candidates
            columns = ["key", "slot"]
            for i in range(n_folds):
                neighbours = F.col(f"near_{i}")
                columns.append(
                    _average_neighbours(neighbours, self.by_distance).alias(f"fill_{i}")
                )
                columns.append(
                    (limit_reached & (F.size(neighbours) < self.k)).alias(f"short_{i}")
                )
            return knn_df.select(columns)

        fills_df = materialize_with_cleanup(
            rows.sparkSession, compute_fold_fills, "fold-fills"
        )
        fold_exprs = (
            [f"fill_{i} AS fill", f"short_{i} AS is_short"] for i in range(n_folds)
        )
        return [
            FoldImputer(self, rows, fills_df.selectExpr("key", "slot", *exprs))
            for exprs in fold_exprs
        ]


def _n_sought(k: int, n_folds: int) -> int:
    """Return the minimum neighbour count that almost always includes ``k`` out-of-fold rows.

    Assumes rows are assigned to folds at random.
    """

    def shortfall_probability(n: int) -> float:
        return sum(math.comb(n, m) * (n_folds - 1) ** m for m in range(k)) / n_folds**n

    return next(
        n for n in itertools.count(k) if shortfall_probability(n) <= SHORT_SHARE
    )


@dataclass(eq=False)
class NeighbourImputerModel(FittedStage):
    """KNN imputer backed by an index of the training rows. Input must be unique by ``key``."""

    columns: list[str]
    key: str
    means: list[float | None]
    by_distance: bool
    reach: float
    index: NeighbourIndex

    def fill_cells(
        self, rows: DataFrame, key: str, only: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per missing value, optionally restricted to the columns in ``only``.

        The output has ``key``, ``column_name``, ``filled_value`` and ``donors`` (the donor keys,
        nearest first).
        """
        target_cols = only or self.columns
        incomplete_df = rows.filter(
            reduce(or_, (finite(name).isNull() for name in target_cols))
        )
        requests_df = _with_missing_slots(
            _to_points(incomplete_df, key, self.columns),
            map(self.columns.index, target_cols),
        )
        return self.index.search_distinct(requests_df, self.reach).select(
            F.col("key").alias(key),
            F.get(F.lit(self.columns), F.col("slot")).alias("column_name"),
            self._filled_value().alias("filled_value"),
            F.col("neighbours.donor").alias("donors"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Materialize so that downstream stages do not recompute the search or the join.
        spark = dataset.sparkSession
        return materialize_with_cleanup(
            spark, lambda: self._filled(dataset), "neighbour-filled"
        )

    def _filled_value(self) -> Column:
        return _coalesce_with_mean(
            _average_neighbours(F.col("neighbours"), self.by_distance), self.means
        )

    def _filled(self, dataset: DataFrame) -> DataFrame:
        knn_df = self.index.search(_requests(dataset, self.columns), self.reach)
        fills_df = knn_df.select("key", "slot", self._filled_value())
        return _apply_fill_values(dataset, self.key, self.columns, fills_df)


@dataclass(eq=False)
class FoldImputer(Stage):
    """A ``NeighbourImputer`` for one fold that reuses precomputed search results for ``rows``.

    ``answers`` holds the out-of-fold ``fill`` for each missing value. Entries flagged ``is_short``
    had too few out-of-fold donors and get a fallback search over the training rows only.
    """

    imputer: NeighbourImputer
    rows: DataFrame
    answers: DataFrame

    def _fit(self, dataset: DataFrame) -> FoldImputerModel:
        columns = list(self.imputer.columns)
        n_rows, *means = _compute_count_and_means(dataset, columns)
        fills_df = self.answers.filter("NOT is_short").drop("is_short")
        unresolved_df = self.answers.filter("is_short").select("key", "slot")
        if n_unresolved := unresolved_df.count():
            knn_df = self._search_again(
                side_table(unresolved_df), n_unresolved, dataset, n_rows
            )
            fill_value = _average_neighbours(
                F.col("neighbours"), self.imputer.by_distance
            )
            fills_df = fills_df.union(knn_df.select("key", "slot", fill_value))
        fills_df = fills_df.withColumn(
            "fill", _coalesce_with_mean(F.col("fill"), means)
        )
        return FoldImputerModel(columns, self.imputer.key, fills_df)

    def _search_again(
        self,
        unresolved_df: DataFrame,
        n_unresolved: int,
        train_df: DataFrame,
        n_rows: int,
    ) -> DataFrame:
        columns, k = self.imputer.columns, self.imputer.k
        points = _to_points(
            _select_incomplete_rows(self.rows, columns), "_request", columns
        )
        requests_df = (
            points.join(unresolved_df, "key", "left_semi")
            .distinct()
            .join(unresolved_df, "key")
        )
        donors_df = _to_points(train_df, self.imputer.key, columns)
        if n_unresolved <= scan.MAX_SCAN_REQUESTS:
            return scan.scan_nearest(requests_df, donors_df, len(columns), k)
        return NeighbourIndex.build(donors_df, n_rows, len(columns), k).search(
            requests_df
        )


@dataclass(eq=False)
class FoldImputerModel(FittedStage):
    """Applies precomputed ``fills``. Only valid for the rows passed to its ``FoldImputer``."""

    columns: list[str]
    key: str
    fills: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_df = _apply_fill_values(dataset, self.key, self.columns, self.fills)
        return materialize(imputed_df, "neighbour-filled")


def _compute_count_and_means(rows: DataFrame, columns: Sequence[str]) -> Row:
    return rows.agg(F.count("*"), *map(F.avg, map(finite, columns))).first()


def _coalesce_with_mean(fill_value: Column, means: list[float | None]) -> Column:
    return F.coalesce(
        fill_value, F.get(F.lit(means).cast("array<double>"), F.col("slot"))
    )


def _average_neighbours(neighbours: Column, by_distance: bool) -> Column:
    def get_weight(neighbour: Column) -> Column:
        if not by_distance:
            return F.lit(1.0)
        has_exact_match = F.get(neighbours, 0)["distance"] == 0
        distance = neighbour["distance"]
        return F.when(has_exact_match, (distance == 0).cast("double")).otherwise(
            1.0 / distance
        )

    def sum_by(func: Callable[[Column], Column]) -> Column:
        return F.aggregate(neighbours, F.lit(0.0), lambda acc, x: acc + func(x))

    return F.try_divide(
        sum_by(lambda x: get_weight(x) * x["value"]), sum_by(get_weight)
    )


def _has_missing_values(columns: Sequence[str]) -> Column:
    return reduce(or_, (finite(name).isNull() for name in columns))


def _select_incomplete_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with missing values. Rows equal in ``columns`` share a ``_request`` digest."""
    return rows.filter(_has_missing_values(columns)).withColumn(
        "_request", request_digest(_point(columns))
    )


def _requests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    distinct_df = _to_points(
        _select_incomplete_rows(rows, columns), "_request", columns
    ).distinct()
    return _with_missing_slots(distinct_df, range(len(columns)))


def _apply_fill_values(
    rows: DataFrame, key: str, columns: Sequence[str], fills_df: DataFrame
) -> DataFrame:
    """Impute ``rows`` from ``fills_df``, which holds one fill value per request and slot.

    If ``rows`` is too large to broadcast, only the rows with missing values are shuffled.
    """
    incomplete_df = _select_incomplete_rows(rows, columns)
    fills_df = fills_df.toDF("_request", "_slot", "_fill")
    fill_cols = {name: f"_fill_{slot}" for slot, name in enumerate(columns)}
    pivot_exprs = [
        F.max(F.when(F.col("_slot") == slot, F.col("_fill"))).alias(fill_col)
        for slot, fill_col in enumerate(fill_cols.values())
    ]
    imputed_cols = {
        name: F.coalesce(finite(name), fill_col) for name, fill_col in fill_cols.items()
    }
    if fits_broadcast(rows):
        cells_df = lookup_join(
            incomplete_df.select(key, "_request"), fills_df, ["_request"], key
        )
        joined_df = rows.join(cells_df.groupBy(key).agg(*pivot_exprs), key, "left")
        return joined_df.withColumns(imputed_cols).select(rows.columns)
    joined_df = lookup_join(
        incomplete_df,
        fills_df.groupBy("_request").agg(*pivot_exprs),
        ["_request"],
        key,
        "left",
    )
    complete_df = rows.filter(~_has_missing_values(columns)).withColumns(
        {name: finite(name) for name in columns}
    )
    return complete_df.unionByName(
        joined_df.withColumns(imputed_cols).select(rows.columns)
    )


def _point(columns: Sequence[str]) -> Column:
    return F.array(*[F.coalesce(finite(name), F.lit(math.nan)) for name in columns])


def _to_points(
    rows: DataFrame, key: str, columns: Sequence[str], *extra_cols: Column
) -> DataFrame:
    point = _point(columns).alias("point")
    return rows.select(
        F.col(key).alias("key"), F.lit(0).alias("group"), point, *extra_cols
    )


def _with_missing_slots(points: DataFrame, slots: Iterable[int]) -> DataFrame:
    """Add a ``slots`` column listing which of the given feature indices are NaN in each point."""
    missing_slots = F.filter(
        F.lit(sorted(set(slots))), lambda slot: F.isnan(F.get("point", slot))
    )
    return points.withColumn("slots", missing_slots)
