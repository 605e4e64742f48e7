"""Within-class nearest-neighbour search and synthetic oversampling of minority classes.

Implements SMOTE (Chawla et al., 2002). Rows must have a unique ``key``, a non-null ``label`` and a
``features`` array with no missing values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import random_int, random_fraction
from riskframe.ml.encoders import FEATURES
from riskframe.neighbours import EXACT_REACH, NeighbourIndex, scan
from riskframe.operators.joins import lookup_join
from riskframe.operators.sampling import class_sizes, stratified_sample
from riskframe.session import task_slots
from riskframe.workspace import materialize, side_table

_NEW_ROWS_PER_RUN = 8_192


class ClassNeighbours:
    """Finds a row's ``k`` nearest same-class neighbours by Euclidean distance, excluding itself."""

    def __init__(
        self, rows: DataFrame, label: str, key: str, n_rows: int, width: int, k: int
    ):
        self._key = key
        self._n_rows = n_rows
        self._width = width
        self._k = k
        self._point = [
            F.col(key).alias("key"),
            F.col(label).alias("group"),
            F.col(FEATURES).alias("point"),
        ]
        self._donors = rows.select(self._point)
        # Fetch one extra neighbour because the results usually include the row itself.
        self._n_sought = k + 1

    def of(self, rows: DataFrame, reach: float = EXACT_REACH) -> DataFrame:
        """Return the row key, ``neighbour_no``, ``neighbour_id`` and ``distance`` per neighbour."""
        return self._listed(self._index.search(self._requests(rows), reach))

    def of_few(self, rows: DataFrame) -> DataFrame:
        """Run an exact, index-free version of ``of`` for inputs small enough to broadcast."""
        knn_df = scan.scan_nearest(
            self._requests(rows), self._donors, self._width, self._n_sought
        )
        return self._listed(knn_df)

    @cached_property
    def _index(self) -> NeighbourIndex:
        return NeighbourIndex.build(
            self._donors, self._n_rows, self._width, self._n_sought
        )

    def _requests(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._point, F.lit(0).alias("slot"))

    def _listed(self, knn_df: DataFrame) -> DataFrame:
        without_self = F.filter(
            "neighbours", lambda neighbour: neighbour["donor"] != F.col("key")
        )
        nearest = F.posexplode(F.slice(without_self, 1, self._k)).alias(
            "place", "neighbour"
        )
        return knn_df.select("key", nearest).select(
            F.col("key").alias(self._key),
            (F.col("place") + 1).alias("neighbour_no"),
            F.col("neighbour.donor").alias("neighbour_id"),
            "neighbour.distance",
        )


@dataclass(frozen=True)
class OversamplingResult:
    """The ``balanced`` dataset and the sizes of classes that were ``too_small`` to oversample.

    Every row has a label, features and ``is_synthetic``. Original rows keep their key, while
    synthetic rows have ``synthetic_no``, ``base_id``, ``neighbour_id`` and ``gap`` (the
    interpolation factor) instead.
    """

    balanced: DataFrame
    too_small: DataFrame


@dataclass(frozen=True)
class Smote:
    """Oversamples each class to the majority class size, skipping those with at most ``k`` rows.

    Each synthetic row is a random interpolation between a random base row and one of its ``k``
    nearest same-class neighbours, also chosen at random. A ``reach`` below 1 makes the neighbour
    search approximate.
    """

    label: str
    key: str
    seed: int
    k: int = 5
    reach: float = EXACT_REACH

    def oversample(
        self,
        rows: DataFrame,
        width: int,
        selector: Callable[[DataFrame], DataFrame] | None = None,
    ) -> OversamplingResult:
        """Balance the classes in ``rows``, whose feature arrays have length ``width``.

        To compute only a subset, pass a ``selector`` that filters a DataFrame of every output
        row's key, label, ``is_synthetic`` and ``synthetic_no``. The selected rows are identical to
        those in the full result.
        """
        rows = rows.select(self.key, self.label, FEATURES)
        sizes_df = side_table(class_sizes(rows, self.label))
        class_size = F.col("class_size")
        majority_size = sizes_df.agg(F.max(class_size)).first()[0] or 0
        minority_sizes_df = sizes_df.filter(
            (class_size > self.k) & (class_size < majority_size)
        )
        minority_df = lookup_join(
            rows, minority_sizes_df.select(self.label), [self.label], self.key
        )
        n_minority = minority_sizes_df.agg(F.sum(class_size)).first()[0] or 0
        neighbours = ClassNeighbours(
            minority_df, self.label, self.key, n_minority, width, self.k
        )

        original_df = rows.withColumn("is_synthetic", F.lit(False))
        synthetic_ids_df = self._missing_rows(minority_sizes_df, majority_size)
        use_scan = False
        if selector is not None:
            candidates_df = original_df.drop(FEATURES).unionByName(
                synthetic_ids_df, allowMissingColumns=True
            )
            selected_df = materialize(selector(candidates_df), "oversampling-choice")
            original_df = original_df.join(
                selected_df.filter("NOT is_synthetic"), self.key, "left_semi"
            )
            synthetic_ids_df = selected_df.filter("is_synthetic").select(
                synthetic_ids_df.columns
            )
            use_scan = synthetic_ids_df.count() <= scan.MAX_SCAN_REQUESTS

        draws_df = materialize(
            self._draw(synthetic_ids_df, minority_df, minority_sizes_df),
            "oversampling-draws",
        )
        base_df = minority_df.join(
            draws_df.select(self.key).distinct(), self.key, "left_semi"
        )
        knn_df = (
            neighbours.of_few(base_df)
            if use_scan
            else neighbours.of(base_df, self.reach)
        )
        synthetic_df = self._interpolate(draws_df, knn_df, minority_df).withColumn(
            "is_synthetic", F.lit(True)
        )
        too_small_df = sizes_df.filter(class_size < min(majority_size, self.k + 1))
        return OversamplingResult(
            original_df.unionByName(synthetic_df, allowMissingColumns=True),
            too_small_df,
        )

    def _missing_rows(
        self, minority_sizes_df: DataFrame, majority_size: int
    ) -> DataFrame:
        """Generate the label, ``synthetic_no`` and ``is_synthetic`` for each row to synthesize."""
        n_synthetic = majority_size - F.col("class_size")
        chunk_size = F.lit(_NEW_ROWS_PER_RUN)
        chunks_df = minority_sizes_df.withColumn(
            "_first", F.explode(F.sequence(F.lit(1), n_synthetic, chunk_size))
        )
        ids = F.sequence(
            "_first", F.least(F.col("_first") + chunk_size - 1, n_synthetic)
        )
        synthetic_ids_df = chunks_df.repartition(
            task_slots(minority_sizes_df.sparkSession)
        ).select(
            self.label,
            F.explode(ids).alias("synthetic_no"),
            F.lit(True).alias("is_synthetic"),
        )
        # Materialize because Spark estimates the exploded size from the small input, and would
        # otherwise broadcast the result however large it is.
        return materialize(synthetic_ids_df, "oversampling-numbers")

    def _draw(
        self,
        synthetic_ids_df: DataFrame,
        minority_df: DataFrame,
        minority_sizes_df: DataFrame,
    ) -> DataFrame:
        """Assign each synthetic row a random base row key, ``neighbour_no`` and ``gap``."""
        class_size = F.col("class_size")
        id_cols = (self.label, "synthetic_no")
        draws_df = lookup_join(
            synthetic_ids_df, minority_sizes_df, [self.label], "synthetic_no"
        ).withColumns(
            {
                "draw_no": random_int(class_size, self.seed, "base", *id_cols) + 1,
                "neighbour_no": random_int(self.k, self.seed, "neighbour", *id_cols)
                + 1,
                "gap": random_fraction(self.seed, "gap", *id_cols),
            }
        )
        draws_df = materialize(
            draws_df.drop("class_size", "is_synthetic"), "oversampling-ranks"
        )
        keys_df = minority_df.select(self.key, self.label)
        ranked_df = stratified_sample(keys_df, self.label, self.key, 1, self.seed).drop(
            "class_size"
        )
        return lookup_join(draws_df, ranked_df, [self.label, "draw_no"], "synthetic_no")

    def _interpolate(
        self, draws_df: DataFrame, knn_df: DataFrame, rows: DataFrame
    ) -> DataFrame:
        pairs_df = lookup_join(
            draws_df, knn_df, [self.key, "neighbour_no"], "synthetic_no"
        )
        pairs_df = materialize(pairs_df, "oversampling-pairs")
        pairs_df = lookup_join(
            pairs_df, rows.drop(self.label), [self.key], "synthetic_no"
        )
        pairs_df = materialize(pairs_df, "oversampling-bases")
        endpoints_df = rows.select(
            F.col(self.key).alias("neighbour_id"), F.col(FEATURES).alias("_end")
        )
        interpolated = F.zip_with(
            FEATURES, "_end", lambda base, end: base + F.col("gap") * (end - base)
        )
        return lookup_join(
            pairs_df, endpoints_df, ["neighbour_id"], "synthetic_no"
        ).select(
            self.label,
            "synthetic_no",
            F.col(self.key).alias("base_id"),
            "neighbour_id",
            "gap",
            interpolated.alias(FEATURES),
        )
