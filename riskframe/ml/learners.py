"""Shared training data sampling and prediction logic for Spark ML classifiers.

Spark keeps a fitted classifier in memory and serializes it with every prediction task, and fully
grown trees scale with their training data. ``max_training_rows`` therefore caps a classifier's
training set. Nothing else is downsampled: preprocessing is fitted on all training rows, and every
row is scored.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import random_int
from riskframe.ml.encoders import FEATURES
from riskframe.ml.stages import FittedStage, Stage
from riskframe.operators.sampling import class_sizes, stratified_sample_by_count
from riskframe.session import map_concurrently
from riskframe.workspace import materialize

MAX_TRAINING_ROWS = 5_000

_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class TrainingSample:
    """Sampled ``rows`` with ``features`` and a ``label`` that indexes the sorted ``classes``."""

    rows: DataFrame
    classes: list
    class_sizes: list[int]

    @property
    def balanced_weights(self) -> list[float]:
        """Per-class weights that give every class the same total weight."""
        total = sum(self.class_sizes)
        return [total / (len(self.classes) * size) for size in self.class_sizes]


@dataclass(eq=False)
class Learner(Stage):
    """Fits Spark ML classifiers on the ``features`` vector. Rows must be unique by ``key``.

    Training uses a seeded stratified sample of ``max_training_rows`` labelled rows, rounded up per
    class, or all labelled rows if they are within that limit. The same data and seed produce the
    same model regardless of partitioning.
    """

    label: str
    key: str
    seed: int
    max_training_rows: int = field(default=MAX_TRAINING_ROWS, kw_only=True)

    def examples(self, df: DataFrame) -> TrainingSample:
        """Sample training rows from ``df`` with deterministic ordering and partitioning."""
        return self.arrange(self.draw(df.select(self.key, self.label, FEATURES)))

    def draw(self, df: DataFrame) -> DataFrame:
        """Return a stratified sample of ``df``. Row selection depends only on keys and labels."""
        return stratified_sample_by_count(
            df, self.label, self.key, self.max_training_rows, self.seed
        )

    def arrange(self, sample_df: DataFrame) -> TrainingSample:
        """Partition and sort all rows of ``sample_df`` deterministically, and index the labels."""
        sample_df = materialize(sample_df, "examples")
        sizes = dict(sorted(class_sizes(sample_df, self.label).collect()))
        if not sizes:
            raise ValueError(f"no row has a {self.label} to learn from")

        n_partitions = math.ceil(sum(sizes.values()) / _EXAMPLES_PER_TASK)
        partition_id = random_int(n_partitions, self.seed, "examples", self.key).cast(
            "int"
        )
        label_index = (
            F.array_position(F.lit(list(sizes)), F.col(self.label)) - 1
        ).cast("double")
        metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(sizes))}}
        sorted_df = sample_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions(self.key)
        # Clear the metadata so indicator features are treated as continuous, which they are after
        # oversampling.
        features = F.col(FEATURES).alias(FEATURES, metadata={"ml_attr": {}})
        indexed_df = sorted_df.select(
            features, label_index.alias("label", metadata=metadata)
        )
        return TrainingSample(indexed_df, list(sizes), list(sizes.values()))

    def fit_examples(self, sample: TrainingSample) -> VotingModel:
        """Fit on a prepared training sample, which can be shared between learners."""

        def fit_member(indexed_member: tuple[int, tuple[Estimator, DataFrame]]) -> Any:
            index, (estimator, train_df) = indexed_member
            model = estimator.fit(train_df)
            model.setRawPredictionCol(f"_votes_{index}").setPredictionCol("")
            return (
                model.setProbabilityCol("")
                if model.hasParam("probabilityCol")
                else model
            )

        members = map_concurrently(
            sample.rows.sparkSession, fit_member, enumerate(self._members(sample))
        )
        return self._model(sample.classes, PipelineModel(members))

    def _fit(self, dataset: DataFrame) -> VotingModel:
        return self.fit_examples(self.examples(dataset))

    @abstractmethod
    def _members(self, sample: TrainingSample) -> list[tuple[Estimator, DataFrame]]:
        """Return the (classifier, training data) pairs to fit concurrently."""

    @abstractmethod
    def _model(self, classes: list, members: PipelineModel) -> VotingModel:
        """Build the ensemble model from the fitted members."""


@dataclass(eq=False)
class VotingModel(FittedStage):
    """Adds ``votes``, ordered like ``classes``, and the top-voted class as ``prediction``.

    Ties resolve to the smallest class. The transform is a projection and needs no shuffle.
    """

    classes: list
    members: PipelineModel

    def _combine(self, votes: list[Column]) -> Column:
        return reduce(
            lambda left, right: F.zip_with(left, right, lambda a, b: a + b), votes
        )

    def _with_votes(self, dataset: DataFrame) -> DataFrame:
        raw_prediction_cols = [
            member.getRawPredictionCol() for member in self.members.stages
        ]
        votes = self._combine([vector_to_array(name) for name in raw_prediction_cols])
        return (
            self.members.transform(dataset)
            .withColumn("votes", votes)
            .drop(*raw_prediction_cols)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self._with_votes(dataset)
        argmax_position = F.array_position("votes", F.array_max("votes")).cast("int")
        return scored_df.withColumn(
            "prediction", F.element_at(F.lit(self.classes), argmax_position)
        )
