"""Random forests (Breiman, 2001) built on Spark ML's ``RandomForestClassifier``."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.ml.encoders import FEATURES
from riskframe.ml.flat_trees import predict_votes_in_batches, flat_trees
from riskframe.ml.learners import TrainingSample, Learner, VotingModel
from riskframe.session import map_concurrently, input_bytes

MAX_TREE_DEPTH = 30
# Spark coordinates each fit from a single thread, so training is split into sub-forests of about
# this size (trees * rows). Every tree still gets its own bootstrap of the full training sample.
TREE_ROWS_PER_FIT = 200_000
# Below this input size, scoring with Spark is faster than converting the trees to arrays.
SMALLEST_BATCHED_BYTES = 256 << 10


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters: number of trees, tree size limits and class weighting."""

    n_trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    balanced: bool = False

    def in_effect(self, sample: TrainingSample) -> ForestSettings:
        """Return the effective settings. Equal effective settings produce identical forests.

        Spark caps tree depth at 30 and only supports a minimum child size, not a minimum split
        size. Class weights have no effect when all classes are the same size.
        """
        return ForestSettings(
            n_trees=self.n_trees,
            max_depth=MAX_TREE_DEPTH if self.max_depth is None else self.max_depth,
            min_leaf=max(self.min_leaf, math.ceil(self.min_split / 2)),
            balanced=self.balanced and len(set(sample.class_sizes)) > 1,
        )


@dataclass(eq=False)
class RandomForest(Learner):
    """Random forest using Gini impurity, bootstrapping and sqrt(n_features) features per split.

    By default, prediction runs entirely in the JVM. With ``in_batches``, the same votes are
    computed in Python on Arrow batches, which is much faster for large inputs and large trees.
    """

    settings: ForestSettings = ForestSettings()
    in_batches: bool = field(default=False, kw_only=True)

    def _members(self, sample: TrainingSample) -> list[tuple[Estimator, DataFrame]]:
        settings = self.settings.in_effect(sample)
        weight = F.get(F.lit(sample.balanced_weights), F.col("label").cast("int"))
        train_df = sample.rows.withColumn(
            "weight", weight if settings.balanced else F.lit(1.0)
        )
        trees_per_fit = max(1, TREE_ROWS_PER_FIT // sum(sample.class_sizes))
        n_fits = max(1, round(settings.n_trees / trees_per_fit))

        def build_classifier(fit_index: int) -> RandomForestClassifier:
            return RandomForestClassifier(
                numTrees=len(range(fit_index, settings.n_trees, n_fits)),
                maxDepth=settings.max_depth,
                minInstancesPerNode=settings.min_leaf,
                impurity="gini",
                bootstrap=True,
                featureSubsetStrategy="sqrt",
                weightCol="weight",
                seed=self.seed + (fit_index << 32),
                cacheNodeIds=True,
                checkpointInterval=3,
                maxMemoryInMB=1024,
            )

        return [(build_classifier(fit_index), train_df) for fit_index in range(n_fits)]

    def _model(self, classes: list, members: PipelineModel) -> RandomForestModel:
        return RandomForestModel(classes, members, self.settings, self.in_batches)


@dataclass(eq=False)
class RandomForestModel(VotingModel):
    """Fitted random forest whose ``votes`` are leaf class probabilities summed over all trees."""

    settings: ForestSettings
    in_batches: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        self._flat_fits = []

    def probability_of(self, label: Any) -> Column:
        """Return the predicted probability of ``label``. Raises if it was unseen in training."""
        return vote_share(self.number_of(label))

    def number_of(self, label: Any) -> int:
        """Return the index of class ``label`` in ``votes``."""
        if label not in self.classes:
            raise ValueError(
                f"no training row has the class {label!r}, only {self.classes}"
            )
        return self.classes.index(label)

    def importances(self) -> list[float]:
        """Return normalized Gini feature importances, averaged over all trees."""
        models = self.members.stages
        total = sum(
            model.featureImportances.toArray() * model.getNumTrees for model in models
        )
        return (total / (total.sum() or 1.0)).tolist()

    def cut(self, max_depth: int) -> RandomForestModel:
        """Return a pruned model that predicts as if it had been trained with a lower ``max_depth``.

        Spark grows trees level by level, so the depth limit does not affect shallower levels. A
        pruned model always scores in batches, and its ``importances`` still reflect the full trees.
        """
        pruned_model = replace(
            self, settings=replace(self.settings, max_depth=max_depth)
        )
        pruned_model._flat_fits = self._flat_fits
        return pruned_model

    def _with_votes(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        models = self.members.stages
        max_depth = self.settings.max_depth
        is_pruned = max_depth is not None and max_depth < models[0].getMaxDepth()
        if not is_pruned and (
            not self.in_batches or input_bytes(dataset) < SMALLEST_BATCHED_BYTES
        ):
            return super()._with_votes(dataset)
        forests = self._flat_fits
        forests[:] = forests or map_concurrently(
            spark, partial(flat_trees, spark), models
        )
        if is_pruned:
            forests = [[tree.cut(max_depth) for tree in trees] for trees in forests]
        return dataset.withColumn(
            "votes", predict_votes_in_batches(forests, FEATURES, models[0].numFeatures)
        )


def vote_share(class_index: int) -> Column:
    """Return a class's predicted probability, computed as its fraction of the total ``votes``."""
    return F.get("votes", class_index) / F.aggregate(
        "votes", F.lit(0.0), lambda acc, x: acc + x
    )
