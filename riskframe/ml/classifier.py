"""An estimator that combines preprocessing, optional oversampling and a random forest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, TypeVar

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.ml.encoders import FEATURES, DesignMatrixModel
from riskframe.ml.forest import ForestSettings, RandomForest, RandomForestModel
from riskframe.ml.imputers import NeighbourImputer, TableImputer
from riskframe.ml.learners import TrainingSample
from riskframe.ml.oversampling import Smote
from riskframe.ml.stages import Stage, fit_and_transform
from riskframe.neighbours import EXACT_REACH
from riskframe.sources import files
from riskframe.workspace import create_local_dataframe, materialize_at, scratch_folder

Fitted = TypeVar("Fitted")


@dataclass(frozen=True)
class PreparedDataset:
    """Fitted preprocessing stages and their output: key, label, ``features`` and ``is_training``."""

    preprocessing: PipelineModel
    rows: DataFrame

    @property
    def training(self) -> DataFrame:
        return self.rows.filter("is_training")

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter("NOT is_training")


@dataclass(eq=False)
class ForestClassifier(Stage):
    """Fits ``preprocessing``, which must end in a ``DesignMatrix``, and then the ``forest``.

    Oversampling runs between the two and only during fitting, so the resulting ``PipelineModel``
    never generates or scores synthetic rows.
    """

    preprocessing: Sequence[Estimator]
    forest: RandomForest
    oversampler: Smote | None = None

    def with_settings(self, settings: ForestSettings) -> ForestClassifier:
        return replace(self, forest=replace(self.forest, settings=settings))

    def per_fold(
        self, df: DataFrame, fold_col: str, n_folds: int
    ) -> list[ForestClassifier]:
        """Return one classifier per fold, for calling ``design`` on ``df`` with that fold held out.

        The folds share one exact neighbour search, unless an earlier stage may modify its inputs.
        """
        stages = list(self.preprocessing)
        modified_cols = set()
        for i, stage in enumerate(stages):
            is_exact = (
                isinstance(stage, NeighbourImputer) and stage.reach >= EXACT_REACH
            )
            if is_exact and modified_cols.isdisjoint([stage.key, *stage.columns]):
                return [
                    replace(
                        self,
                        preprocessing=[*stages[:i], fold_imputer, *stages[i + 1 :]],
                    )
                    for fold_imputer in stage.per_fold(df, fold_col, n_folds)
                ]
            if not isinstance(stage, TableImputer):
                break
            modified_cols.update(stage.strategies)
        return [self] * n_folds

    def design(
        self, df: DataFrame, is_training: Column | None = None, path: str | None = None
    ) -> PreparedDataset:
        """Fit the preprocessing stages on the training rows and transform all of ``df``.

        The result is materialized in the new directory ``path``, or a scratch directory by default.
        """
        is_training = F.lit(True) if is_training is None else is_training
        fitted, assembled = fit_and_transform(self.preprocessing, df, is_training)
        columns = [
            self.forest.key,
            self.forest.label,
            FEATURES,
            is_training.alias("is_training"),
        ]
        path = path or files.join(scratch_folder(df.sparkSession, "design"), "rows")
        return PreparedDataset(fitted, materialize_at(assembled.select(columns), path))

    def examples(self, prepared: PreparedDataset) -> TrainingSample:
        """Sample the prepared training rows for the forest, oversampling first if configured."""
        if self.oversampler is None:
            return self.forest.examples(prepared.training)
        training_df = prepared.training.withColumn(FEATURES, vector_to_array(FEATURES))
        n_features = get_stage(prepared.preprocessing, DesignMatrixModel).width
        key_col = self.forest.key
        label_col = self.forest.label
        # Rows are sampled by key, so synthetic rows need their own keys.
        sampling_key = F.xxhash64("is_synthetic", key_col, label_col, "synthetic_no")

        def sample_rows(candidates: DataFrame) -> DataFrame:
            keyed = candidates.select(
                sampling_key.alias(key_col), label_col, F.struct("*").alias("_row")
            )
            return self.forest.draw(keyed).select("_row.*")

        sampled = self.oversampler.oversample(
            training_df, n_features, sample_rows
        ).balanced
        features = array_to_vector(FEATURES).alias(FEATURES)
        return self.forest.arrange(
            sampled.select(sampling_key.alias(key_col), label_col, features)
        )

    def fit_design(self, prepared: PreparedDataset) -> PipelineModel:
        """Fit the forest on the prepared training rows and return the full pipeline model."""
        forest = self.forest.fit_examples(self.examples(prepared))
        return PipelineModel([*prepared.preprocessing.stages, forest])

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return self.fit_design(
            self.design(dataset.filter(F.isnotnull(self.forest.label)))
        )


def get_stage(model: PipelineModel, stage_type: type[Fitted]) -> Fitted:
    """Return the model's first stage of the given type."""
    return next(stage for stage in model.stages if isinstance(stage, stage_type))


def predict_probability(
    model: PipelineModel | RandomForestModel, df: DataFrame, positive_label: Any
) -> DataFrame:
    """Return ``df`` with the ``prediction`` and the ``probability`` of ``positive_label``."""
    forest = (
        get_stage(model, RandomForestModel)
        if isinstance(model, PipelineModel)
        else model
    )
    return model.transform(df).withColumn(
        "probability", forest.probability_of(positive_label)
    )


def rank_feature_importances(model: PipelineModel) -> DataFrame:
    """Return each feature's ``importance_rank``, ``slot_name`` and ``importance``, in rank order."""
    design_matrix = get_stage(model, DesignMatrixModel)
    importances = get_stage(model, RandomForestModel).importances()
    named_importances = zip(design_matrix.slot_names, importances, strict=True)
    ranked = sorted(named_importances, key=lambda feature: (-feature[1], feature[0]))
    return create_local_dataframe(
        design_matrix.coder.codes.sparkSession,
        [(rank, *feature) for rank, feature in enumerate(ranked, start=1)],
        "importance_rank int, slot_name string, importance double",
    )
