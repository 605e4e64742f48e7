"""Credit scorecard: KNN imputation, SMOTE and a tuned random forest producing 300-850 scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.credit import DELIVERY, ID, SEED, STRICT_TIERS, TARGET
from riskframe.functions.scoring import score_from_risk
from riskframe.ml import tuning
from riskframe.ml.classifier import (
    ForestClassifier,
    predict_probability,
    rank_feature_importances,
)
from riskframe.ml.encoders import DesignMatrix, Standardiser
from riskframe.ml.forest import ForestSettings, RandomForest, vote_share
from riskframe.ml.imputers import NeighbourImputer, TableImputer
from riskframe.ml.learners import MAX_TRAINING_ROWS
from riskframe.ml.oversampling import Smote
from riskframe.ml.stages import FittedStage
from riskframe.neighbours import EXACT_REACH
from riskframe.operators.columns import FeatureCatalog, unpivot_finite, require_columns
from riskframe.operators.distributions import compute_density_curve, compute_histogram
from riskframe.operators.metrics import compute_binary_metrics, roc_auc
from riskframe.operators.profile import rank_columns_by_missing_count, table_shape
from riskframe.operators.rows import union_all
from riskframe.operators.sampling import TEST, TRAIN, stratified_split
from riskframe.operators.summaries import compute_summary_stats
from riskframe.plans.preparation import (
    MODEL_INPUTS,
    derive_scorecard_features,
    scorecard_table,
)
from riskframe.session import map_concurrently, run_concurrently, spread
from riskframe.workspace import materialize

# Random forest hyperparameter grid sampled by the random search.
SEARCH_GRID = {
    "n_trees": (100, 200, 300),
    "max_depth": (None, 10, 20, 30),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 2, 4),
    "balanced": (True, False),
}
N_CANDIDATES = 20
MAX_TRIAL_ROWS = 1_000
UNLABELLED = "unlabelled"

Candidates = Sequence[ForestSettings] | None
PreparedFit = Callable[[ForestSettings], PipelineModel]


def build_training_table(raw_df: DataFrame) -> DataFrame:
    """Return the labelled scorecard rows, materialized because fitting scans them repeatedly."""
    return materialize(
        spread(scorecard_table(raw_df).filter(F.isnotnull(TARGET))), "scorecard-table"
    )


def split_scorecard_table(raw_df: DataFrame) -> DataFrame:
    """Return the labelled scorecard rows with a stratified train/test ``split`` column."""
    split_df = stratified_split(scorecard_table(raw_df), TARGET, ID, SEED)
    return materialize(spread(split_df), "scorecard-table")


def build_preprocessing_stages(
    df: DataFrame, reach: float = EXACT_REACH
) -> list[Estimator]:
    """Build stages to KNN-impute (k=5) and scale numerics, and mode-impute and encode categoricals."""
    features = FeatureCatalog.resolve(df, STRICT_TIERS)
    return [
        TableImputer.by_type(df, features.categorical),
        NeighbourImputer(features.numerical, ID, reach=reach),
        Standardiser(features.numerical, missing=0.0),
        DesignMatrix(features.numerical, features.categorical),
    ]


@dataclass(eq=False)
class RiskScorer(FittedStage):
    """Pipeline stage after the forest that adds the risky-class ``probability`` and ``score``."""

    risky_class: Any
    class_no: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        risk_df = dataset.withColumn("probability", vote_share(self.class_no))
        return risk_df.withColumn("score", score_from_risk(F.col("probability")))


@dataclass(frozen=True)
class ScorecardResult:
    """The tuned model, each record's split and held-out score, and the job's reports."""

    model: PipelineModel
    scores: DataFrame
    reports: dict[str, DataFrame]


@dataclass(frozen=True)
class Scorecard:
    """Training, tuning and scoring jobs that predict the raw table's ``label`` column.

    Scores decrease as the probability of ``risky_class`` increases. It defaults to the second
    training class in sorted order; a ``ValueError`` is raised if no training row has it. Minority
    classes are oversampled with SMOTE if ``oversample`` is set, and a ``reach`` below 1 enables
    approximate nearest-neighbour search. The forest trains on a sample capped at
    ``max_training_rows``, or at ``max_trial_rows`` for the hundred fits of a hyperparameter search.
    """

    label: str = TARGET
    risky_class: Any = None
    oversample: bool = True
    reach: float = EXACT_REACH
    max_training_rows: int = MAX_TRAINING_ROWS
    max_trial_rows: int = MAX_TRIAL_ROWS

    def classifier(self, df: DataFrame) -> ForestClassifier:
        """Build an unfitted classifier for a scorecard table."""
        return ForestClassifier(
            build_preprocessing_stages(df, self.reach),
            RandomForest(
                TARGET,
                ID,
                SEED,
                max_training_rows=self.max_training_rows,
                in_batches=True,
            ),
            Smote(TARGET, ID, SEED, reach=self.reach) if self.oversample else None,
        )

    def train(self, raw_df: DataFrame) -> PipelineModel:
        """Fit the model with default hyperparameters on all labelled records."""
        train_df = build_training_table(self._labelled(raw_df))
        return self._prepare(train_df, self._risky_class_in(train_df))(ForestSettings())

    def tune(
        self, raw_df: DataFrame, candidates: Candidates = None
    ) -> tuple[PipelineModel, DataFrame]:
        """Return the best candidate refitted on the training split, and the trial results.

        The candidates default to twenty random samples from ``SEARCH_GRID``.
        """
        train_df, _ = self._split(raw_df)
        search, refit = self._search_and_prepare(
            train_df, self._risky_class_in(train_df), candidates
        )
        return refit(search.best), search.trials

    def score_unseen(
        self, raw_df: DataFrame, candidates: Candidates = None
    ) -> ScorecardResult:
        """Tune on 80% of the labelled records, then score the held-out and unlabelled records."""
        train_df, test_df = self._split(raw_df)
        search, refit = self._search_and_prepare(
            train_df, self._risky_class_in(train_df), candidates
        )
        model = refit(search.best)
        unlabelled_df = scorecard_table(self._labelled(raw_df)).filter(F.isnull(TARGET))
        scored_df = _score(
            model,
            test_df.unionByName(unlabelled_df.withColumn("split", F.lit(UNLABELLED))),
        )
        return ScorecardResult(
            model, _with_train_rows(scored_df, train_df), {"search": search.trials}
        )

    def build(
        self, raw_df: DataFrame, candidates: Candidates = None
    ) -> ScorecardResult:
        """Tune on 80% of the labelled records, score the rest, and report metrics and importances."""
        train_df, test_df = self._split(raw_df)
        risky_class = self._risky_class_in(train_df)
        search, refit = self._search_and_prepare(train_df, risky_class, candidates)
        tuned_classifier = self.classifier(test_df).with_settings(search.best)
        model, cross_validation_df = run_concurrently(
            raw_df.sparkSession,
            lambda: refit(search.best),
            lambda: tuning.cross_validate(tuned_classifier, test_df, risky_class),
        )
        scored_df = _score(model, test_df)
        score_values_df = unpivot_finite(scored_df, ["score"])
        group_keys = ["column_name"]
        reports = {
            "shape": table_shape(raw_df),
            "missing": rank_columns_by_missing_count(raw_df),
            "search": search.trials,
            "cross_validation": cross_validation_df,
            "test_metrics": _measure(scored_df, "split", risky_class),
            "importances": rank_feature_importances(model),
            "score_summary": compute_summary_stats(score_values_df, group_keys),
            "score_histogram": compute_histogram(score_values_df, group_keys),
            "score_density": compute_density_curve(score_values_df, group_keys),
        }
        return ScorecardResult(model, _with_train_rows(scored_df, train_df), reports)

    def compare_rebalancing(self, raw_df: DataFrame) -> DataFrame:
        """Compute test metrics per class rebalancing ``method`` on a shared split and design matrix."""
        split_df = split_scorecard_table(self._labelled(raw_df))
        baseline = replace(self, oversample=False).classifier(split_df)
        classifiers = {
            "none": baseline,
            "class_weights": baseline.with_settings(ForestSettings(balanced=True)),
            "smote": replace(self, oversample=True).classifier(split_df),
        }
        design = baseline.design(split_df, F.col("split") == TRAIN)
        risky_class = self._risky_class_in(design.training)

        def fit_and_predict(method: str) -> DataFrame:
            forest = classifiers[method].fit_design(design).stages[-1]
            predictions_df = predict_probability(forest, design.held_out, risky_class)
            columns = [
                F.lit(method).alias("method"),
                TARGET,
                "prediction",
                "probability",
            ]
            return materialize(predictions_df.select(columns), "predictions")

        return _measure(
            union_all(
                map_concurrently(raw_df.sparkSession, fit_and_predict, classifiers)
            ),
            "method",
            risky_class,
        )

    def _labelled(self, raw_df: DataFrame) -> DataFrame:
        require_columns(raw_df, [self.label], "the raw table")
        if self.label in MODEL_INPUTS:
            raise ValueError(
                f"{self.label} is an input of the scorecard and cannot be its label"
            )
        return raw_df.withColumn(TARGET, F.col(self.label))

    def _split(self, raw_df: DataFrame) -> list[DataFrame]:
        split_df = split_scorecard_table(self._labelled(raw_df))
        return [
            split_df.filter(F.col("split") == split_name)
            for split_name in (TRAIN, TEST)
        ]

    def _risky_class_in(self, train_df: DataFrame) -> Any:
        classes_df = train_df.select(TARGET).distinct()
        if self.risky_class is None:
            matches = classes_df.orderBy(TARGET).take(2)[1:]
            expected = "a second class"
        else:
            risky_label = F.lit(self.risky_class).try_cast(
                train_df.schema[TARGET].dataType
            )
            matches = classes_df.filter(F.col(TARGET) == risky_label).collect()
            expected = repr(self.risky_class)
        if not matches:
            raise ValueError(
                f"there is no risky class: no training row has {expected} as its label"
            )
        return matches[0][TARGET]

    def _search(
        self, train_df: DataFrame, risky_class: Any, candidates: Candidates
    ) -> tuning.SearchResult:
        candidates = candidates or tuning.draw_candidates(
            SEARCH_GRID, N_CANDIDATES, SEED
        )
        trial_classifier = replace(
            self, max_training_rows=self.max_trial_rows
        ).classifier(train_df)
        return tuning.search(trial_classifier, train_df, risky_class, candidates)

    def _search_and_prepare(
        self, train_df: DataFrame, risky_class: Any, candidates: Candidates
    ) -> tuple[tuning.SearchResult, PreparedFit]:
        """Run the search and prepare the final fit concurrently, as small trials leave cores idle."""
        search, refit = run_concurrently(
            train_df.sparkSession,
            lambda: self._search(train_df, risky_class, candidates),
            lambda: self._prepare(train_df, risky_class),
        )
        return search, refit

    def _prepare(self, train_df: DataFrame, risky_class: Any) -> PreparedFit:
        """Run the hyperparameter-independent steps and return a function that completes the fit."""
        classifier = self.classifier(train_df)
        design = classifier.design(train_df)
        examples = classifier.examples(design)

        def fit(settings: ForestSettings) -> PipelineModel:
            forest = classifier.with_settings(settings).forest.fit_examples(examples)
            scorer = RiskScorer(risky_class, forest.number_of(risky_class))
            return PipelineModel([*design.preprocessing.stages, forest, scorer])

        return fit


def build_delivery_features(deliveries_df: DataFrame) -> DataFrame:
    """Materialize the scorecard features and ``record_id`` of already deduplicated deliveries.

    A statement can be delivered in several versions, so the delivery ID is the model's ``id``.
    """
    key_columns = [F.col(DELIVERY).alias(ID), F.col(ID).alias("record_id")]
    derived_df = derive_scorecard_features(deliveries_df)
    features_df = derived_df.select(
        *key_columns, *FeatureCatalog.resolve(derived_df, STRICT_TIERS).names
    )
    return materialize(features_df, "deliveries")


def score_deliveries(model: PipelineModel, deliveries_df: DataFrame) -> DataFrame:
    """Predict the risk probability and score of each distinct delivery with a fitted scorecard."""
    return model.transform(build_delivery_features(deliveries_df)).select(
        F.col(ID).alias(DELIVERY), F.col("record_id").alias(ID), "probability", "score"
    )


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    columns = [ID, TARGET, "split", "probability", "score", "prediction"]
    return materialize(model.transform(df).select(columns), "scores")


def _with_train_rows(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    unscored_df = train_df.select(ID, TARGET, "split")
    return unscored_df.unionByName(
        scored_df.drop("prediction"), allowMissingColumns=True
    )


def _measure(predictions_df: DataFrame, group_key: str, risky_class: Any) -> DataFrame:
    auc_df = roc_auc(predictions_df, [group_key], risky_class).select(
        group_key, F.col("auc").alias("roc_auc")
    )
    return compute_binary_metrics(predictions_df, [group_key], risky_class).join(
        auc_df, group_key
    )
