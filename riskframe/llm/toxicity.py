"""Toxicity classification using a subsequence string-kernel SVM with Nystroem approximation.

Training uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): each labelled
sentence is a bag of terms, scored by its most toxic term. Every term in a clean sentence must be
classified as clean, and at least one term in a toxic sentence, its *witness*, as toxic. A document
takes its maximum sentence score, so a single insult in a long text is not averaged away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import random_fraction
from riskframe.llm.corpus import materialize, to_valid_utf8
from riskframe.llm.string_kernel import SubsequenceKernel, fit_nystroem_svm
from riskframe.llm.terms import (
    TermScorer,
    fit_term_scorer,
    count_terms_by_label,
    with_top_term,
)
from riskframe.ml.stages import FittedStage, Stage
from riskframe.operators.rows import first_per_key
from riskframe.session import spread

# The score of a text that lies exactly on the SVM decision boundary.
TOXICITY_THRESHOLD = 0.7

_SCORE_SLOPE = 4.0
_SENTENCE_END_PATTERN = r"(?<=\w\w[.?])\s+|\n"
_INDICATORS_PER_DOCUMENT = 5
_HARD_TERMS_PER_STEP = 1_000
_MAX_WITNESSES = 4_000


def build_labelled_sentences(
    docs: DataFrame, labels: DataFrame, docs_per_label: int = 20_000, seed: int = 42
) -> DataFrame:
    """Build sentence-level ``text`` and ``toxic`` rows from document-level 0/1 ``labels``.

    Samples about ``docs_per_label`` documents per class, or all of them if there are fewer. Every
    sentence in a clean document is labelled clean. In a toxic document, the few sentences with the
    highest-scoring terms are labelled toxic, and the rest are dropped as ambiguous. Null labels
    and ids are ignored, and a document with conflicting labels is treated as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled = _draw(
        materialize(doc_labels.dropna(), "labels"),
        F.col("doc_id"),
        docs_per_label,
        seed,
    )
    # Sampling bounds the broadcast size: two small values per sampled document.
    texts = docs.select("doc_id", to_valid_utf8().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    texts = materialize(spread(texts), "labelled-documents")

    sentences = texts.withColumn(
        "text", F.explode(F.split("text", _SENTENCE_END_PATTERN))
    )
    scored = with_top_term(
        sentences.filter("toxic"), fit_term_scorer(texts), ["doc_id", "text"]
    )
    indicators = scored.filter("rating > 0").groupBy("doc_id", "term", "rating")
    indicators = indicators.agg(F.min("text").alias("text"))
    indicators = first_per_key(
        indicators, ["doc_id"], [F.desc("rating"), "term"], _INDICATORS_PER_DOCUMENT
    )
    indicators = indicators.withColumn(
        "strongest", F.max("rating").over(Window.partitionBy("doc_id"))
    )
    toxic_sentences = indicators.filter("2 * rating >= strongest").selectExpr(
        "doc_id", "text", "true AS toxic"
    )
    return materialize(
        toxic_sentences.union(sentences.filter("NOT toxic")).drop("doc_id"), "sentences"
    )


@dataclass(eq=False)
class ToxicityClassifier(Stage):
    """Fits a toxicity SVM on sentences with ``text`` and ``toxic`` columns, ignoring null labels.

    Samples about ``sentences_per_label`` sentences per class, or all of them if there are fewer.
    Each step uses Spark to select every toxic sentence's witness and to mine hard negatives, the
    clean terms that the current model scores highest. The SVM is then refitted on those few
    thousand terms, with ``n_landmarks`` landmarks taken from the most frequent witnesses and the
    hardest negatives. ``cost`` trades off training errors against margin width.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    sentences_per_label: int = 2_000_000
    n_landmarks: int = 768
    n_steps: int = 4
    cost: float = 10.0
    seed: int = 42

    def _fit(self, dataset: DataFrame) -> ToxicityModel:
        sentences = dataset.select(
            to_valid_utf8().alias("text"), F.col("toxic").cast("boolean")
        )
        sentences = _draw(sentences, F.col("text"), self.sentences_per_label, self.seed)
        toxic_sentences = materialize(sentences.filter("toxic"), "toxic-sentences")
        counts = count_terms_by_label(
            sentences.filter("NOT toxic"), lambda terms: [terms]
        )
        clean_terms = spread(
            materialize(counts.selectExpr("term", "n_clean AS count"), "clean-terms")
        )

        model = ToxicityModel(self.kernel, [], np.zeros(0), -1.0)
        scorer_factory = fit_term_scorer(sentences)
        hard_negatives = {}
        for _ in range(self.n_steps):
            witness_counts = (
                with_top_term(toxic_sentences, scorer_factory, [])
                .dropna()
                .groupBy("term")
                .count()
            )
            witnesses = _collect_top_terms(witness_counts, "count", _MAX_WITNESSES)
            if not witnesses:
                break
            if not model.landmarks:
                hard_negatives = _collect_top_terms(
                    clean_terms, "count", _HARD_TERMS_PER_STEP
                )
                model = self._solve(witnesses, hard_negatives, model)
            candidates = _score_terms(
                clean_terms, model, skip=list(hard_negatives)
            ).filter("rating > -1")
            hard_negatives |= _collect_top_terms(
                candidates, "rating", _HARD_TERMS_PER_STEP
            )
            model = self._solve(witnesses, hard_negatives, model)
            scorer_factory = model.margins
        return model

    def _solve(
        self,
        witnesses: dict[str, int],
        negatives: dict[str, int],
        prev_model: ToxicityModel,
    ) -> ToxicityModel:
        terms = pa.array([*witnesses, *negatives])
        labels = np.repeat([1.0, -1.0], [len(witnesses), len(negatives)])
        costs = self.cost * np.sqrt([*witnesses.values(), *negatives.values()])
        negative_scores = prev_model.margins()(terms[len(witnesses) :])
        witness_indices = np.arange(min(len(witnesses), self.n_landmarks // 2))
        negative_indices = len(witnesses) + np.argsort(-negative_scores, kind="stable")
        landmark_indices = np.append(witness_indices, negative_indices)[
            : self.n_landmarks
        ]

        kernel_matrix = self.kernel.matrix(terms, terms.take(landmark_indices))
        coefficients, bias = fit_nystroem_svm(
            kernel_matrix, kernel_matrix[landmark_indices], labels, costs
        )
        return ToxicityModel(
            self.kernel, terms.take(landmark_indices).to_pylist(), coefficients, bias
        )


@dataclass(eq=False)
class ToxicityModel(FittedStage):
    """Returns ``doc_id``, ``score``, ``predicted`` and ``worst_term`` per row, without a shuffle.

    The score ranges from 0 to 1 and increases with the highest term margin. ``predicted`` is 1 for
    scores of at least 0.7. Null texts and texts with no terms score 0, and a model trained without
    toxic sentences always predicts 0. Texts are not truncated, and duplicate rows and null ids are
    preserved.
    """

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    def margins(self) -> TermScorer:
        """Return a scorer that computes each term's signed distance from the decision boundary."""
        expansion = self.kernel.expand(
            pa.array(self.landmarks, pa.string()), self.coefficients
        )
        return lambda terms: self.kernel.evaluate(terms, expansion) + self.bias

    def _transform(self, dataset: DataFrame) -> DataFrame:
        texts = spread(dataset.select("doc_id", to_valid_utf8().alias("text")))
        log_odds = _SCORE_SLOPE * F.col("rating") + math.log(
            TOXICITY_THRESHOLD / (1 - TOXICITY_THRESHOLD)
        )
        score = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
        return with_top_term(texts, self.margins, ["doc_id"]).select(
            "doc_id",
            score.alias("score"),
            (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            F.col("term").alias("worst_term"),
        )


def _draw(
    df: DataFrame, sampling_key: Column, rows_per_label: int, seed: int
) -> DataFrame:
    """Sample about ``rows_per_label`` rows per value of ``toxic``, dropping null labels."""
    n_toxic, n_clean = df.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    class_size = F.when(F.col("toxic"), n_toxic).when(~F.col("toxic"), n_clean)
    return df.filter(
        random_fraction(seed, "toxicity-sample", sampling_key) * class_size
        < rows_per_label
    )


def _collect_top_terms(terms: DataFrame, order_by: str, limit: int) -> dict[str, int]:
    """Collect the top ``limit`` terms and their counts, in descending ``order_by`` order."""
    ranked = terms.orderBy(F.desc(order_by), "term").limit(limit)
    return {row["term"]: row["count"] for row in ranked.collect()}


def _score_terms(terms: DataFrame, model: ToxicityModel, skip: list[str]) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.margins()
        excluded_terms = pa.array(skip, pa.string())
        for batch in batches:
            filtered = batch.filter(pc.invert(pc.is_in(batch["term"], excluded_terms)))
            yield filtered.append_column("rating", pa.array(scorer(filtered["term"])))

    return terms.mapInArrow(score_batches, "term string, count bigint, rating double")
