"""Language identification using a mixture model, based on Lui, Lau and Baldwin (2014).

Each language is a distribution over hashed byte n-grams, which assigns a likelihood to every word.
A document is modelled as drawing each word from one of its languages, with mixture proportions
estimated by expectation-maximisation (EM). Languages are added in descending order of proportion,
and the set with the highest likelihood after a per-language penalty is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import random_fraction
from riskframe.llm.batches import (
    SLICE_BYTES,
    rebatch_by_size,
    get_bytes_and_offsets,
    map_text_batches,
    split_words,
)
from riskframe.llm.corpus import materialize, to_valid_utf8
from riskframe.ml.stages import FittedStage, Stage
from riskframe.operators.joins import lookup_join
from riskframe.session import spread

UNDETERMINED = "und"
# Caps the size of the broadcast model. With more than 128 languages, n-grams share fewer buckets.
MAX_MODEL_CELLS = 1 << 25

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.01
# Minimum likelihood of a word relative to its most likely language, so no single word dominates.
_LIKELIHOOD_FLOOR = 1e-3
_EM_STEPS = 12


@dataclass(eq=False)
class LanguageIdentifier(Stage):
    """Learns n-gram distributions from ``doc_id``, ``text`` and ``lang``.

    Training samples about ``docs_per_language`` documents per language, or all of them if there are
    fewer. Rows with no language label or no letters are ignored. Each additional language must
    improve a document's log-likelihood by ``penalty`` times the log of its word count.
    """

    docs_per_language: int = 10_000
    penalty: float = 3.0
    seed: int = 42

    def _fit(self, dataset: DataFrame) -> LanguageModel:
        labelled = dataset.filter(F.isnotnull("lang")).select(
            "doc_id", F.col("lang").cast("string"), "text"
        )
        doc_counts = materialize(labelled.groupBy("lang").count(), "languages")
        random_value = random_fraction(self.seed, "language-sample", "doc_id")
        sample = lookup_join(labelled, doc_counts, ["lang"], "doc_id")
        sample = sample.filter(random_value * F.col("count") < self.docs_per_language)

        cells_per_language = MAX_MODEL_CELLS // max(1, doc_counts.count())
        bits = max(1, min(_BUCKET_BITS, cells_per_language.bit_length() - 1))
        partial_counts = map_text_batches(
            spread(sample.select("lang", to_valid_utf8().alias("text"))),
            lambda batches: _count_ngrams(batches, bits),
            "lang string, bucket bigint, n double",
        )
        cells = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )

        languages = sorted(pc.unique(cells["lang"]).to_pylist())
        counts = np.zeros((len(languages), 1 << bits), np.float32)
        lang_indices = pc.index_in(
            cells["lang"], pa.array(languages, cells["lang"].type)
        )
        counts[lang_indices.to_numpy(), cells["bucket"].to_numpy()] = cells[
            "n"
        ].to_numpy()
        # Smooth with a fixed probability mass so unseen n-grams don't favour low-resource languages.
        probs = counts / counts.sum(axis=1, keepdims=True) + _SMOOTHING / (1 << bits)
        return LanguageModel(languages, np.log(probs), self.penalty)


@dataclass(eq=False)
class LanguageModel(FittedStage):
    """Returns ``doc_id``, ``lang_pred``, ``score`` and ``proportions`` per row, using only its text.

    ``proportions`` maps each selected language to its fraction of the letters. ``lang_pred`` is the
    language with the largest fraction, with ties broken by name. ``score`` is that fraction,
    discounted if an unselected language fits nearly as well, and by the fraction of the text in a
    script not seen in training. A text that is null or has no letters, or any text if the model is
    empty, gets 'und', score 0 and no proportions. Texts are never truncated, and duplicate rows and
    null ids pass through. No shuffle is required.
    """

    languages: list[str]
    log_chances: np.ndarray
    penalty: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_probs_bc = dataset.sparkSession.sparkContext.broadcast(self.log_chances)
        names = [*self.languages, UNDETERMINED]
        penalty = self.penalty
        slice_bytes = min(SLICE_BYTES // 2, 4 * SLICE_BYTES // len(names))

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = pa.array(names)
            for batch in rebatch_by_size(batches, max_bytes=slice_bytes):
                shares, confidence = _infer_languages(
                    batch["text"], log_probs_bc.value, penalty
                )
                predictions = np.column_stack([shares, ~shares.any(axis=1)]).argmax(
                    axis=1
                )
                rows, lang_indices = np.nonzero(shares)
                offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(
                    np.int32
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": labels.take(predictions),
                        "score": shares.max(axis=1, initial=0.0) * confidence,
                        "proportions": pa.MapArray.from_arrays(
                            offsets,
                            labels.take(lang_indices),
                            shares[rows, lang_indices],
                        ),
                    }
                )

        texts = spread(
            dataset.select(
                F.col("doc_id").cast("bigint"), to_valid_utf8().alias("text")
            )
        )
        schema = "doc_id bigint, lang_pred string, score double, proportions map<string, double>"
        return map_text_batches(texts, predict_batches, schema)


def _normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased, space-padded words with non-letters as spaces, and their letter counts."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    letters = pc.ascii_trim(letters, " ").cast(pa.string())
    return (
        pc.binary_join_element_wise("", letters, "", " "),
        pc.utf8_length(letters).to_numpy(),
    )


def _hash_ngrams(tokens: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram at each byte for each n, and the words' byte offsets.

    An n-gram that would cross a word boundary gets the sentinel bucket ``2 ** bits``.
    """
    data, offsets = get_bytes_and_offsets(tokens)
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    padded = np.append(data, np.zeros(_MAX_NGRAM_LENGTH, np.uint8))
    ngram = np.zeros(len(data), np.uint32)
    buckets = []
    for step in range(_MAX_NGRAM_LENGTH):
        ngram = (ngram << 8) | padded[step : step + len(data)]
        bucket = (ngram * np.uint32(0x9E3779B1)) >> (32 - bits)
        buckets.append(np.where(remaining_bytes > step, bucket, 1 << bits))
    return np.array(buckets), offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in rebatch_by_size(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            tokens, n_letters = _normalise_words(words.distinct)
            buckets, offsets = _hash_ngrams(tokens, bits)
            frequencies = np.bincount(words.codes, minlength=len(tokens)) * (
                n_letters > 0
            )
            frequencies = np.repeat(frequencies, np.diff(offsets))
            counts = sum(
                np.bincount(hashes, frequencies, (1 << bits) + 1) for hashes in buckets
            )
            totals[language] = totals.get(language, 0.0) + counts[:-1]
    for language, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(seen)), "bucket": seen, "n": counts[seen]}
        )


def _compute_word_likelihoods(
    tokens: pa.Array, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (languages, words) likelihood matrix and each word's fraction of known byte bigrams.

    Likelihoods are relative to each word's most likely language.
    """
    buckets, offsets = _hash_ngrams(tokens, log_probs.shape[1].bit_length() - 1)
    scores = np.empty((len(log_probs), len(tokens)), np.float32)
    for i, table in enumerate(log_probs):
        table = np.append(table, np.float32(0))
        scores[i] = np.add.reduceat(
            sum(table.take(hashes) for hashes in buckets), offsets[:-1]
        )
    # N-grams of different lengths cover the same letters, so average their log-likelihoods.
    relative = np.maximum(
        np.exp((scores - scores.max(axis=0)) / _MAX_NGRAM_LENGTH), _LIKELIHOOD_FLOOR
    )
    is_known = np.append(log_probs.max(axis=0) > log_probs.min(), True).astype(
        np.float32
    )
    return relative, np.add.reduceat(is_known.take(buckets[1]), offsets[:-1]) / np.diff(
        offsets
    )


def _infer_languages(
    texts: pa.Array, log_probs: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's letter shares by language and the confidence that none is missing."""
    shares = np.zeros((len(texts), len(log_probs)))
    confidence = np.zeros(len(texts))
    words = split_words(texts)
    tokens, n_letters = _normalise_words(words.distinct)
    has_letter = n_letters[words.codes] > 0
    if not len(log_probs) or not has_letter.any():
        return shares, confidence

    codes = words.codes[has_letter]
    n_words = np.bincount(words.rows[has_letter])
    rows = np.flatnonzero(n_words)
    n_words = n_words[n_words > 0]
    likelihoods, bigram_coverage = _compute_word_likelihoods(tokens, log_probs)
    likelihoods = likelihoods.take(codes, axis=1)
    lengths = n_letters[codes]
    proportions, confidence[rows] = select_languages(likelihoods, n_words, penalty)
    joint = np.repeat(proportions, n_words, axis=1) * likelihoods
    letter_counts = _sum_per_text(joint * (lengths / joint.sum(axis=0)), n_words)
    shares[rows] = (letter_counts / letter_counts.sum(axis=0)).T
    covered_letters = _sum_per_text(bigram_coverage[codes] * lengths, n_words)
    confidence[rows] *= covered_letters / _sum_per_text(lengths, n_words)
    return shares, confidence


def select_languages(
    likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best language set's proportions, shaped (languages, texts), and its confidence.

    ``likelihoods`` has shape (languages, words), with each text's ``n_words`` stored contiguously.
    """
    n_languages = len(likelihoods)
    cost = penalty * np.log1p(n_words)
    monolingual_scores = _sum_per_text(np.log(likelihoods), n_words)
    best_scores = monolingual_scores.max(axis=0)
    selected = (
        np.arange(n_languages)[:, None] == monolingual_scores.argmax(axis=0)
    ).astype(np.float32)

    full_mixture, upper_bound = _run_em(likelihoods, n_words, np.ones_like(selected))
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    for size in range(2, n_languages + 1):
        # No subset fits better than the full mixture, so this bound prunes most texts immediately.
        can_improve = upper_bound - (size - 1) * cost > best_scores
        if not can_improve.any():
            break
        rows = np.flatnonzero(can_improve)
        word_mask = np.repeat(can_improve, n_words)
        initial = (full_mixture * (ranks < size))[:, rows]
        proportions, scores = _run_em(
            likelihoods.compress(word_mask, 1), n_words[rows], initial
        )
        scores = scores - (size - 1) * cost[rows]
        improved = scores > best_scores[rows]
        best_scores[rows[improved]], selected[:, rows[improved]] = (
            scores[improved],
            proportions[:, improved],
        )
    alternative_odds = np.where(
        selected > 0, 0.0, np.exp(monolingual_scores - best_scores)
    ).sum(axis=0)
    return selected, 1 / (1 + alternative_odds)


def _run_em(
    likelihoods: np.ndarray, n_words: np.ndarray, proportions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from ``proportions`` and return the updated proportions and their log-likelihood."""
    for _ in range(_EM_STEPS):
        joint = np.repeat(proportions, n_words, axis=1) * likelihoods
        joint /= joint.sum(axis=0)
        proportions = _sum_per_text(joint, n_words) / n_words.astype(np.float32)
    marginal = (np.repeat(proportions, n_words, axis=1) * likelihoods).sum(axis=0)
    return proportions, _sum_per_text(np.log(marginal), n_words)


def _sum_per_text(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(n_words) - n_words, axis=-1)
