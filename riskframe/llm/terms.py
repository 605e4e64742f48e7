"""Obfuscation-resistant tokenization, term counting and term scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.arrays import to_lists
from riskframe.llm.batches import (
    SLICE_BYTES,
    Tokens,
    rebatch_by_size,
    concat_ranges,
    map_text_batches,
    find_run_starts,
    split_words,
)

TermScorer = Callable[[pa.Array], np.ndarray]

MAX_INDICATOR_TERMS = 100_000

_MAX_TERM_LENGTH = 24
_MIN_SPACED_LETTERS = 3
_STEM_LENGTHS = (5, 7, _MAX_TERM_LENGTH + 1)


def split_terms(texts: pa.Array) -> Tokens:
    """Tokenize each text into lowercase terms, in no particular order.

    Each word yields its punctuation-separated parts and their concatenation, so 'i.d.i.o.t' and
    'you,idiot' both yield 'idiot'. Runs of single letters, such as 'i d i o t', are also joined.
    Long words are split into terms of at most ``_MAX_TERM_LENGTH`` characters.
    """
    words = split_words(texts)
    separated = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", " "
    )
    separated = pc.ascii_trim(separated, " ").cast(pa.string())
    joined = pc.replace_substring(separated, " ", "")
    variants = pc.if_else(
        pc.equal(separated, joined),
        joined,
        pc.binary_join_element_wise(separated, joined, " "),
    )

    letter_indices = np.flatnonzero(
        (pc.utf8_length(joined).to_numpy() == 1)[words.codes]
    )
    run_starts = find_run_starts(
        letter_indices - np.arange(len(letter_indices)) + words.rows[letter_indices]
    )
    run_lengths = np.diff(run_starts, append=len(letter_indices))
    is_spaced_word = run_lengths >= _MIN_SPACED_LETTERS
    joined_runs = pc.binary_join(
        to_lists(joined.take(words.codes[letter_indices]), run_lengths), ""
    )
    codes = np.append(words.codes, len(variants) + np.arange(is_spaced_word.sum()))
    rows = np.append(words.rows, words.rows[letter_indices[run_starts[is_spaced_word]]])
    variants = pa.concat_arrays([variants, joined_runs.filter(is_spaced_word)])

    is_long = pc.greater(pc.binary_length(variants), _MAX_TERM_LENGTH)
    chunked = pc.replace_substring_regex(
        variants.filter(is_long), rf"[^ ]{{{_MAX_TERM_LENGTH}}}", r"\0 "
    )
    terms = split_words(pc.replace_with_mask(variants, is_long, chunked))
    n_terms = np.bincount(terms.rows, minlength=len(variants))
    offsets = (np.cumsum(n_terms) - n_terms)[codes]
    counts = n_terms[codes]
    term_indices = np.repeat(offsets, counts) + concat_ranges(counts)
    return Tokens(terms.distinct, terms.codes[term_indices], np.repeat(rows, counts))


def with_top_term(
    texts: DataFrame, scorer_factory: Callable[[], TermScorer], keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols`` with the highest-scoring ``term`` in ``text`` and its ``rating``.

    Both are null if the text has no terms. Ties go to the term that sorts first.
    ``scorer_factory`` is called once per task.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = scorer_factory()
        for batch in rebatch_by_size(batches, max_bytes=2 * SLICE_BYTES):
            terms = split_terms(batch["text"])
            scored = pa.record_batch(
                {"term": terms.distinct, "rating": scorer(terms.distinct)}
            )
            order = pc.sort_indices(
                scored, [("rating", "ascending"), ("term", "descending")]
            )
            top_ranks = np.full(len(batch), -1)
            np.maximum.at(
                top_ranks, terms.rows, np.argsort(order.to_numpy())[terms.codes]
            )
            top_terms = scored.take(order.take(pa.array(top_ranks, mask=top_ranks < 0)))
            yield pa.record_batch(
                batch.select(keep_cols).columns + top_terms.columns, schema.names
            )

    schema = (
        texts.select(keep_cols).schema.add("term", "string").add("rating", "double")
    )
    return map_text_batches(texts, score_batches, schema)


def count_terms_by_label(
    labelled_df: DataFrame, get_variants: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """Count the toxic and clean rows containing each term variant returned by ``get_variants``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            terms = split_terms(batch["text"])
            is_toxic = np.asarray(batch["toxic"])
            for variant in get_variants(terms.distinct):
                encoded = variant.dictionary_encode(null_encoding="encode")
                vocab_size = len(encoded.dictionary)
                pairs = np.sort(
                    terms.rows * vocab_size + encoded.indices.to_numpy()[terms.codes]
                )
                rows, codes = np.divmod(
                    pairs[find_run_starts(pairs)], max(1, vocab_size)
                )
                n_toxic = np.bincount(codes[is_toxic[rows]], minlength=vocab_size)
                n_clean = np.bincount(codes, minlength=vocab_size) - n_toxic
                counts = {
                    "term": encoded.dictionary,
                    "n_toxic": n_toxic,
                    "n_clean": n_clean,
                }
                yield pa.record_batch(counts).drop_null()

    schema = "term string, n_toxic bigint, n_clean bigint"
    partial_counts = map_text_batches(
        labelled_df.select("text", "toxic"), count_terms, schema
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("n_toxic", "n_clean"))
    )


def fit_term_scorer(labelled_df: DataFrame) -> Callable[[], TermScorer]:
    """Return a factory for a scorer that sums the toxic-to-clean odds of a term and its stems."""
    odds = (F.col("n_toxic") / (F.col("n_clean") + 1)).alias("odds")
    indicators = (
        count_terms_by_label(labelled_df, _extract_stems)
        .select("term", odds)
        .filter("odds >= 1")
    )
    top_indicators = (
        indicators.orderBy(F.desc("odds"), "term").limit(MAX_INDICATOR_TERMS).toArrow()
    )
    broadcast_odds = labelled_df.sparkSession.sparkContext.broadcast(top_indicators)

    def score_terms(terms: pa.Array) -> np.ndarray:
        vocabulary = broadcast_odds.value["term"].cast(pa.string())
        odds = broadcast_odds.value["odds"]
        stem_odds = [
            odds.take(pc.index_in(stem, vocabulary)).fill_null(0.0)
            for stem in _extract_stems(terms)
        ]
        return sum(values.to_numpy() for values in stem_odds)

    return lambda: score_terms


def _extract_stems(terms: pa.Array) -> list[pa.Array]:
    """Return one array of term prefixes per stem length, with '$' marking the end of a term.

    A prefix is null if a shorter one already includes the whole term and its end marker.
    """
    terminated = pc.binary_join_element_wise(terms, "$", "")
    lengths = pc.utf8_length(terms)
    return [
        pc.if_else(
            pc.less(lengths, prev_length),
            None,
            pc.utf8_slice_codeunits(terminated, 0, length),
        )
        for prev_length, length in zip((0, *_STEM_LENGTHS), _STEM_LENGTHS, strict=False)
    ]
