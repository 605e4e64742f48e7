"""Corpus pipeline: language filtering, exact and near deduplication, mixing and tokenization.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns, including extra columns of any name. Null text is treated as
empty, text is never truncated, and empty input produces empty output.

The three filters are keyed on ``doc_id``. For duplicate ids, they keep at most the row whose text
sorts last. Rows with a null id are dropped because they cannot be traced downstream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import DOCUMENTS, deduplicate_by_id, materialize_at
from riskframe.llm.exact_dedup import TextIndex
from riskframe.llm.jaccard_join import JaccardJoin
from riskframe.llm.language_id import LanguageIdentifier
from riskframe.llm.mixing import mix_sources, compute_sampling_rates
from riskframe.llm.sentence_pieces import PieceTokenizer
from riskframe.sources import files
from riskframe.workspace import scratch_folder, scratch_scope

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a language score below ``MIN_LANGUAGE_SCORE``.

    The language identifier is trained on the input's ``lang`` column. If that column is all null,
    there are no training labels, so only documents with no letters are dropped.
    """

    def find_rejected(df: DataFrame) -> DataFrame:
        model = LanguageIdentifier().fit(df)
        if not model.languages:
            return df.filter(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
        return model.transform(df).filter(F.col("score") < MIN_LANGUAGE_SCORE)

    return _drop_rejected_docs(docs, find_rejected)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the smallest id."""
    return _drop_rejected_docs(
        docs, lambda df: TextIndex.build(df).duplicates().filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    is_duplicate = F.col("doc_id") != F.col("component_id")
    return _drop_rejected_docs(
        docs, lambda df: JaccardJoin.of(df).groups().filter(is_duplicate)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting sources by sqrt(size). Upsampled rows keep their id."""
    return mix_sources(docs, compute_sampling_rates(docs)).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens``, shuffled, keeping duplicates."""
    encoded_df = PieceTokenizer.load().encode(docs, scatter=True)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mix_sources", mix_to_target_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = DOCUMENTS.read(spark, sf_dir)
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark, name):
            docs = materialize_at(
                stage(spark, docs, sf_dir),
                files.join(scratch_dir, name),
                keep_order=True,
            )
    return docs


def _drop_rejected_docs(
    docs: DataFrame, find_rejected: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate by id and anti-join the rejected ids. Only those outlive the scratch scope."""
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    path = files.join(scratch_folder(spark, "rejected"), "ids")
    with scratch_scope(spark, "filter"):
        rejected_ids = materialize_at(find_rejected(docs).select("doc_id"), path)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
