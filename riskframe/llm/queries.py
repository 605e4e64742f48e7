"""Corpus operators with production settings, each run on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS
from riskframe.llm.embedding_dedup import find_near_duplicate_vectors
from riskframe.llm.exact_dedup import TextIndex
from riskframe.llm.jaccard_join import JaccardJoin
from riskframe.llm.language_id import LanguageIdentifier
from riskframe.llm.mixing import mix_sources, compute_sampling_rates
from riskframe.llm.sentence_pieces import PieceTokenizer
from riskframe.llm.suffix_dedup import remove_duplicate_substrings
from riskframe.llm.toxicity import ToxicityClassifier, build_labelled_sentences


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return true for the third of ids excluded from training and reserved for evaluation."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin.of(DOCUMENTS.read(spark, sf_dir)).groups()


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(2, len(words) - 3))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster and a keep flag."""
    return find_near_duplicate_vectors(EMBEDDINGS.read(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language, excluding the held-out split from training."""
    docs = DOCUMENTS.read(spark, sf_dir)
    model = LanguageIdentifier().fit(docs.filter(~is_held_out()))
    return model.transform(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("proportions").alias("n_languages"),
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = DOCUMENTS.read(spark, sf_dir)
    mixed = mix_sources(docs, compute_sampling_rates(docs))
    return mixed.select("document.*", "rate", "n_copies", "copy_no", "place")


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = PieceTokenizer.load().encode(
        DOCUMENTS.read(spark, sf_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the held-out split's labels from training."""
    docs = DOCUMENTS.read(spark, sf_dir)
    labels = LABELS.read(spark, sf_dir)
    model = ToxicityClassifier().fit(
        build_labelled_sentences(docs, labels.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return model.transform(docs).select(
        "doc_id", held_out, "score", "predicted", "worst_term"
    )


def repeat_removal_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes; return per-document counts and output digests."""
    return remove_duplicate_substrings(DOCUMENTS.read(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return TextIndex.build(DOCUMENTS.read(spark, sf_dir)).duplicates()


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM normalised
"""
