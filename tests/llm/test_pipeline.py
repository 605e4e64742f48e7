"""Test that each pipeline stage drops only the expected rows and passes its columns downstream."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskframe.llm.corpus import DOCUMENTS
from riskframe.llm.sentence_pieces import PieceTokenizer
from tests.llm.made_up import SYLLABLES, replace_random_words, generate_text


def test_stages_filter_expected_rows_and_preserve_schema(spark, documents, tmp_path):
    rng, languages = random.Random(0), [*SYLLABLES]
    valid_docs = {
        n: generate_text(rng, 60_000 if n == 5 else 120, languages[n % 3])
        for n in range(60)
    }
    multilingual_text = " ".join(
        generate_text(rng, 50, language) for language in languages
    )
    rejected_docs = {
        100: None,
        101: "",
        102: "12 34",
        103: multilingual_text,
        None: generate_text(rng, 50),
    }
    exact_duplicates = {104: valid_docs[0].replace(" ", "", 3)}
    near_duplicates = {105: replace_random_words(rng, valid_docs[3], 1)}
    rows = [
        *(valid_docs | rejected_docs | exact_duplicates | near_duplicates).items(),
        (2, valid_docs[2]),
    ]
    lang_col = F.when(
        F.col("doc_id") < 50, F.get(F.lit(languages), (F.col("doc_id") % 3).cast("int"))
    )
    docs_df = documents(rows).withColumn("lang", lang_col)

    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        outputs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(output_df.dtypes == docs_df.dtypes for output_df in outputs[:-1])
    known_language_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        sorted(row.doc_id for row in output_df.collect()) for output_df in outputs[1:]
    )
    assert (known_language_ids, exact_dedup_ids, near_dedup_ids) == (
        [*valid_docs, 104, 105],
        [*valid_docs, 105],
        [*valid_docs],
    )
    assert (
        encoded_ids == mixed_ids
        and len(mixed_ids) > len(set(mixed_ids))
        and set(mixed_ids) < set(valid_docs)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, documents, tmp_path, name, stage):
    assert stage(spark, documents([]), str(tmp_path)).count() == 0, name


def test_language_filter_drops_only_documents_without_letters_when_unlabelled(
    spark, documents, tmp_path
):
    docs_df = documents([(1, "kalo"), (2, "12"), (3, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_end_to_end_run_deduplicates_shuffles_and_tokenizes(spark, small_dir):
    texts = dict(DOCUMENTS.read(spark, small_dir).select("doc_id", "text").collect())
    reference_tokenizer = SentencePieceProcessor(
        model_proto=PieceTokenizer.load().model
    )
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert all(row.ids == reference_tokenizer.encode(texts[row.doc_id]) for row in rows)
    retained_ids = {row.doc_id for row in rows}
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > len(texts) / 3
    )
    n_ascending_pairs = sum(
        left.doc_id < right.doc_id for left, right in pairwise(rows)
    )
    assert n_ascending_pairs == pytest.approx(len(rows) / 2, rel=0.3)
    assert (
        sum(left.doc_id == right.doc_id for left, right in pairwise(rows))
        < len(rows) / 20
    )
