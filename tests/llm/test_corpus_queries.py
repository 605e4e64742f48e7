"""Test the built-in corpus queries against reference SQL and held-out accuracy thresholds."""

from pathlib import Path

import duckdb
import pytest

from riskframe.llm import queries
from riskframe.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS
from tests.brute_force import auc
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(small_dir):
    return str(Path(small_dir).with_name("sf0.01"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
    ],
    ids=["near duplicates", "exact duplicates"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(DOCUMENTS.path(data_dir)).create("documents")
    actual_df = query(spark, data_dir)
    expected = connection.sql(statement)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    rows = predictions_df.join(DOCUMENTS.read(spark, data_dir), "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows) > 0


def test_toxicity_accuracy_and_auc_on_held_out_documents(spark, data_dir):
    predictions_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = predictions_df.join(LABELS.read(spark, data_dir), "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert sum(row.predicted == row.toxic for row in rows) > 0.93 * len(rows)
    assert auc((row.toxic == 1, row.score) for row in rows) > 0.9


@pytest.mark.parametrize(
    ("query", "source", "figures"),
    [
        (queries.near_duplicate_embeddings, EMBEDDINGS, ["n_links", "component_id"]),
        (queries.piece_digests, DOCUMENTS, ["n_tokens"]),
        (
            queries.repeat_removal_digests,
            DOCUMENTS,
            ["n_bytes", "n_removed", "n_spans"],
        ),
    ],
    ids=["embeddings", "pieces", "repeats"],
)
def test_returns_one_non_null_row_per_input_row(
    spark, small_dir, query, source, figures
):
    result_df = query(spark, small_dir)
    input_df = source.read(spark, small_dir)
    ids = [
        sorted(row[0] for row in df.collect()) for df in (result_df.dropna(), input_df)
    ]
    assert ids[0] == ids[1]
    assert result_df.select(figures).dtypes == [(name, "bigint") for name in figures]


def test_mixed_sources_yields_about_one_epoch(spark, data_dir):
    n_documents = DOCUMENTS.read(spark, data_dir).count()
    assert queries.mixed_sources(spark, data_dir).count() == pytest.approx(
        n_documents, rel=0.15
    )
