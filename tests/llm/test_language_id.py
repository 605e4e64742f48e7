"""Test predicted languages and language proportions on held-out texts."""

import random

import pytest

from riskframe.llm import language_id
from riskframe.llm.language_id import LanguageIdentifier, LanguageModel
from riskframe.workspace import create_local_dataframe
from tests.llm.made_up import SYLLABLES, generate_text

LABELLED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 60, language), language)
        for n, language in enumerate([*SYLLABLES] * 40)
    ]
    edge_cases = [
        (None, "kalo", "aa"),
        (-1, None, "aa"),
        (-2, "123", "digits"),
        (-3, "qqq", None),
    ]
    return create_local_dataframe(spark, rows + edge_cases, LABELLED_DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return LanguageIdentifier().fit(training)


def test_reloaded_model_classifies_short_held_out_texts(model, documents, tmp_path):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 50
    model.save(str(tmp_path / "model"))
    docs_df = documents(
        (n, generate_text(rng, 4, language).upper())
        for n, language in enumerate(languages)
    )
    predictions = sorted(
        LanguageModel.load(str(tmp_path / "model")).transform(docs_df).collect()
    )
    assert [row.proportions for row in predictions] == [
        {language: 1.0} for language in languages
    ]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_estimates_language_proportions_and_ignores_single_foreign_word(
    model, documents
):
    rng = random.Random(2)
    segments = {
        "aa": generate_text(rng, 600),
        "bb": generate_text(rng, 200, "bb"),
        "cc": generate_text(rng, 50, "cc"),
    }
    long_text = f"{generate_text(rng, 300_000)} {generate_text(rng, 600_000, 'cc')}"
    texts = [" ".join(segments.values()), f"{segments['aa']} schung", long_text]
    mixed_row, foreign_word_row, long_text_row = sorted(
        model.transform(documents(enumerate(texts))).collect()
    )
    letter_counts = {
        language: len(text.replace(" ", "")) for language, text in segments.items()
    }
    expected_proportions = {
        language: count / sum(letter_counts.values())
        for language, count in letter_counts.items()
    }
    assert mixed_row.proportions == pytest.approx(expected_proportions, abs=0.01)
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "aa",
        pytest.approx(expected_proportions["aa"], abs=0.01),
    )
    assert (
        foreign_word_row.proportions == {"aa": 1.0} and long_text_row.lang_pred == "cc"
    )


def test_texts_without_letters_are_undetermined(model, documents):
    docs_df = documents([(None, None), (1, ""), (1, ""), (2, " 12 + 3 = 15! ́ 😀")])
    assert [row[1:] for row in model.transform(docs_df).collect()] == [
        ("und", 0.0, {})
    ] * 4
    assert model.transform(documents([])).isEmpty()


def test_unknown_script_scores_low_regardless_of_length(model, documents):
    rows = model.transform(documents([(1, "漢字"), (2, "漢字 かな " * 500)])).collect()
    assert all(row.lang_pred in SYLLABLES and row.score < 0.5 for row in rows)


def test_model_fit_on_empty_input_predicts_undetermined(table, documents):
    empty_model = LanguageIdentifier().fit(table(LABELLED_DOCUMENTS_SCHEMA, []))
    assert empty_model.transform(documents([(1, "kalo")])).collect() == [
        (1, "und", 0.0, {})
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_classifies_languages_with_small_sample_and_capped_model_size(
    training, monkeypatch
):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 5000)
    small_model = LanguageIdentifier(docs_per_language=10).fit(training)
    predictions_df = small_model.transform(training.filter("doc_id >= 0")).join(
        training, "doc_id"
    )
    assert (
        small_model.log_chances.size <= 5000
        and predictions_df.filter("lang != lang_pred").isEmpty()
    )
