"""Test the subsequence kernel against its definition, and the classifier on obfuscated insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.string_kernel import SubsequenceKernel
from riskframe.llm.toxicity import (
    ToxicityClassifier,
    ToxicityModel,
    build_labelled_sentences,
)
from riskframe.workspace import create_local_dataframe
from tests.llm.made_up import generate_text

# The texts and the insults in them are synthetic test data.
INSULTS = ["nincompoop", "blockhead", "dunce", "halfwit", "buffoon"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_document(rng, insult=""):
    sentences = [
        generate_text(rng, 8, "bb"),
        generate_text(rng, 8),
        f"{generate_text(rng, 3)} {insult} {generate_text(rng, 4)}",
    ]
    return ". ".join(rng.sample(sentences, 3))


@pytest.fixture(scope="module")
def sentences(spark):
    rng = random.Random(0)
    texts = [
        (n, generate_document(rng, rng.choice(INSULTS) if n < 60 else ""))
        for n in range(400)
    ]
    labels = [(n, int(n < 60)) for n in range(400)]
    edge_case_texts = [(None, "x"), (400, None), (401, "x")]
    edge_case_labels = [(0, 0), (400, 1), (401, None)]
    docs_df = create_local_dataframe(
        spark, texts + edge_case_texts + texts[:2], "doc_id bigint, text string"
    )
    return build_labelled_sentences(
        docs_df,
        create_local_dataframe(
            spark, [*labels, *edge_case_labels, (None, 1)], LABELS_SCHEMA
        ),
    )


@pytest.fixture(scope="module")
def model(sentences):
    return ToxicityClassifier(n_landmarks=128).fit(sentences)


def predict_labels(model, documents, texts):
    return [
        row.predicted
        for row in sorted(model.transform(documents(enumerate(texts))).collect())
    ]


def test_kernel_matches_sum_over_all_subsequences():
    def build_feature_vector(term):
        padded_term, weights = f"^{term}$", Counter()
        for size in (3, 4):
            for positions in combinations(range(len(padded_term)), size):
                if (gaps := positions[-1] - positions[0] + 1 - size) <= 2:
                    weights["".join(padded_term[n] for n in positions)] += 0.8**gaps
        norm = math.hypot(*weights.values())
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    terms = ["dunce", "dunxce", "dance", "banana", "a", "über", "漢字"]
    kernel = SubsequenceKernel()
    vectors = list(map(build_feature_vector, terms))
    term_array = pa.array(terms)
    expected = np.array(
        [
            [sum(a[subsequence] * b[subsequence] for subsequence in a) for b in vectors]
            for a in vectors
        ]
    )
    assert kernel.matrix(term_array, term_array) == pytest.approx(expected)
    weighted_sums = kernel.evaluate(
        term_array, kernel.expand(term_array, np.arange(7.0))
    )
    assert weighted_sums == pytest.approx(expected @ np.arange(7.0))


def test_only_sentences_containing_insults_are_labelled_toxic(sentences):
    toxic_texts = [row.text for row in sentences.filter("toxic").collect()]
    assert len(toxic_texts) == 60 and all(
        set(text.split()) & set(INSULTS) for text in toxic_texts
    )


def test_reloaded_model_classifies_held_out_documents(model, documents, tmp_path):
    rng = random.Random(1)
    model.save(str(tmp_path / "model"))
    texts = [generate_document(rng, insult) for insult in INSULTS * 10 + [""] * 200]
    predictions = predict_labels(
        ToxicityModel.load(str(tmp_path / "model")), documents, texts
    )
    assert predictions == [1] * 50 + [0] * 200 and len(model.landmarks) == 128


def test_flags_obfuscated_insults_but_not_similar_benign_words(model, documents):
    obfuscated = [
        "d.u.n.c.e",
        "H A L F W I T",
        "kalo,buffoon!!",
        "blockxhead",
        "ninncompoop",
    ]
    obfuscated += ["buffooon", "half1wit", "dunxce", "nincmpoop", "bl*ckhead"]
    assert predict_labels(model, documents, obfuscated) == [1] * len(obfuscated)
    assert (
        predict_labels(model, documents, ["dance", "buffalo", "head", "a b c d"])
        == [0] * 4
    )


def test_flags_single_insult_at_end_of_very_long_text(model, documents):
    long_text = generate_text(random.Random(2), 200_000) + " " + "x" * 1_000_000
    assert predict_labels(model, documents, [long_text, f"{long_text} dunce"]) == [0, 1]


def test_handles_edge_case_rows_and_empty_training_set(model, documents, table):
    docs_df = documents([(None, None), (1, ""), (1, ""), (2, "?!")])
    assert [row[1:] for row in model.transform(docs_df).collect()] == [
        (0.0, 0, None)
    ] * 4
    assert model.transform(documents([])).isEmpty()
    empty_model = ToxicityClassifier().fit(
        build_labelled_sentences(documents([]), table(LABELS_SCHEMA, []))
    )
    assert predict_labels(empty_model, documents, ["dunce"]) == [0]
