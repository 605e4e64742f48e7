"""Test suffix-sort substring deduplication against a brute-force sliding-window count."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import suffix_dedup
from riskframe.llm.multikey_sort import multikey_ranks
from riskframe.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.made_up import replace_random_words, generate_text


def assert_equals_brute_force(documents, texts, window, **kwargs):
    actual = sorted(
        remove_duplicate_substrings(
            documents(enumerate(texts)), window, **kwargs
        ).collect()
    )
    assert [row.n_bytes for row in actual] == [
        len((text or "").encode()) for text in texts
    ]
    assert [
        (row.removed, row.kept) for row in actual
    ] == brute_force.remove_repeated_spans(texts, window)


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 20, b" "]), max_size=80),
    st.integers(1, 70),
)
def test_multikey_rank_equals_number_of_smaller_strings(parts, length):
    content = b"".join(parts) + bytes(length)
    substrings = [content[n : n + length] for n in range(len(content) - length + 1)]
    ranks = multikey_ranks(
        np.frombuffer(content, np.uint8), np.arange(len(substrings)), length
    )
    assert ranks.tolist() == list(map(sorted(substrings).index, substrings))


@pytest.mark.usefixtures("any_scale")
def test_deduplicates_identical_texts_shared_passages_and_periodic_texts(documents):
    rng = random.Random(0)
    base_text = generate_text(rng, 150)
    shared_passage = generate_text(rng, 60, "cc")
    text_to_split = generate_text(rng, 50)
    at_threshold = generate_text(rng, 60)[:200]
    below_threshold = generate_text(rng, 60)[:199]
    texts = [
        *[base_text] * 5,
        *[replace_random_words(rng, base_text, 3) for _ in range(8)],
        *[
            f"{generate_text(rng, n)} {shared_passage}{'éè'[n % 2]} {generate_text(rng, 30)}"
            for n in range(30)
        ],
        *[
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ],
        # The first two would duplicate the third if matches could cross document boundaries.
        *[text_to_split[:150], text_to_split[150:], text_to_split],
        *[
            f"{(repeated_text := generate_text(rng, 45))} | {repeated_text}",
            "a" * 201,
            "b" * 200,
            "xyz" * 300,
            "\0" * 500,
        ],
        *[None, "", generate_text(rng, 400)],
    ]
    assert_equals_brute_force(documents, texts, 200)


@pytest.mark.parametrize("window", [8, 13])
def test_matches_equal_suffixes_across_bucket_boundaries(
    documents, monkeypatch, window
):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BUCKET", 2)
    rng = random.Random(window)
    alphabet = "abc" if window == 8 else "ab"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(30)]
    assert_equals_brute_force(documents, texts + texts[:4], window, n_passes=2)


def test_removes_duplicate_at_end_of_very_long_text(documents):
    long_text = generate_text(random.Random(1), 900_000)
    first, second = sorted(
        remove_duplicate_substrings(
            documents([(1, long_text), (2, long_text[-300:] + "!")])
        ).collect()
    )
    assert (first.text, second.text) == (long_text[:-300], "!")


def test_handles_duplicate_rows_null_ids_and_empty_input(documents):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 60) for seed in range(3)
    )
    rows = [(1, text_a), (1, text_a), (1, text_b), (None, text_c), (None, None)]
    actual = (
        remove_duplicate_substrings(documents(rows), n_passes=1)
        .select("doc_id", "text")
        .collect()
    )
    expected = [(1, ""), (1, ""), (1, text_b), (None, text_c), (None, "")]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert remove_duplicate_substrings(documents([]), n_passes=1).isEmpty()
