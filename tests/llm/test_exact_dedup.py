"""Test that the extendible hash index groups exactly the texts equal up to ASCII whitespace."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from riskframe.llm import exact_dedup
from riskframe.llm.exact_dedup import Bucket, Directory, TextIndex

TEXTS = [
    *["the same text"] * 150,
    *[f"text {n % 200}" for n in range(260)],
    *["the  same\ttext\r\n", "thesametext", "The same text", "the\xa0same text"],
    *[
        None,
        "",
        " \x0b\x0c",
        "😀 a",
        "😀a  ",
        "long " * 400_000,
        "long" * 400_000,
        "long" * 400_001,
    ],
]


@pytest.mark.usefixtures("any_scale")
@pytest.mark.parametrize("key_bits", [62, 4], ids=["whole keys", "colliding keys"])
def test_duplicate_groups_match_brute_force(documents, monkeypatch, key_bits):
    monkeypatch.setattr(exact_dedup, "KEY_BITS", key_bits)
    groups, expected = defaultdict(list), []
    for doc_id, text in enumerate(TEXTS):
        groups[re.sub("[ \t-\r]", "", text or "")].append(doc_id)
    for normalized_text, doc_ids in groups.items():
        canonical_id = min(
            doc_ids, key=lambda doc_id: (-len(TEXTS[doc_id] or ""), doc_id)
        )
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected += [
            (doc_id, canonical_id, len(doc_ids), doc_id == canonical_id, digest)
            for doc_id in doc_ids
        ]
    actual_df = TextIndex.build(documents(enumerate(TEXTS))).duplicates()
    assert sorted(actual_df.collect()) == sorted(expected)


def test_only_overfull_buckets_split_and_hot_key_overflows():
    directory = Directory.grow(
        {0b000: 3, 0b100: 4, 0b110: 2, 0b111: 25}, max_depth=3, capacity=10
    )
    assert directory.buckets == [
        Bucket(0, 1, 1),
        Bucket(2, 2, 1),
        Bucket(6, 3, 1),
        Bucket(7, 3, 3),
    ]
    assert (directory.depth, directory.n_pages) == (3, 6)


def test_saved_index_spreads_duplicates_across_pages_and_supports_lookup(
    spark, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "MAX_BUCKET_ROWS", 20)
    TextIndex.build(documents(enumerate(TEXTS)), str(tmp_path / "index"))
    index = TextIndex.open(spark, str(tmp_path / "index"))
    assert max(size for _, size in index.entries.groupBy("page").count().collect()) < 40
    new_df = documents([(1, "text7"), (2, "text 700"), (3, None)])
    assert sorted(index.find(new_df).collect()) == [(1,), (3,)]


def test_growing_existing_directory_splits_but_never_merges_buckets():
    initial_buckets = [Bucket(0, 2, 1), Bucket(1, 2, 1), Bucket(1, 1, 1)]
    directory = Directory.grow(
        {0b00: 25, 0b10: 8, 0b11: 8}, max_depth=2, capacity=10, start=initial_buckets
    )
    assert directory.buckets == [
        Bucket(0, 2, 3),
        Bucket(1, 2, 1),
        Bucket(2, 2, 1),
        Bucket(3, 2, 1),
    ]
    assert (
        Directory.grow({}, max_depth=2, capacity=10, start=initial_buckets).buckets
        == initial_buckets
    )


def test_incremental_index_matches_full_build(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_BUCKET_ROWS", 40)
    monkeypatch.setattr(exact_dedup, "KEY_BITS", 7)
    first_batch = list(enumerate(TEXTS))[::3]
    second_batch = list(enumerate(TEXTS))[1::3]
    # One text gains a longer duplicate and overflow pages, shifting the pages of unchanged buckets.
    third_batch = [(1000 + n, "text 3") for n in range(90)] + [
        (999, "text   3"),
        (None, None),
    ]
    initial_index = TextIndex.build(documents(first_batch))
    extended_index = initial_index.extend(documents(second_batch)).extend(
        documents(third_batch)
    )
    full_index = TextIndex.build(documents(first_batch + second_batch + third_batch))
    assert Counter(extended_index.duplicates().collect()) == Counter(
        full_index.duplicates().collect()
    )
    assert len(extended_index.directory.buckets) > len(initial_index.directory.buckets)
    assert initial_index.entries.count() == len(first_batch)


def test_extend_handles_empty_index_and_empty_batch(documents):
    index = TextIndex.build(documents([])).extend(documents([(1, "a"), (2, "a ")]))
    actual = index.extend(documents([])).duplicates().collect()
    assert sorted(row[:4] for row in actual) == [(1, 2, 2, False), (2, 2, 2, True)]


def test_keeps_one_of_duplicate_rows_and_ranks_null_ids_last(documents):
    actual_df = TextIndex.build(
        documents([(None, "a"), (7, "a"), (7, "a"), (None, "b")])
    ).duplicates()
    expected = [
        (None, 7, 3, False),
        (7, 7, 3, True),
        (7, 7, 3, False),
        (None, None, 1, True),
    ]
    assert Counter(row[:4] for row in actual_df.collect()) == Counter(expected)
    assert TextIndex.build(documents([])).duplicates().isEmpty()
