"""Test the Jaccard join's groups and similar pairs against a brute-force all-pairs comparison."""

import random

import pytest

from riskframe.llm import components
from riskframe.llm.jaccard_join import JaccardJoin
from tests.llm import brute_force
from tests.llm.made_up import replace_random_words, generate_text


def corpus():
    rng = random.Random(0)
    base_text = generate_text(rng, 80)
    shared_passage = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    long_text = generate_text(rng, 30_000)
    numbers = [str(n) for n in range(14)]
    texts = [
        *[base_text] * 30,
        *[replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(70)],
        *[
            f"{shared_passage} {generate_text(rng, rng.randint(5, 30))}"
            for _ in range(60)
        ],
        *[" ".join(rng.choices("ab", k=rng.randint(3, 60))) for _ in range(80)],
        *edit_chain,
        *[
            long_text,
            replace_random_words(rng, long_text, 20),
            long_text[: len(long_text) // 2],
        ],
        # One pair has similarity exactly 8/10; the 7/10 pair is connected transitively via 7/8.
        *[" ".join(numbers[:count]) for count in (14, 12, 11)],
        *[
            None,
            None,
            "",
            " \t\n",
            "One two",
            "one\x0btwo ",
            "one\xa0two",
            "É",
            "é",
            "x x x x x x",
        ],
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-5))


@pytest.mark.usefixtures("any_scale")
def test_groups_and_pairs_match_brute_force(documents):
    texts = corpus()
    shingle_sets = {
        doc_id: brute_force.word_shingles(text) for doc_id, text in texts.items()
    }
    edges = brute_force.similar_pairs(shingle_sets)
    roots = brute_force.components(texts, edges)
    join = JaccardJoin.of(documents(texts.items()))
    assert sorted(join.groups().collect()) == [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in texts
    ]

    identical_pairs = [
        pair for pair, (overlap, union) in edges.items() if overlap == union
    ]
    canonical_ids = brute_force.components(texts, identical_pairs)
    members_df, pairs_df = join.pairs()
    assert dict(members_df.collect()) == canonical_ids
    expected_pairs = [
        (*pair, *edges[pair])
        for pair in edges
        if all(canonical_ids[doc_id] == doc_id for doc_id in pair)
    ]
    assert sorted(pairs_df.collect()) == sorted(expected_pairs)


def test_custom_shingle_size_and_threshold(documents):
    texts = corpus()
    shingle_sets = {
        doc_id: brute_force.word_shingles(text, 2) for doc_id, text in texts.items()
    }
    groups_df = JaccardJoin.of(
        documents(texts.items()), shingle_words=2, threshold=0.55
    ).groups()
    expected = brute_force.components(
        texts, brute_force.similar_pairs(shingle_sets, 55)
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected


def test_near_duplicate_group_avoids_all_pairs_comparison(documents, monkeypatch):
    rng = random.Random(1)
    candidate_counts = []
    original_measure = JaccardJoin._measure
    monkeypatch.setattr(
        JaccardJoin,
        "_measure",
        lambda *args: candidate_counts.append(args[1].count())
        or original_measure(*args),
    )
    base_text = generate_text(rng, 200)
    groups_df = JaccardJoin.of(
        documents((n, replace_random_words(rng, base_text, 1)) for n in range(2000))
    ).groups()
    assert {row.component_id for row in groups_df.collect()} == {0} and sum(
        candidate_counts
    ) < 10 * 2000


def test_handles_duplicate_ids_null_ids_and_empty_input(documents):
    rows = [(1, "a b"), (1, "a b"), (2, "a a"), (2, "a b"), (2, None), (None, "a b")]
    assert sorted(JaccardJoin.of(documents(rows)).groups().collect()) == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    assert JaccardJoin.of(documents([])).groups().isEmpty()


def test_connected_components_of_path_and_star_graphs_across_partitions(
    table, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 25)
    ids = random.Random(2).sample(range(1000), 260)
    edges = [
        *zip(ids[:120], ids[1:121], strict=True),
        *((5000, leaf) for leaf in ids[130:]),
    ]
    roots = brute_force.components([*ids, 5000], edges)
    actual = components.connected_components(
        table("a bigint, b bigint", edges)
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
