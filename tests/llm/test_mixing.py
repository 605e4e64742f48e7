"""Test source mixing: Poisson copy counts, target source shares and global output ordering."""

import math
from collections import Counter

import numpy as np
import pytest

from riskframe.llm.mixing import mix_sources, compute_sampling_rates


@pytest.fixture
def sourced(spark):
    source_expr = (
        "if(id < 20000, 'large', if(id < 24000, 'small', if(id < 24100, '', NULL)))"
    )
    return spark.range(25_000).selectExpr(
        "id AS doc_id", "'tëxt' AS text", f"{source_expr} AS source"
    )


@pytest.mark.usefixtures("any_scale")
def test_poisson_sampling_matches_source_weights(sourced):
    rates_df = compute_sampling_rates(
        sourced, {"large": 6, "small": 3, None: 1, "absent": 5}, epochs=2
    )
    expected = {"large": 1.5, "small": 3.75, None: 5000 / 900, "": 0}
    assert dict(rates_df.select("source", "rate").collect()) == pytest.approx(expected)

    mixed_df = mix_sources(sourced, rates_df)
    rows = mixed_df.select("document.*", "copy_no", "n_copies", "place").collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"large": 30_000, "small": 15_000, None: 5000}, rel=0.05
    )
    copy_counts = Counter(row.doc_id for row in rows)
    assert all(
        1 <= row.copy_no <= row.n_copies == copy_counts[row.doc_id] for row in rows
    )
    histogram = Counter(copy_counts[doc_id] for doc_id in range(20_000))
    for n in range(7):
        probability = math.exp(-1.5) * 1.5**n / math.factorial(n)
        assert histogram[n] / 20_000 == pytest.approx(probability, abs=0.01)

    assert rows == sorted(rows, key=lambda row: row.place)
    assert abs(np.corrcoef(range(len(rows)), [row.doc_id for row in rows])[0, 1]) < 0.02


def test_mixing_depends_on_seed_but_not_partitioning(sourced):
    docs_df = sourced.filter("doc_id % 50 = 0")
    rates_df = compute_sampling_rates(docs_df)
    baseline = mix_sources(docs_df, rates_df).collect()
    assert mix_sources(docs_df.repartition(3), rates_df).collect() == baseline
    assert mix_sources(docs_df, rates_df, seed=1).collect() != baseline


def test_default_shares_are_proportional_to_square_root_of_size(table):
    docs_df = table(
        "text string, source string", [("x" * 9, "a"), ("x", "b"), (None, "c")]
    )
    shares = dict(
        compute_sampling_rates(docs_df).select("source", "target_share").collect()
    )
    assert shares == {"a": 0.75, "b": 0.25, "c": 0}
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs_df, {"a": -1})


def test_handles_high_rates_nulls_duplicates_and_conflicting_columns(documents):
    docs_df = documents([(1, "a"), (1, "a"), (None, "b"), (2, None), (3, "")])
    mixed_df = mix_sources(
        docs_df, compute_sampling_rates(docs_df, epochs=2000)
    ).select("document.*")
    expected = {row: 2000 * count for row, count in Counter(docs_df.collect()).items()}
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == pytest.approx(expected, rel=0.1)


def test_handles_very_long_text_and_empty_input(documents):
    long_text_df = documents([(1, "x" * 3_000_000)])
    empty_df = documents([])
    mixed_df = mix_sources(
        long_text_df, compute_sampling_rates(long_text_df, epochs=12)
    )
    assert set(mixed_df.selectExpr("length(document.text)").collect()) == {(3_000_000,)}
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).isEmpty()
