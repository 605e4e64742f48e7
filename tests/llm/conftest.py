"""Document fixtures for the corpus tests, and limit overrides that force large-scale code paths."""

from __future__ import annotations

import pytest

from riskframe.llm import (
    components,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    sentence_pieces,
    shingles,
    suffix_dedup,
)

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row_id",
    "key",
    "count",
    "rate",
    "score",
    "ids",
    "component_id",
    "document",
    "kept",
]


@pytest.fixture
def documents(table):
    """Return a DataFrame factory for (id, text) pairs that adds null and conflicting columns."""

    def create_documents(pairs):
        df = table("doc_id bigint, text string", pairs)
        extra_columns = [f"'{name}' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
        return df.selectExpr(
            "*", "string(NULL) AS lang", "string(NULL) AS source", *extra_columns
        )

    return create_documents


@pytest.fixture(params=["small", "as if huge"])
def any_scale(request, monkeypatch):
    """Run a test twice: with default limits, and with limits lowered to trigger overflow paths."""
    if request.param == "small":
        return
    request.getfixturevalue("as_if_huge")
    for module, limit_name, value in [
        (components, "LINKS_PER_TASK", 150),
        (shingles, "HOT_HOLDERS", 40),
        (jaccard_join, "HOLDERS_PER_SALT", 8),
        (exact_dedup, "MAX_BUCKET_ROWS", 20),
        (embedding_dedup, "HOSTS_PER_BUCKET", 2),
        (embedding_dedup, "TILE_SIDE", 48),
        (sentence_pieces, "MAX_COMMON_CHUNKS", 12),
        (suffix_dedup, "SUFFIXES_PER_BUCKET", 300),
        (suffix_dedup, "MAX_SPLITTERS", 150),
    ]:
        monkeypatch.setattr(module, limit_name, value)
