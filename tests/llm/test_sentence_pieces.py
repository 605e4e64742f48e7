"""Test that encoding deduplicated chunks matches SentencePiece's encoding of the full texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from riskframe.llm.sentence_pieces import PieceTokenizer
from tests.llm.made_up import generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load()


@pytest.mark.usefixtures("any_scale")
def test_token_ids_and_decoded_texts_match_sentencepiece(tokenizer, documents):
    rng = random.Random(0)
    reference_tokenizer = SentencePieceProcessor(model_proto=tokenizer.model)
    edge_case_fragments = [*" ▁\n\t\0é😀漢�", " " * 17, "the", "<s>", "<0x41>", "12"]
    texts = [
        *[generate_text(rng, 40, language) for language in ("aa", "bb", "cc") * 10],
        *[
            "".join(rng.choices(edge_case_fragments, k=rng.randint(1, 12)))
            for _ in range(300)
        ],
        *[None, "", "x" * 20_000, "x" * 20_000, generate_text(rng, 50_000)],
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, "other"),
    ]
    expected = [
        (doc_id, reference_tokenizer.encode(text or "")) for doc_id, text in rows
    ]
    expected = [
        (doc_id, token_ids, reference_tokenizer.decode(token_ids) or "")
        for doc_id, token_ids in expected
    ]
    encoded = tokenizer.encode(documents(rows), with_decoded=True).collect()
    assert sorted(map(tuple, encoded), key=repr) == sorted(expected, key=repr)


def test_encode_decode_round_trip(tokenizer, documents, table):
    rows = [(1, " two  spaces\nand 😀 "), (2, "")]
    assert sorted(tokenizer.decode(tokenizer.encode(documents(rows))).collect()) == rows
    null_tokens_df = table(
        "doc_id bigint, ids array<int>", [(None, None), (None, [None])]
    )
    assert tokenizer.decode(null_tokens_df).collect() == [(None, "")] * 2


def test_chunk_table_has_one_row_per_distinct_chunk(tokenizer, documents):
    chunks_df = tokenizer.chunk_table(
        documents([(1, "to be  to"), (2, "to")]).repartition(2)
    )
    assert dict(chunks_df.select("chunk", "n_uses").collect()) == {
        "▁to": 2,
        "▁be": 1,
        "▁▁to": 1,
    }


def test_handles_empty_input_and_null_text(tokenizer, documents):
    assert tokenizer.encode(documents([])).isEmpty()
    assert tokenizer.encode(documents([(1, None)])).collect() == [(1, [])]


def test_rejects_model_with_pieces_that_cross_whitespace(tokenizer, tmp_path):
    piece = "of▁the".encode()
    serialized_piece = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "crossing.model").write_bytes(tokenizer.model + serialized_piece)
    with pytest.raises(ValueError, match="cross whitespace"):
        PieceTokenizer.load(str(tmp_path / "crossing.model"))
