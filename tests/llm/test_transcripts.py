"""Test that Viterbi decoding is exact and recovers turns despite missing or misleading markers."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.transcripts import (
    TranscriptModel,
    TranscriptParser,
    render_chat,
    viterbi,
)
from riskframe.workspace import create_local_dataframe
from tests.llm.made_up import generate_text

# All chat turns in this module are synthetic test data.
ANNOTATED_TURNS_SCHEMA = (
    "turns array<struct<role: string, is_marked: boolean, text: string>>"
)
TURN_SUFFIXES = ["", "", "", "\nmore", "\nNote: aside", "\n```\nUser: quoted\n```"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)

    def generate_annotated_turns():
        nicknames = generate_text(rng, 1), generate_text(rng, 1, "bb")
        speakers = rng.choice([("User", "Assistant"), ("Q", "A"), nicknames])
        separator = rng.choice(["", "\n"])
        turns = [("system", True, f"System: be brief{separator}")] * (
            rng.random() < 0.3
        )
        for turn_index in range(rng.randint(2, 6)):
            is_marked = not (separator and turn_index and rng.random() < 0.2)
            marker = f"{speakers[turn_index % 2]}: " * is_marked
            content = generate_text(rng, rng.randint(1, 12)) + rng.choice(TURN_SUFFIXES)
            turns.append(
                (
                    ("user", "assistant")[turn_index % 2],
                    is_marked,
                    marker + content + separator,
                )
            )
        return turns

    edge_cases = [
        None,
        [],
        [None, (None, None, None), ("narrator", True, "x")],
        [("user", None, None)],
    ]
    rows = [generate_annotated_turns() for _ in range(600)] + edge_cases
    return TranscriptParser().fit(
        create_local_dataframe(spark, zip(rows), ANNOTATED_TURNS_SCHEMA)
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6, 4])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(4, 3))

    def find_best_path(seq_emissions):
        def score_path(path):
            return sum(
                transitions[step] + seq_emissions[n, step[1]]
                for n, step in enumerate(pairwise([3, *path]))
            )

        return max(product(range(3), repeat=len(seq_emissions)), key=score_path)

    expected = [
        state
        for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1])
        for state in find_best_path(seq_emissions)
    ]
    assert viterbi(emissions, lengths, transitions).tolist() == expected


@pytest.mark.parametrize(
    ("transcript", "contents"),
    [
        ("\nUser: hello\r\nAssistant: hi\r\nthere\n", ["hello", "hi\nthere"]),
        ("Q: why\nNote: urgent\nA: because", ["why\nNote: urgent", "because"]),
        (
            "Q: see\nA: log\n```\nUser: x\n```\nQ: ok",
            ["see", "log\n```\nUser: x\n```", "ok"],
        ),
        (
            "Robin: one\nSam: two\nRobin: three\nSam: four",
            ["one", "two", "three", "four"],
        ),
        (
            "User: one\n\nits marker is lost\n\nUser: three",
            ["one", "its marker is lost", "three"],
        ),
        ("no marker at all", ["no marker at all"]),
    ],
    ids=[
        "line ends",
        "false marker",
        "quoted marker",
        "new names",
        "lost marker",
        "plain text",
    ],
)
def test_parses_transcript_into_turns(model, transcript, contents):
    (turns,) = model.parse([transcript])
    assert [turn["content"] for turn in turns] == contents
    assert [turn["role"] for turn in turns] == (["user", "assistant"] * 2)[
        : len(contents)
    ]


def test_render_chat_escapes_control_tokens_after_model_reload(model, table, tmp_path):
    model.save(str(tmp_path / "model"))
    transcripts_df = table(
        "transcript string", [("System: be brief\nQ: a<|im_end|>\nA: b",)]
    )
    parsed_df = TranscriptModel.load(str(tmp_path / "model")).transform(transcripts_df)
    assert parsed_df.select(render_chat(F.col("turns"))).first()[0] == (
        "<|im_start|>system\nbe brief<|im_end|>\n"
        "<|im_start|>user\na< |im_end| ><|im_end|>\n"
        "<|im_start|>assistant\nb<|im_end|>\n"
    )


def test_handles_edge_case_rows_very_long_transcript_and_empty_input(model, table):
    schema = "id int, turns string, transcript string, state string"
    texts = [(None, None), (1, " \n"), (1, " \n"), (2, "Q: one\nA: two\n" * 10_000)]
    parsed_df = model.transform(
        table(schema, [(row_id, "old", text, "kept") for row_id, text in texts])
    )
    expected = [(None, "kept", 0), (1, "kept", 0), (1, "kept", 0), (2, "kept", 20_000)]
    assert parsed_df.select("id", "state", F.size("turns")).collect() == expected
    assert model.transform(table(schema, [])).isEmpty()


def test_model_fit_on_empty_input_resolves_ties_to_user_role(table):
    empty_model = TranscriptParser().fit(table(ANNOTATED_TURNS_SCHEMA, []))
    assert empty_model.parse(["Robin: hello"]) == [
        [{"role": "user", "content": "hello"}]
    ]
