"""Parse plain-text transcripts into chat turns with a hidden Markov model, and render as ChatML.

Each line's hidden state is a role and a line kind: it starts a turn with a speaker marker, starts
one without, or continues one. The observations are the line's marker and layout. Viterbi decoding
combines these with transition probabilities, so the model can ignore false markers, track unseen
speaker names and detect turns with missing markers.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import rebatch_by_size, map_text_batches
from riskframe.llm.corpus import to_valid_utf8
from riskframe.ml.stages import FittedStage, Stage
from riskframe.session import spread

ROLES = ("user", "assistant", "system", "tool")

_MARKED, _UNMARKED, _CONTINUES = _KINDS = range(3)
_N_STATES = len(ROLES) * len(_KINDS)
_START_STATE = _N_STATES
# Hash speaker names into buckets to bound the model size.
_NAME_BUCKETS = 1 << 16
_SMOOTHING = 1e-4
_BACK_OFF = 0.01
# Matches e.g. 'User:', '### Response:', '**Bot:**', '[system]', '<Anna>' and '<|assistant|>'.
_SPEAKER_MARKER_PATTERN = re.compile(
    r" {0,3}(<\||#{1,4} ?|\*\*|\[|<)?([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,19})?)"
    r"(?(1)(\|>|:\*\*|\*\*:?|\]:?|>|:)|(:))(?:[ \t]|$)"
)
_LINE_END_PATTERN = re.compile(r"\r?\n")


class _Line(NamedTuple):
    text: str
    marker_length: int
    features: tuple[str, ...]


@dataclass(eq=False)
class TranscriptParser(Stage):
    """Fits the HMM by counting transitions and line features over all annotated transcripts.

    Each row has a ``turns`` array of ``role``, ``is_marked`` and raw ``text``, including any
    marker. Joining the texts with newlines gives the transcript. Null arrays and turns whose role
    is null or not in ``ROLES`` are ignored.
    """

    def _fit(self, dataset: DataFrame) -> TranscriptModel:
        def count_observations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = Counter()
            for batch in batches:
                for turns in batch["turns"]:
                    counts.update(_iter_observations(turns.as_py() or []))
            if counts:
                columns = [*zip(*counts, strict=True), [*counts.values()]]
                yield pa.record_batch(columns, ["feature", "state", "n"])

        partial_counts = spread(dataset.select("turns")).mapInArrow(
            count_observations, "feature string, state bigint, n bigint"
        )
        totals = partial_counts.groupBy("feature", "state").sum("n").collect()
        transition_keys = [f"after {state}" for state in range(_N_STATES + 1)]
        features = sorted(
            {feature for feature, _, _ in totals}.difference(transition_keys)
        )
        feature_index = {
            feature: i for i, feature in enumerate(transition_keys + features)
        }
        counts = np.zeros((len(feature_index), _N_STATES))
        for feature, state, n in totals:
            counts[feature_index[feature], state] = n
        transition_counts = counts[: len(transition_keys)]
        emission_counts = counts[len(transition_keys) :]
        log_emissions = np.log(
            emission_counts / np.maximum(1, transition_counts.sum(axis=0)) + _SMOOTHING
        )
        return TranscriptModel(
            features, log_emissions, _estimate_log_transitions(transition_counts)
        )


@dataclass(eq=False)
class TranscriptModel(FittedStage):
    """Replaces ``transcript`` with ``turns`` of ``role`` and ``content``, without a shuffle.

    An existing ``turns`` column is overwritten, and other columns pass through. Only speaker
    markers and the blank lines around each turn are removed. Null or blank transcripts yield no
    turns, and long ones are not truncated. Ties go to the role listed first in ``ROLES``.
    """

    features: list[str]
    log_emissions: np.ndarray
    log_transitions: np.ndarray

    def parse(self, transcripts: list[str]) -> list[list[dict[str, str]]]:
        """Parse a small batch of transcripts into turns."""
        feature_index = {feature: i for i, feature in enumerate(self.features)}
        documents = [
            _extract_line_features(_LINE_END_PATTERN.split(text))
            for text in transcripts
        ]
        lines = [line for document in documents for line in document]
        if not lines:
            return [[] for _ in documents]
        # Unseen features map to a final row of zeros, which favours no state.
        emission_table = np.vstack([self.log_emissions, np.zeros(_N_STATES)])
        feature_ids = np.array(
            [
                [feature_index.get(feature, -1) for feature in line.features]
                for line in lines
            ]
        )
        log_emissions = sum(emission_table[column] for column in feature_ids.T)
        log_emissions[
            [not line.marker_length for line in lines], _MARKED :: len(_KINDS)
        ] = -np.inf
        lengths = np.array([len(document) for document in documents])
        paths = np.split(
            viterbi(log_emissions, lengths, self.log_transitions),
            np.cumsum(lengths)[:-1],
        )
        return [
            _build_turns(document, path)
            for document, path in zip(documents, paths, strict=True)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            turn_type = pa.struct({"role": pa.string(), "content": pa.string()})
            for batch in rebatch_by_size(batches, "transcript"):
                turns = pa.array(
                    self.parse(batch["transcript"].to_pylist()), pa.list_(turn_type)
                )
                yield batch.append_column("turns", turns).drop_columns("transcript")

        df = spread(
            dataset.drop("turns").withColumn("transcript", to_valid_utf8("transcript"))
        )
        null_turns = F.lit(None).cast("array<struct<role:string,content:string>>")
        return map_text_batches(
            df,
            parse_batches,
            df.withColumn("turns", null_turns).drop("transcript").schema,
        )


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping any ChatML control tokens in their content."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "< |$1| >"
        )
        parts = [
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit("<|im_end|>\n"),
        ]
        return F.concat_ws("", *parts)

    return F.concat_ws("", F.transform(turns, render_turn))


def viterbi(
    log_emissions: np.ndarray, lengths: np.ndarray, log_transitions: np.ndarray
) -> np.ndarray:
    """Decode the most likely state path of each sequence, vectorized across sequences.

    ``log_emissions`` has one row per step, with the sequences concatenated. The last row of
    ``log_transitions`` holds the transitions from the start state.
    """
    longest_first = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    negated_lengths = -lengths[longest_first]

    def get_step_indices(step: int) -> np.ndarray:
        return starts[: np.searchsorted(negated_lengths, -step)] + step

    scores = log_emissions.copy()
    backpointers = np.zeros(log_emissions.shape, np.int8)
    scores[get_step_indices(0)] += log_transitions[-1]
    for step in range(1, lengths.max()):
        indices = get_step_indices(step)
        candidate_scores = scores[indices - 1, :, None] + log_transitions[:-1]
        backpointers[indices] = candidate_scores.argmax(axis=1)
        scores[indices] += candidate_scores.max(axis=1)
    path = scores.argmax(axis=1)
    for step in range(lengths.max() - 1, 0, -1):
        indices = get_step_indices(step)
        path[indices - 1] = backpointers[indices, path[indices]]
    return path


def _extract_line_features(texts: list[str]) -> list[_Line]:
    """Extract the model's features for each line, skipping leading blank lines."""
    texts = texts[
        next((i for i, text in enumerate(texts) if text.strip()), len(texts)) :
    ]
    markers = [_SPEAKER_MARKER_PATTERN.match(text) for text in texts]
    name_counts = Counter(marker[2].lower() for marker in markers if marker)
    first_style = markers[0].group(1, 3) if markers and markers[0] else None

    lines = []
    speakers = {}
    last_speaker = None
    in_fence = False
    after_blank = False
    for text, marker in zip(texts, markers, strict=True):
        name_bucket = style_match = speaker_feature = "none"
        if marker:
            speaker_name = marker[2].lower()
            name_bucket = zlib.crc32(speaker_name.encode()) % _NAME_BUCKETS
            style_match = marker.group(1, 3) == first_style
            if style_match and not in_fence:
                speaker_index = min(3, speakers.setdefault(speaker_name, len(speakers)))
                speaker_feature = (
                    speaker_index,
                    name_counts[speaker_name] > 1,
                    speaker_name == last_speaker,
                )
                last_speaker = speaker_name
        is_blank = not text.strip()
        is_fence = text.startswith("```")
        features = (
            f"name {name_bucket}",
            f"style {style_match} {first_style is None}",
            f"speaker {speaker_feature}",
            f"layout {is_blank} {after_blank} {in_fence}",
            f"length {len(text).bit_length()}",
            f"asks {text.endswith('?')}",
        )
        lines.append(_Line(text, marker.end() if marker else 0, features))
        after_blank = is_blank
        in_fence = in_fence != is_fence
    return lines


def _iter_observations(turns: list[dict | None]) -> Iterator[tuple[str, int]]:
    """Yield ``(feature, state)`` pairs for each line, including one for its previous state."""
    texts, states = [], []
    for turn in (turn for turn in turns if turn and turn["role"] in ROLES):
        turn_lines = _LINE_END_PATTERN.split(turn["text"] or "")
        role_offset = ROLES.index(turn["role"]) * len(_KINDS)
        first_kind = _MARKED if turn["is_marked"] else _UNMARKED
        texts += turn_lines
        states += [role_offset + first_kind] + [role_offset + _CONTINUES] * (
            len(turn_lines) - 1
        )
    lines = _extract_line_features(texts)
    transitions = pairwise([_START_STATE, *states[len(states) - len(lines) :]])
    for line, (prev_state, state) in zip(lines, transitions, strict=True):
        yield from (
            (feature, state) for feature in (f"after {prev_state}", *line.features)
        )


def _estimate_log_transitions(transition_counts: np.ndarray) -> np.ndarray:
    """Estimate log transition probabilities, smoothed towards the next-speaker distribution.

    A continuation state can only follow a state with the same role.
    """
    role, kind = np.divmod(np.arange(_N_STATES + 1), len(_KINDS))
    starts_turn = kind[:-1] != _CONTINUES
    same_role = role[:-1] == role[:, None]
    probs = transition_counts / np.maximum(
        1, transition_counts.sum(axis=1, keepdims=True)
    )
    next_role_probs = (probs * starts_turn) @ same_role[:-1]
    smoothed = probs + _BACK_OFF * next_role_probs * starts_turn + _SMOOTHING
    return np.where(starts_turn | same_role, np.log(smoothed), -np.inf)


def _build_turns(lines: list[_Line], states: np.ndarray) -> list[dict[str, str]]:
    turns = []
    for line, state in zip(lines, states.tolist(), strict=True):
        role, kind = divmod(state, len(_KINDS))
        if kind != _CONTINUES:
            turns.append((ROLES[role], []))
        turns[-1][1].append(
            line.text[line.marker_length :] if kind == _MARKED else line.text
        )
    return [
        {"role": role, "content": "\n".join(turn_lines).strip("\n")}
        for role, turn_lines in turns
    ]
