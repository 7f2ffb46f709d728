"""Parse raw chat transcripts into role-labeled turns in a canonical format.

Transcripts identify speakers with various role markers, by personal name, or not at all, and
ordinary text can resemble a marker. A hidden Markov model resolves the ambiguity. Each state encodes
the speaker's role and whether the line starts a turn. The emissions are a few line features, the
first being the marker type. Viterbi decoding finds the most likely state sequence for a transcript.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.chunks import Columns, map_text_chunks, with_computed_columns

# The speaker names that transcripts commonly use for each role.
ROLE_ALIASES = {
    "system": ["system", "sys", "developer"],
    "user": ["user", "human", "customer", "prompter", "question", "q", "instruction"],
    "assistant": [
        "assistant",
        "ai",
        "bot",
        "model",
        "agent",
        "answer",
        "a",
        "response",
    ],
}
ROLES = list(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
_ROLE_NAME_PATTERN = r"([^\W\d_]{1,20})"
_ROLE_MARKER_PATTERN = re.compile(
    rf"(?:<\|im_start\|>{_ROLE_NAME_PATTERN}\b|<\|{_ROLE_NAME_PATTERN}\|>|\[{_ROLE_NAME_PATTERN}\]:?(?!\S)|\*\*{_ROLE_NAME_PATTERN}(?::\*\*|\*\*:)"
    rf"|#+ ?{_ROLE_NAME_PATTERN}(?::|$)|{_ROLE_NAME_PATTERN}:(?!\S)) ?"
)

# Line feature values share one index space. A role marker's value is the index of that role.
_FIRST_NAME, _SECOND_NAME, _OTHER_NAME, _UNMARKED, _IN_CODE, _BLANK = range(3, 9)
_AFTER_GAP, _AFTER_TEXT = range(9, 11)
_SHORT, _MEDIUM, _LONG = range(11, 14)
_ASKS, _TELLS = range(14, 16)
_FEATURE_SLICES = [slice(0, 9), slice(9, 11), slice(11, 14), slice(14, 16)]
_N_FEATURE_VALUES = 16

# State 2r starts a turn of role r and state 2r + 1 continues it. The last row is the initial state.
_N_STATES = 2 * len(ROLES)
_COUNTS_SHAPE = (_N_STATES + 1, _N_STATES + _N_FEATURE_VALUES)
_ROLE_BY_ALIAS = {
    alias: role
    for role, aliases in enumerate(ROLE_ALIASES.values())
    for alias in aliases
}


class _Line(NamedTuple):
    text: str
    marker_length: int
    features: tuple[int, int, int, int]


@dataclass(frozen=True)
class TranscriptParser:
    """HMM transcript parser, defined by its transition and emission log probabilities."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame | None = None) -> TranscriptParser:
        """Fit the model on all ``examples`` plus a weak prior, which alone handles clear markers.

        Each of an example's ``turns`` has a ``role`` and the ``raw`` transcript lines, including
        the marker. Turns with null raw text or an unknown role are skipped.
        """
        counts = _prior_counts()
        if examples is not None:
            valid_turns = F.filter(
                "turns", lambda turn: turn.role.isin(ROLES) & turn.raw.isNotNull()
            )
            training_df = examples.select(valid_turns.alias("turns")).filter(
                "size(turns) > 0"
            )
            line_counts = F.transform(
                "turns.raw", lambda raw: F.size(F.split(raw, "\n"))
            ).alias("sizes")
            training_df = training_df.select(
                F.array_join("turns.raw", "\n").alias("text"), "turns.role", line_counts
            )
            observed_counts = (
                map_text_chunks(training_df, _count, "cell int, n bigint")
                .groupBy("cell")
                .sum("n")
                .toArrow()
            )
            counts.ravel()[observed_counts[0].to_numpy()] += observed_counts[
                1
            ].to_numpy()
        transition_counts = counts[:, :_N_STATES]
        emission_counts = counts[:_N_STATES, _N_STATES:]
        return cls(
            _to_log_probabilities(transition_counts),
            np.hstack(
                [_to_log_probabilities(emission_counts[:, f]) for f in _FEATURE_SLICES]
            ),
        )

    def parse(self, transcripts: DataFrame) -> DataFrame:
        """Parse each ``text`` and add ``turns`` (``role``, ``text``) and their ChatML form, ``chat``.

        Existing columns with those names are overwritten. Markers and blank lines around a turn are
        stripped. Null or blank text yields no turns and an empty chat. Ties in likelihood are broken
        in ``ROLES`` order. Rows are parsed independently, so duplicates are allowed. Empty input
        produces empty output.
        """
        transitions = self.transitions
        emissions = self.emissions

        def parse_chunk(chunk: pa.RecordBatch) -> Columns:
            parsed_texts = (
                _parse_lines((text or "").strip()) for text in chunk["text"].to_pylist()
            )
            return {
                "turns": [
                    _build_turns(lines, _viterbi(lines, transitions, emissions))
                    for lines in parsed_texts
                ]
            }

        return with_computed_columns(
            transcripts, parse_chunk, _TURNS_SCHEMA
        ).withColumn("chat", render_chatml(F.col("turns")))


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML, escaping its special tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn.text, r"<\|(im_start|im_end)\|>", "<$1>")
        return F.concat(
            F.lit(TURN_START), turn.role, F.lit("\n"), text, F.lit(TURN_END + "\n")
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _parse_lines(transcript: str) -> list[_Line]:
    lines = []
    marker_type_by_name = {}
    in_code = False
    gap = _AFTER_GAP
    for text in transcript.split("\n"):
        stripped = text.strip()
        marker = None if in_code else _ROLE_MARKER_PATTERN.match(text.rstrip())
        if marker is None:
            marker_type = _IN_CODE if in_code else _UNMARKED if stripped else _BLANK
        elif (name := marker[marker.lastindex].lower()) in _ROLE_BY_ALIAS:
            marker_type = _ROLE_BY_ALIAS[name]
        else:
            marker_type = marker_type_by_name.setdefault(
                name, min(_FIRST_NAME + len(marker_type_by_name), _OTHER_NAME)
            )
        length_bucket = (
            _SHORT if len(stripped) < 40 else _MEDIUM if len(stripped) < 200 else _LONG
        )
        features = (
            marker_type,
            gap,
            length_bucket,
            _ASKS if stripped.endswith("?") else _TELLS,
        )
        lines.append(_Line(text, marker.end() if marker else 0, features))
        in_code ^= stripped.count("```") % 2 == 1
        gap = _AFTER_TEXT if stripped else _AFTER_GAP
    return lines


def _viterbi(
    lines: Sequence[_Line], transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence, with one state per line."""
    log_likelihoods = emissions.T[[line.features for line in lines]].sum(axis=1)
    best_scores = transitions[-1] + log_likelihoods[0]
    backpointers = []
    for log_likelihood in log_likelihoods[1:]:
        path_scores = best_scores[:, None] + transitions[:-1]
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + log_likelihood
    states = [int(best_scores.argmax())]
    for previous_states in reversed(backpointers):
        states.append(int(previous_states[states[-1]]))
    return states[::-1]


def _build_turns(lines: Sequence[_Line], states: Sequence[int]) -> list[dict[str, str]]:
    if not any(line.text for line in lines):
        return []
    turns = []
    for line, state in zip(lines, states):
        role, is_continuation = divmod(state, 2)
        if is_continuation:
            turns[-1][1].append(line.text)
        else:
            turns.append((ROLES[role], [line.text[line.marker_length :]]))
    texts = (
        "\n".join(turn_lines).rstrip().removesuffix(TURN_END).strip()
        for _, turn_lines in turns
    )
    return [{"role": role, "text": text} for (role, _), text in zip(turns, texts)]


def _count(chunk: pa.RecordBatch) -> Columns:
    """Count state transitions and feature emissions in a chunk of labeled examples."""
    counts = np.zeros(_COUNTS_SHAPE, np.int64)
    for example in chunk.to_pylist():
        turns = zip(map(ROLES.index, example["role"]), example["sizes"])
        states = [
            2 * role + (line_index > 0)
            for role, n_lines in turns
            for line_index in range(n_lines)
        ]
        features = np.array([line.features for line in _parse_lines(example["text"])])
        np.add.at(counts, ([_N_STATES, *states[:-1]], states), 1)
        np.add.at(counts, (np.array(states)[:, None], _N_STATES + features), 1)
    return {"cell": np.arange(counts.size), "n": counts.ravel()}


def _prior_counts() -> np.ndarray:
    """Return prior pseudocounts: markers start turns, speakers alternate, and code continues a turn."""
    system, user, assistant = (2 * role for role in range(len(ROLES)))
    counts = np.zeros(_COUNTS_SHAPE)
    transition_counts = counts[:, :_N_STATES]
    emission_counts = counts[:_N_STATES, _N_STATES:]
    transition_counts[:, [system, user, assistant]] = 0.1, 0.5, 0.5
    transition_counts[-1, [system, user]] = 1, 4
    emission_counts[:] = 1
    emission_counts[:, _FEATURE_SLICES[0]] = 0.01
    for role, next_start_state in enumerate([user, assistant, user]):
        start_state = 2 * role
        continuation_state = 2 * role + 1
        transition_counts[
            start_state : continuation_state + 1, [continuation_state, next_start_state]
        ] = 5
        emission_counts[start_state, [role, _UNMARKED, _AFTER_GAP]] = 10, 0.2, 2
        emission_counts[
            continuation_state, [_UNMARKED, _IN_CODE, _BLANK, _AFTER_TEXT]
        ] = (10, 2, 3, 3)
        emission_counts[
            continuation_state, [_FIRST_NAME, _SECOND_NAME, _OTHER_NAME]
        ] = 0.5
    emission_counts[[user, assistant], [_FIRST_NAME, _SECOND_NAME]] = 3
    return counts


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))
