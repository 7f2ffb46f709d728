"""Test repeated span removal against a brute-force count of all sliding windows."""

import random

import pytest

from tests.comparison import assert_rows_equal, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.repeated_spans import difference_cover, remove_repeated_spans


@pytest.mark.parametrize("period", range(1, 22))
def test_difference_cover_covers_every_offset(period):
    cover = difference_cover(period)
    for offset in range(period):
        assert any((position + offset) % period in cover for position in cover)


@pytest.mark.parametrize("window", [35, 4])
def test_removes_only_spans_of_at_least_window_length_at_every_alignment(spark, window):
    rng = random.Random(window)
    texts = [*EDGE_CASE_TEXTS, "echo " * window, "drum " * (window + 1)]
    for offset in range(22):
        for length in (window - 1, window, window + 9):
            span = generate_text(rng, length)
            texts += [
                f"{generate_text(rng, offset)} {span}",
                f"{span}\n{generate_text(rng, 5)}",
            ]
    rows = list(enumerate([*texts, generate_text(rng, 30_000) + " " + texts[-1]]))
    result = remove_repeated_spans(documents(spark, rows), window)
    actual = rows_of(result.select("doc_id", "n_words", "n_removed", "text"))
    actual = sorted((*counts, brute_force.words(text)) for *counts, text in actual)
    assert actual == brute_force.without_repeated_spans(rows, window)


def test_preserves_whitespace_columns_and_null_or_duplicate_ids(spark):
    rows = [(1, " x\n\na b c y\tz "), (1, "a  b\nc"), (None, "A b c"), (2, None)]
    rows += [(3, "p q r")] * 2
    result = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows), "N_WORDS"), window=3
    )
    full_text_spans = [{"start": 0, "end": 3}]
    assert_rows_equal(
        result.select("doc_id", "text", "n_words", "removed_spans"),
        [
            (1, " x\n\ny\tz ", 6, [{"start": 1, "end": 4}]),
            (1, "", 3, full_text_spans),
            (None, "A b c", 3, []),
            (2, None, 0, []),
            *[(3, "", 3, full_text_spans)] * 2,
        ],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
