"""Test near-duplicate line removal against a brute-force comparison with every earlier line."""

import random

import pytest

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.similar_lines import remove_similar_lines


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_line_deduplication_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    base_lines = [
        generate_text(rng, length) for length in (3, 5, 9, 10, 18, 18, 40, 400)
    ]
    lines = [
        replace_random_words(rng, rng.choice(base_lines), rng.randrange(4))
        for _ in range(600)
    ]
    lines += [
        generate_text(rng, rng.randrange(8)) for _ in range(300)
    ] + EDGE_CASE_TEXTS[1:] * 2
    rng.shuffle(lines)
    rows = [
        (-start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    result = remove_similar_lines(documents(spark, rows), threshold)
    assert_rows_equal(
        result.select("doc_id", "text"),
        brute_force.without_similar_lines(rows, threshold),
    )


@pytest.mark.parametrize("longer_first", [True, False])
def test_threshold_is_inclusive_at_every_line_length(spark, longer_first):
    lines = []
    for n in range(5, 305, 5):
        words = [f"{n}w{pos}" for pos in range(n)]
        lines += [
            " ".join(words),
            "\t".join(words[n // 5 :]),
            " ".join(words[: 4 * n // 5 - 1]),
        ]
    rows = [(1, "\n".join(lines if longer_first else reversed(lines)))]
    result = remove_similar_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    assert_rows_equal(result, [(*brute_force.without_similar_lines(rows, 0.8)[0], 60)])


def test_similarity_uses_distinct_words_regardless_of_position(spark):
    lines = ["x " * n + f"last{n}" for n in range(90, 104)] + [
        "x last97 more",
        "x  last96 ",
    ]
    result = remove_similar_lines(
        documents(spark, [(1, "\n".join(lines))]), threshold=2 / 3
    )
    assert result.first().text.split("\n") == lines[:-2]


def test_preserves_session_config(spark):
    config_keys = [
        "spark.sql.icu.caseMappings.enabled",
        "spark.sql.files.maxPartitionBytes",
    ]
    original_values = [spark.conf.get(key) for key in config_keys]
    remove_similar_lines(documents(spark, [(1, "one line")]))
    assert [spark.conf.get(key) for key in config_keys] == original_values


def test_preserves_blank_lines_columns_and_null_or_duplicate_ids(spark):
    duplicate_row = (2, "D C B A\n\nnew\n \nnew")
    rows = [
        (None, "a b c d e"),
        duplicate_row,
        duplicate_row,
        (3, "a b c"),
        (3, None),
        (4, ""),
    ]
    result = remove_similar_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines")
    )
    assert_rows_equal(
        result.select("doc_id", "text", "n_lines", "n_removed"),
        [
            (None, "a b c d e", 1, 0),
            *[(2, "\nnew\n ", 5, 2)] * 2,
            (3, "a b c", 1, 0),
            (3, None, 0, 0),
            (4, "", 0, 0),
        ],
    )
    assert_conflicting_columns_preserved(result)


def test_lowercases_unicode_and_splits_only_on_ascii_whitespace(spark):
    lines = ["ÉTÉ ΟΔΟΣ İ", "été οδος i\u0307", "a\u00a0b", "a b", "b\x0ba\r", "a\x1cb"]
    result = remove_similar_lines(documents(spark, [(1, "\n".join(lines))]))
    assert result.first().text.split("\n") == [
        "ÉTÉ ΟΔΟΣ İ",
        "a\u00a0b",
        "a b",
        "a\x1cb",
    ]


def test_preserves_blank_and_null_documents(spark):
    rows = [(1, " \n\n"), (2, ""), (3, None)]
    assert_rows_equal(
        remove_similar_lines(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_similar_lines(documents(spark, [])).isEmpty()
