"""Test benchmark matching against a reference edit distance, using randomly edited synthetic items."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal, table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.decontamination import (
    decontaminate,
    iter_edit_distances,
    find_benchmark_items,
)
from topicmill.llm.queries import SCHEMAS

QUESTION = "Which river, if any, flows uphill?"


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", text[pos] + "ü"]) + text[pos + 1 :]
    return text


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", min_size=1))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    match_masks = (
        sum((text_char == c) << pos for pos, c in enumerate(pattern))
        for text_char in text
    )
    distances = iter_edit_distances(match_masks, len(pattern), 1 << len(pattern) - 1)
    assert min(distances) == brute_force.min_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("percent", "block_chars"), [(10, 10**6), (25, 150), (0, 10**6)]
)
def test_finds_exactly_the_matches_within_edit_threshold(spark, percent, block_chars):
    rng = random.Random(percent)
    items = list(
        enumerate(generate_text(rng, n_words, "de") for n_words in (4, 5, 7, 10, 16))
    )
    variants = [
        apply_random_edits(rng, text, rng.randrange(len(text) // 6))
        for _, text in items * 12
    ]
    texts = [
        f"{generate_text(rng, n % 3, 'de')} {v} {generate_text(rng, n % 2)}"
        for n, v in enumerate(variants)
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(map(brute_force.normalized, texts))
        for item_id, item in items
        if 100 * (distance := brute_force.min_edit_distance(item, text))
        <= percent * len(item)
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = table(spark, SCHEMAS["benchmark"], items)
    result = find_benchmark_items(docs, benchmark, percent / 100, 1, block_chars)
    assert expected
    assert_rows_equal(result.selectExpr("doc_id", "inline(matches)"), expected)


def test_drops_only_contaminated_rows_regardless_of_case_whitespace_and_id(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, "y" * 30),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Which river"),
        (None, "if any, flows uphill?"),
    ]
    contaminated_rows = [
        (0, "WHICH river if\nany flows   uphill"),
        (9, "filler " * 300_000 + QUESTION),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *contaminated_rows, (10, "y" * 29)] * 2),
        "matches",
    )
    result = decontaminate(docs, table(spark, SCHEMAS["benchmark"], items))
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id", "text"), clean_rows * 2)
    assert_conflicting_columns_preserved(result)


def test_handles_empty_benchmark_or_documents(spark):
    benchmark = table(spark, SCHEMAS["benchmark"], [(1, QUESTION)])
    assert (
        decontaminate(documents(spark, [(1, QUESTION)]), benchmark.limit(0)).count()
        == 1
    )
    assert decontaminate(documents(spark, []), benchmark).isEmpty()
