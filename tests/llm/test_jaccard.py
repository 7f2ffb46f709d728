"""Test the shingle similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from tests.comparison import (
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    written_tables,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.gram_counts import CorpusNGrams, to_ngram_ids
from topicmill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(3, 0.9, block_shingles=5000),
        SimilarityConfig(1, 0.5, 5),
    ],
)
def test_groups_and_degrees_match_brute_force(spark, similarity):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two words",
        "words two",
        "É a",
        "é a",
    ]
    for length in (12, 30, 90, 250):
        base_text = generate_text(rng, length)
        texts += [
            replace_random_words(rng, base_text, rng.randrange(5)) for _ in range(25)
        ]
    words = generate_text(rng, 300).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [" ".join(words[-length:]) for length in range(8, 24)]
    long_text = generate_text(rng, 20_000)
    rows = list(
        zip(
            rng.sample(range(-500, 500), 1000),
            [*texts, long_text, replace_random_words(rng, long_text, 50)],
        )
    )
    expected = brute_force.shingle_groups(
        rows, similarity.shingle_words, similarity.threshold
    )
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows), similarity), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (6, "A B"),
        (6, "c"),
        (None, "d"),
        (7, None),
        (8, None),
    ]
    deduplicated_docs = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "is_first")
    )
    assert_rows_equal(deduplicated_docs.select("doc_id", "text"), [rows[0], *rows[3:]])
    assert_conflicting_columns_preserved(deduplicated_docs)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_groups_edge_case_rows_without_shuffling_shingles_twice(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (None, "A B"),
        (None, "d"),
        (2, None),
        (3, ""),
    ]
    with written_tables() as written_dfs:
        groups = find_near_duplicate_groups(documents(spark, rows))
    duplicate_rows = [(1, 1, 1, 2), (1, 1, 1, 2), (None, 1, 1, 2)]
    assert_rows_equal(
        groups,
        [*duplicate_rows, (1, 1, 1, 0), (None, 1, None, 0), (2, 0, 2, 0), (3, 0, 3, 0)],
    )

    plans = [get_physical_plan(df) for df in written_dfs]
    assert (
        sum(plan.count("MapInArrow deal") for plan in plans) == 2
    ), "once in each pass"
    (link_plan,) = (plan for plan in plans if "MapInArrow link_all" in plan)
    assert "REBALANCE" not in link_plan


def test_per_block_counts_match_count_table_lookup(spark):
    docs = documents(
        spark, [(1, "often " * 300 + "twice"), (2, "twice once often"), (3, None)]
    )
    ngrams = CorpusNGrams.of(
        docs, lambda block: to_ngram_ids(block.words), per_word=1, passes=2
    )
    for by_block in (False, True):
        counts = ngrams.join(
            ngrams.count(2, by_block), lambda _, n: {"n": n}, "n bigint"
        )
        assert sorted(rows_of(counts)) == [(0,), (2,), (2,), *[(301,)] * 301]
