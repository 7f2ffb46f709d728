"""Test the quality rules: exact counts and filtering of clean and corrupted text."""

import math
import random

from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    corrupt_text,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.divergence import jensen_shannon_distance, evaluate_documents


def test_base_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "b\n", "#<é "], [9, 2, 1], k=n)) for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x\n \n \nx\r\nx",
        "w " * 8,
        "w " * 9,
        generate_text(rng, 15_000) * 2,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[30])]
    result = evaluate_documents(
        with_conflicting_columns(documents(spark, rows), "n_words")
    )
    expected = [(doc_id, *brute_force.base_counts(text)) for doc_id, text in rows]
    assert_rows_equal(result.select(result.columns[:7]), expected)
    assert result.filter("base_failed AND kept").isEmpty()


def test_rejects_only_corrupted_text_and_mislabelled_languages(spark):
    rng = random.Random(5)
    languages = ["en", "de", None] * 30
    valid_rows = [
        (generate_text(rng, rng.randrange(25, 400), lang or "fr"), lang)
        for lang in languages
    ]
    valid_rows.append((generate_text(rng, 300, "fr"), "too rare for a reference"))
    invalid_rows = [
        (corrupt_text(rng, generate_text(rng, 400)), "en") for _ in range(6)
    ]
    invalid_rows.append((generate_text(rng, 300, "de"), "en"))
    docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(valid_rows + invalid_rows)]
    )
    kept_by_id = dict(rows_of(evaluate_documents(docs).select("doc_id", "kept")))
    assert kept_by_id == {
        doc_id: doc_id < len(valid_rows)
        for doc_id in range(len(valid_rows + invalid_rows))
    }


def test_distances_to_trusted_corpus_require_minimum_text_length(spark):
    rng = random.Random(6)
    trusted_docs = documents(
        spark, [(doc_id, generate_text(rng, 200), "en") for doc_id in range(12)]
    )
    docs = documents(
        spark, [(n, " ".join(map(str, range(n))), "en") for n in (25, 45, 90)]
    )
    result = evaluate_documents(docs, trusted=trusted_docs)
    null_flags = result.select(
        "doc_id", F.isnull("char_distance"), F.isnull("word_distance"), "kept"
    )
    assert_rows_equal(
        null_flags,
        [(25, True, True, True), (45, False, True, False), (90, *[False] * 3)],
    )


def test_jensen_shannon_distance_for_identical_disjoint_and_overlapping_distributions(
    spark,
):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = [
        jensen_shannon_distance(F.lit(left), F.lit(right)) for left, right in pairs
    ]
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert_rows_equal(
        spark.range(1).select(distances), [(0.0, 1.0, partial_overlap_distance)]
    )


def test_empty_input_returns_empty_result(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
