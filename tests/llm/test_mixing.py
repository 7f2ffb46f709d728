"""Test that sampling rates meet the targets for the true domains when most documents are unlabelled."""

import random
from collections import Counter

import pytest

from tests.comparison import assert_rows_equal, rows_of, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.mixing import Mixture

LABEL_SCHEMA = "doc_id bigint, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    languages = rng.choices(["en", "de", "fr"], [7, 2, 1], k=3000)
    rows = [
        (n, generate_text(rng, rng.randrange(5, 40), lang), lang)
        for n, lang in enumerate(languages)
    ]
    labels = [*enumerate(languages[:300]), (0, None), (1, "unwanted"), (None, "en")]
    return documents(spark, rows), table(spark, LABEL_SCHEMA, labels)


def test_sample_matches_target_proportions_by_true_language(corpus):
    docs, labels = corpus
    mixture = Mixture.fit(
        docs, labels, {"en": 1, "de": 1, "fr": 2, "unseen": 5}, 40_000
    )
    assert mixture.wanted == {"de": 10_000, "en": 10_000, "fr": 20_000}
    assert mixture.expected == pytest.approx(mixture.wanted, rel=0.001)
    sampled_word_counts = Counter()
    for lang, text in rows_of(mixture.sample(docs).select("lang", "text")):
        sampled_word_counts[lang] += len(text.split())
    assert sampled_word_counts == pytest.approx(mixture.wanted, rel=0.1)


def test_mixed_documents_count_toward_both_domains_and_rates_clip_at_zero(spark):
    texts = ["x x x x"] * 10 + ["y y y y"] * 10 + ["x x y y"] * 10
    docs = documents(spark, enumerate(texts))
    mixture = Mixture.fit(
        docs, table(spark, LABEL_SCHEMA, [(0, "x"), (10, "y")]), {"x": 9, "y": 1}
    )
    rates = dict(rows_of(mixture.rates(docs).select("text", "rate")))
    assert len(mixture.steps) > 1
    assert rates == pytest.approx(
        {"x x x x": 2.4, "y y y y": 0.0, "x x y y": 0.6}, abs=0.01
    )


def test_samples_each_non_blank_document_once_without_labels(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "two")]
    docs = with_conflicting_columns(documents(spark, rows), "rate", "copies", "domain")
    sample = Mixture.fit(docs, table(spark, LABEL_SCHEMA, []), {"en": 1}).sample(docs)
    assert sample.columns == docs.columns
    assert_rows_equal(sample.select("doc_id", "text"), rows[3:])
    assert_conflicting_columns_preserved(sample)


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    assert (
        Mixture.fit(docs, table(spark, LABEL_SCHEMA, [(1, "en")]), {"en": 1})
        .rates(docs)
        .isEmpty()
    )
