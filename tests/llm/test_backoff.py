"""Test Stupid Backoff scores against a dictionary-based reference model."""

import math
import random

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.backoff import BackoffModel, score_corpus


def test_score_corpus_uses_leave_one_out_counts(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(200)) for _ in range(20)] + [
        "spam " * 50,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, "TH AN"), (None, "th an er")]
    rows.append((99, "th " * 500_000))
    corpus_counts = brute_force.count_ngrams([text for _, text in rows], 3)
    leave_one_out = {
        text: corpus_counts - brute_force.count_ngrams([text], 3) for _, text in rows
    }
    expected = [
        (doc_id, *brute_force.compute_backoff_stats(text, leave_one_out[text], 3))
        for doc_id, text in rows
    ]
    scores = score_corpus(with_conflicting_columns(documents(spark, rows), "n_words"))
    assert_rows_equal(scores.drop("perplexity"), expected, within=1e-6)


def test_trained_model_backs_off_one_order_at_a_time(spark):
    model = BackoffModel.train(
        documents(spark, [(1, "a b c"), (2, "a b d"), (3, "b c e")])
    )
    scores = model.score(documents(spark, [(7, "a b c"), (8, "d c e z"), (9, None)]))
    seen_score = math.log10(3 / 10 * 2 / 2 * 1 / 2)
    unseen_score = math.log10(
        2 / 10 * (0.4 * 3 / 10) * (0.4 * 1 / 2) * (0.4 * 0.4 * 1 / 10)
    )
    expected = [
        (7, 3, 0, 0, seen_score, 10 ** (-seen_score / 3)),
        (8, 4, 1, 3, unseen_score, 10 ** (-unseen_score / 4)),
    ]
    assert_rows_equal(scores, [*expected, (9, 0, 0, 0, 0.0, None)])


def test_empty_input_returns_empty_result(spark):
    assert score_corpus(documents(spark, []), order=1).isEmpty()
