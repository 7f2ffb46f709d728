"""Test the quality classifier on documents with held-out labels. The toxic words are synthetic."""

import random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, rows_of, table
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    corrupt_text,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.cotraining import QualityClassifier, TrainingConfig
from topicmill.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from topicmill.llm.queries import SCHEMAS


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    design = DesignMatrix(
        rng.integers(0, 3, 9000), np.ones(9000, int), 3, rng.normal(size=(9000, 1))
    )
    labels = rng.random(9000) < sigmoid(design.scores(weights))
    assert fit_logistic(design, labels.astype(float), 0.1) == pytest.approx(
        weights, abs=0.15
    )


def test_separates_clean_from_junk_and_toxic_on_held_out_labels(spark):
    rng, rows, labels = random.Random(9), [], []
    for doc_id in range(900):
        is_junk = rng.random() < 0.15
        is_toxic = rng.random() < 0.15
        lang = rng.choice(["en", "fr"])
        text = generate_text(rng, rng.randrange(40, 300), lang)
        text = corrupt_text(rng, text) if is_junk else text
        rows.append(
            (
                doc_id,
                f"{text} {rng.choice(TOXIC_WORDS)}" if is_toxic else text,
                lang,
                "web",
            )
        )
        labels.append((doc_id, int(not is_junk), int(is_toxic)))
    train_labels = [
        *labels[:500],
        labels[0],
        (500, None, None),
        (None, 0, 1),
        (10**6, 0, 1),
    ]
    docs = documents(spark, rows)
    classifier = QualityClassifier.fit(
        docs, table(spark, SCHEMAS["labels"], train_labels)
    )
    predictions = dict(rows_of(classifier.score(docs).select("doc_id", "kept")))
    is_correct = [
        predictions[doc_id] == (quality > toxic)
        for doc_id, quality, toxic in labels[500:]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_text_view_pseudo_labels_train_page_view_on_unlabelled_source(spark):
    rng = random.Random(10)
    rows = [
        (n, f"{generate_text(rng, 80)} {TOXIC_WORDS[0] * (n % 2)}", "en", "known")
        for n in range(300)
    ]
    rows += [
        (n, f"{generate_text(rng, 80)} {TOXIC_WORDS[0]}", "en", "cesspit")
        for n in range(300, 400)
    ]
    labels = table(spark, SCHEMAS["labels"], [(n, 1, n % 2) for n in range(300)])
    eval_docs = documents(
        spark, [(1, rows[0][1], "en", "known"), (2, rows[0][1], "en", "cesspit")]
    )

    def compute_toxicity_ratio(exchanges: int) -> float:
        model = QualityClassifier.fit(
            documents(spark, rows), labels, TrainingConfig(exchanges=exchanges)
        )
        p_toxic = dict(rows_of(model.score(eval_docs).select("source", "p_toxic")))
        return p_toxic["cesspit"] / p_toxic["known"]

    assert compute_toxicity_ratio(1) > 10 * compute_toxicity_ratio(0)


def test_drops_only_blank_documents_without_labels(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "two")]
    docs = with_conflicting_columns(documents(spark, rows), "toxic", "labelled")
    filtered_docs = QualityClassifier.fit(
        docs, table(spark, SCHEMAS["labels"], [])
    ).filter(docs)
    assert_rows_equal(filtered_docs.select("doc_id", "text"), rows[3:])
    assert_conflicting_columns_preserved(filtered_docs)


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    labels = table(spark, SCHEMAS["labels"], [(1, 1, 0)])
    assert QualityClassifier.fit(docs, labels).score(docs).isEmpty()
