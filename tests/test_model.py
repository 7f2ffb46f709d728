"""Tests for model training and derived model views."""

import math
from dataclasses import replace

import pytest

from tests.comparison import assert_rows_equal, get_physical_plan, rows_of, table
from topicmill import Model, ModelStore, Tokenizer
from topicmill.operators.model import (
    BROADCAST_BYTES,
    merge_term_counts,
    count_corpus_terms,
    term_count_deltas,
)
from topicmill.operators.scoring import TilingConfig
from topicmill.operators.serving import TOTALS_SCHEMA, ServingTables
from topicmill.operators.vocabulary import (
    count_changes,
    count_document_terms,
    compute_topic_drift,
)
from topicmill.sources.tables import Tables

CORPUS_SCHEMA = "topic string, text string"


def test_totals_include_topic_without_tokens(small_model):
    assert_rows_equal(
        small_model.topics.select("topic", "word_count", "n_comments"),
        [
            ("space", 8, 2),
            ("food", 6, 2),
            ("mini", 2, 1),
            ("tiny", 2, 1),
            ("empty", 0, 1),
        ],
    )
    assert (small_model.size.topics, small_model.size.postings) == (5, 15)


def test_counts_document_terms_without_aggregating_by_word(spark):
    rows = [
        ("a", 1, "space", "Moon, the moon and a rocket: MOON"),
        ("a", 1, "space", "Moon, the moon and a rocket: MOON"),
        ("a", 2, "space", "rocket orbit " * 50_000),
        ("b", 1, "food", "pasta"),
        ("c", 1, "food", "the"),
        ("d", 1, "food", None),
    ]
    corpus = table(spark, f"id string, retrieved_on bigint, {CORPUS_SCHEMA}", rows)
    terms = count_document_terms(corpus, Tokenizer())
    assert_rows_equal(
        terms,
        [
            ("a", 1, "moon", "space", 3),
            ("a", 1, "rocket", "space", 1),
            ("a", 2, "orbit", "space", 50_000),
            ("a", 2, "rocket", "space", 50_000),
            ("b", 1, "pasta", "food", 1),
        ],
    )
    plan = get_physical_plan(terms).splitlines()
    assert not [line for line in plan if "Aggregate" in line and "word#" in line]


def test_weights_use_normalized_tf_and_unsmoothed_idf(small_model):
    weights = small_model.weights().filter("word IN ('rocket', 'pasta')")
    assert_rows_equal(
        weights.select("word", "topic", "n", "tf", "idf"),
        [
            ("pasta", "food", 2, 2 / 6, math.log(5)),
            ("rocket", "space", 2, 2 / 8, math.log(5 / 3)),
            ("rocket", "mini", 1, 1 / 2, math.log(5 / 3)),
            ("rocket", "tiny", 1, 1 / 2, math.log(5 / 3)),
        ],
    )


def test_topic_ids_are_unique_and_nearly_dense(spark):
    corpus = spark.range(5000).selectExpr("string(id) AS topic", "'word' AS text")
    ids = [
        row[0]
        for row in rows_of(Model.train(corpus, Tokenizer()).topics.select("topic_id"))
    ]
    assert len(set(ids)) == 5000
    assert 0 <= min(ids) <= max(ids) < 6500


def test_incremental_update_matches_full_retrain(spark, small_corpus, small_model):
    old = table(
        spark, CORPUS_SCHEMA, [("tiny", "Rocket today"), ("space", "Orbit of the moon")]
    )
    new = table(
        spark, CORPUS_SCHEMA, [("space", "[deleted]"), ("new", None), (None, "orphan")]
    )
    updated = small_model.plus(term_count_deltas(old, new, Tokenizer()))
    retrained = Model.train(small_corpus.exceptAll(old).union(new), Tokenizer())
    assert_rows_equal(updated.tally, rows_of(retrained.tally))
    assert updated.size == retrained.size


def test_merge_term_counts_uses_single_shuffle(spark):
    comments = spark.range(9).selectExpr("string(id) AS topic", "'moon' AS text")
    term_counts = comments.selectExpr("topic", "text AS word", "1L AS n")
    merged = merge_term_counts(
        term_counts, term_count_deltas(comments, comments, Tokenizer())
    )
    assert get_physical_plan(merged).count("Exchange") == 1


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(shard_topics=1)])
def test_count_changes_reads_posting_lists_of_stored_models(spark, tmp_path, tiling):
    removed = [("a", "ant bee"), ("gone", "ant"), ("mute", None), (None, "orphan")]
    added = [
        ("a", "cat"),
        ("new", "ant"),
        ("new", "ant"),
        ("blank", ""),
        (None, "orphan"),
    ]
    corpus, old, new = (
        table(spark, CORPUS_SCHEMA, rows)
        for rows in ([*removed, ("a", "ant")], removed, added)
    )
    store = ModelStore(spark, str(tmp_path), tiling)
    before = store.replace(count_corpus_terms(corpus, Tokenizer()), Tokenizer())
    after = store.update(term_count_deltas(old, new, Tokenizer()), "edits")
    topic_a_changes = [
        ("ant", "a", 2, 1, 0.5),
        ("bee", "a", 1, 0, 0.0),
        ("cat", "a", 0, 1, 0.5),
    ]
    expected = [*topic_a_changes, ("ant", "gone", 1, 0, 0.0), ("ant", "new", 0, 2, 1.0)]

    changes = count_changes(before, after)
    assert_rows_equal(changes, expected)
    assert {*before.tally.inputFiles(), *after.tally.inputFiles()}.isdisjoint(
        changes.inputFiles()
    )
    assert_rows_equal(
        count_changes(replace(before, lists=None), replace(after, lists=None)), expected
    )


def test_term_counts_round_trip_through_serving_tables(small_model):
    recovered = Model.from_tally(ServingTables.of(small_model).tally(), Tokenizer())
    assert_rows_equal(recovered.weights(), rows_of(small_model.weights()))


def test_audit_reports_inconsistencies_per_topic(spark, small_model):
    serving = ServingTables.of(small_model)
    assert_rows_equal(serving.audit().select("finding").distinct(), [("ok",)])
    totals = table(
        spark, TOTALS_SCHEMA, [("space", 9), ("food", 12), ("mini", 0), ("empty", 3)]
    )
    assert_rows_equal(
        replace(serving, totals=totals).audit().select("topic", "finding"),
        [
            ("space", "mismatch"),
            ("food", "ok"),
            ("mini", "mismatch"),
            ("tiny", "missing_total"),
            ("empty", "missing_words"),
        ],
    )


def test_drift_is_zero_for_equal_and_one_for_disjoint_distributions(spark, small_model):
    corpus = [
        ("tiny", "today rocket " * 3),
        ("mini", "fresh words"),
        ("empty", "now full"),
    ]
    new_model = Model.train(table(spark, CORPUS_SCHEMA, corpus), Tokenizer())
    assert_rows_equal(
        compute_topic_drift(small_model, new_model),
        [("tiny", 2, 6, 0, 0.0), ("mini", 2, 2, 2, 1.0)],
    )


def test_skips_broadcast_hint_for_large_topics_table(small_model):
    large_model = replace(
        small_model, size=replace(small_model.size, name_bytes=BROADCAST_BYTES)
    )
    for model, expect_hint in ((small_model, True), (large_model, False)):
        analyzed_plan = model.frequencies()._jdf.queryExecution().analyzed().toString()
        assert ("broadcast" in analyzed_plan) == expect_hint
    assert_rows_equal(large_model.frequencies(), rows_of(small_model.frequencies()))


def test_training_uses_column_pruning_pushdown_and_partial_aggregation(
    spark, sample_folder
):
    plan = get_physical_plan(
        count_corpus_terms(Tables(spark, sample_folder).corpus(), Tokenizer())
    )
    assert "ReadSchema: struct<subreddit:string,body:string>" in plan
    assert "PushedFilters: [IsNotNull(subreddit)]" in plan
    assert "partial_count" in plan
