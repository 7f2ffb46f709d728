"""Tests for reports and learning algorithms against hand-computed results on small synthetic inputs."""

import datetime as dt
import math

import pytest

from tests.comparison import assert_rows_equal, table, written_tables
from topicmill import ModelStore, Rule, Tokenizer
from topicmill.cluster.scratch import write_table
from topicmill.learning import naive_bayes
from topicmill.learning.mixture import estimate_topic_proportions
from topicmill.learning.self_training import self_train
from topicmill.operators import audience, leaderboards
from topicmill.operators.evaluation import cross_validate, sweep_rule_params


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def wins(spark):
    schema = "topic string, user_id bigint, msg_id bigint, country string, hashtags array<string>"
    rows = [
        ("space", 1, 10, "NA", ["Up", "up"]),
        ("space", 1, 10, "NA", ["UP"]),
        ("space", 1, 11, None, None),
        ("food", 1, 12, "NA", ["up", ""]),
        ("food", 2, 13, "NA", []),
        ("tiny", 2, 14, "NA", []),
        ("food", 3, 15, "NA", []),
        ("food", None, 16, "NA", []),
    ]
    return table(spark, schema, rows)


def test_daily_leaderboard_takes_previous_rank_from_prior_day_only(spark):
    rows = [
        ("a", at(1)),
        ("a", at(1, 23)),
        ("b", at(1)),
        ("b", at(2)),
        ("b", at(4)),
        ("b", None),
    ]
    result = leaderboards.daily_leaderboards(
        table(spark, "topic string, created_at timestamp", rows)
    )
    expected = [
        (1, 1, "a", 2, None),
        (1, 2, "b", 1, None),
        (2, 1, "b", 1, 2),
        (4, 1, "b", 1, None),
    ]
    assert_rows_equal(result, [(at(day).date(), *rest) for day, *rest in expected])


def test_cumulative_leaderboards_forward_fill_counts(spark):
    rows = [("b", at(1, 0)), ("c", at(1, 5)), ("c", at(1, 5)), (None, at(1, 2))]
    messages = table(spark, "topic string, received_at timestamp", rows)
    topics = table(spark, "topic string", zip("abc"))
    result = leaderboards.cumulative_leaderboards(
        messages.dropna(), messages, topics, size=2
    )
    early_rows = [
        (at(1, hour), *entry) for hour in (1, 3) for entry in [(1, "b", 1), (2, "a", 0)]
    ]
    assert_rows_equal(
        result, [*early_rows, (at(1, 6), 1, "c", 2), (at(1, 6), 2, "b", 1)]
    )


def test_burst_detection_uses_trailing_24_hour_baseline(spark):
    rows = [("a", at(1, 0))] * 23 + [("a", at(2, 0))] * 5 + [("a", at(2, 1))] * 5
    bursts = leaderboards.detect_bursts(
        table(spark, "topic string, created_at timestamp", rows)
    )
    expected = [(23, 0, 552.0, True), (5, 23, 5.0, False), (5, 5, 20.0, True)]
    assert_rows_equal(bursts.drop("topic", "hour_start"), expected)


def test_top_topics_per_user_deduplicates_messages(wins):
    user_topics = audience.top_topics_per_user(wins).filter("user_id = 1")
    assert_rows_equal(
        user_topics, [(1, 1, "space", 2, 2 / 3), (1, 2, "food", 1, 1 / 3)]
    )


def test_recommends_topics_from_audience_overlap(wins, small_model):
    overlaps = [("food", "space", 1, 1 / 3), ("food", "tiny", 1, 1 / 3)]
    assert_rows_equal(audience.compute_audience_overlap(wins, small_model), overlaps)
    recommendations = [(1, 1, "tiny"), (2, 1, "space"), (3, 1, "space"), (3, 2, "tiny")]
    assert_rows_equal(
        audience.recommend_topics(wins, small_model),
        [(*row, 1 / 3) for row in recommendations],
    )


def test_hashtags_are_deduplicated_per_delivery_ignoring_case(wins):
    assert_rows_equal(
        audience.top_topic_per_hashtag(wins), [("up", 3, 2, "space", 2 / 3)]
    )


def test_country_rollup_counts_distinct_users(wins):
    totals = audience.country_rollup(wins).filter("topic = '*'").drop("level", "topic")
    assert_rows_equal(totals, [("NA", 7, 3), ("unknown", 1, 1), ("*", 8, 3)])


def test_topic_proportions_match_topic_specific_word_frequencies(spark, small_model):
    messages = table(spark, "text string", zip(["orbit"] * 3 + ["pasta", "zebra"]))
    proportions = estimate_topic_proportions(
        messages, small_model, steps=2, threshold=2
    )
    assert_rows_equal(proportions, [("space", 0.75), ("food", 0.25)])


def test_naive_bayes_smooths_known_words_and_ignores_unknown_words(spark, small_model):
    messages = table(
        spark, "id int, text string", [(1, "pasta zebra orbit sauce"), (2, "zebra")]
    )
    log_score = math.log(2 / 7 * 2.1 * 0.1 * 1.1 / 6.9**3)
    predictions = naive_bayes.predict(messages, naive_bayes.fit(small_model))
    assert_rows_equal(predictions, [(1, "food", log_score), (2, None, None)])


def test_self_training_learns_new_word_from_cooccurrence(spark, small_model, tmp_path):
    messages = table(spark, "id int, text string", [(1, "orbit zebra"), (2, "zebra")])
    labels = self_train(
        messages, small_model, ModelStore(spark, str(tmp_path)), 1, Rule(2, 2)
    )
    assert_rows_equal(
        labels.drop("status"), [(1, "space", "space", 0), (2, None, "space", 1)]
    )


def test_parameter_sweep_shows_when_small_topics_win_or_block_labels(
    spark, small_model
):
    rows = [("space", "rocket"), ("food", "pasta"), ("food", "zebra")]
    eval_set = table(spark, "true_topic string, text string", rows)
    expected = [
        (1, 0, 3, 2, 1, 0),
        (3, 0, 3, 2, 1, 0),
        (1, 2, 3, 1, 1, 1),
        (3, 2, 3, 2, 2, 0),
    ]
    assert_rows_equal(
        sweep_rule_params(eval_set, small_model, [1, 3], [0, 2]), expected
    )


def test_cross_validation_excludes_held_out_days_from_training(spark):
    rows = [
        ("a", "ant", 0),
        ("b", "bee", 1),
        ("a", "ant", 86_400),
        ("b", "ant", 86_401),
    ]
    corpus = table(spark, "topic string, text string, created_utc bigint", rows)
    result = cross_validate(corpus, Tokenizer(), 2, Rule(1, 0)).drop("scoring")
    assert_rows_equal(result, [(0, 2, 1, 1, 1), (1, 2, 2, 1, 1)] * 2)


def test_cross_validation_handles_edge_cases_in_two_corpus_scans(spark, tmp_path):
    first_day_rows = [
        ("a", "ant", 0),
        ("a", "ant", 0),
        ("b", None, 1),
        (None, "ant", 2),
    ]
    other_rows = [
        ("a", "ant bee", 86_400),
        ("c", "", 86_401),
        ("b", "cat", -1),
        ("d", "cat", None),
    ]
    df = table(
        spark,
        "topic string, text string, created_utc bigint",
        first_day_rows + other_rows,
    )
    corpus = write_table(df, f"{tmp_path}/corpus")
    with written_tables() as tables:
        result = cross_validate(corpus, Tokenizer(), 4, Rule(1, 0)).drop("scoring")
    assert_rows_equal(result, [(0, 4, 3, 2, 2), (1, 2, 1, 1, 1), (3, 1, 0, 0, 0)] * 2)

    corpus_files = set(corpus.inputFiles())
    assert (
        sum(
            not corpus_files.isdisjoint(step_df.inputFiles())
            for step_df in [*tables, result]
        )
        == 2
    )
    assert (
        sum("word" in step_df.columns for step_df in tables) == 1
    ), "one table of counts for all folds"


def test_cross_validation_returns_no_folds_for_empty_corpus(spark):
    corpus = table(spark, "topic string, text string, created_utc bigint", [])
    assert_rows_equal(cross_validate(corpus, Tokenizer(), 2), [])
