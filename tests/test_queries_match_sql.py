"""Compare each exact query with its DuckDB reference SQL on sample and edge-case tables."""

import pytest

from tests.comparison import (
    assert_matches_sql,
    assert_scalable_plan,
    run_ahead,
    assert_scalable_writes,
)
from topicmill.cluster.scratch import materialize
from topicmill.plans import (
    evaluation,
    evaluation_sql,
    inputs,
    inputs_sql,
    labels,
    labels_sql,
    learning,
    learning_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    topics,
    topics_sql,
    words,
    words_sql,
)

REFERENCE_QUERIES = {
    models.train_model: models_sql.TERM_FREQUENCIES,
    models.topic_totals: models_sql.TOPIC_TOTALS,
    models.model_refresh: models_sql.REFRESHED_TOPICS,
    models.topic_totals_append: models_sql.SUMMED_TOTALS,
    models.model_incremental_update: models_sql.UPDATED_WEIGHTS,
    models.corpus_upsert: models_sql.MERGED_CORPUS,
    models.model_apply_edits: models_sql.EDITED_COUNTS,
    models.index_import: models_sql.RECOVERED_WEIGHTS,
    inputs.corpus_schema_report: inputs_sql.FIELD_TYPES,
    inputs.ingest_reject_report: inputs_sql.LINE_OUTCOMES,
    words.corpus_tokens: words_sql.COMMENT_TOKENS,
    words.message_words: words_sql.MESSAGE_WORDS,
    words.comment_term_counts: words_sql.DOCUMENT_TERMS,
    words.inverse_topic_frequency: words_sql.VOCABULARY,
    words.word_topic_ranks: words_sql.TOPICS_BY_COUNT,
    words.topic_keywords: words_sql.KEYWORDS,
    labels.classify_messages: labels_sql.THRESHOLDED_LABELS,
    labels.classify_argmax: labels_sql.BEST_SCORE_LABELS,
    labels.classify_by_tf: labels_sql.TF_LABELS,
    labels.classify_unicode: labels_sql.UNICODE_LABELS,
    labels.top_candidates: labels_sql.TOP_TEN_CANDIDATES,
    labels.postings_lookup: labels_sql.INDEX_COVERAGE,
    labels.gate_blocking_topics: labels_sql.BLOCKING_TOPICS,
    labels.explain_labels: labels_sql.WORD_CONTRIBUTIONS,
    labels.unknown_words: labels_sql.MISSING_VOCABULARY,
    labels.stop_word_candidates: labels_sql.WIDESPREAD_WORDS,
    labels.relabel_after_update: labels_sql.LABEL_TRANSITIONS,
    labels.daily_outcome_rates: labels_sql.DAILY_HEALTH,
    evaluation.holdout_topic_metrics: evaluation_sql.PRECISION_AND_RECALL,
    evaluation.holdout_confusion: evaluation_sql.CONFUSION_MATRIX,
    evaluation.gate_parameter_sweep: evaluation_sql.RULE_PARAM_SWEEP,
    evaluation.cross_validate_scoring: evaluation_sql.CROSS_VALIDATION,
    reports.topic_counts: reports_sql.TOPIC_RANKING,
    reports.soft_topic_counts: reports_sql.FRACTIONAL_TOPIC_COUNTS,
    reports.daily_leaderboard: reports_sql.DAILY_LEADERBOARDS,
    reports.leaderboard_history: reports_sql.CUMULATIVE_LEADERBOARDS,
    reports.trending_topics: reports_sql.BURSTS,
    reports.user_interests: reports_sql.TOP_TOPICS_PER_USER,
    reports.leaderboard_by_users: reports_sql.TOP_TOPICS_BY_AUDIENCE,
    reports.audience_overlap: reports_sql.AUDIENCE_OVERLAP,
    reports.topic_recommendations: reports_sql.RECOMMENDED_TOPICS,
    reports.hashtag_topics: reports_sql.TOP_TOPIC_PER_HASHTAG,
    reports.topic_country_rollup: reports_sql.COUNTRY_ROLLUP,
    reports.topic_top_messages: reports_sql.MOST_REPEATED_TEXTS,
    topics.topic_drift: topics_sql.DRIFT,
    topics.similar_topics: topics_sql.NEAREST_TOPICS,
    topics.topic_groups: topics_sql.LINKED_GROUPS,
    learning.reply_topic_inheritance: learning_sql.PROPAGATED_TOPICS,
    learning.topic_mixture: learning_sql.MIXTURE_SHARES,
    learning.self_training: learning_sql.SELF_TRAINED_LABELS,
    learning.naive_bayes_classifier: learning_sql.NAIVE_BAYES_LABELS,
    streams.stream_classify_and_publish: streams_sql.FINAL_SNAPSHOTS,
    streams.dashboard_feed: streams_sql.CHART_ROWS,
    streams.archive_to_dashboard: streams_sql.ARCHIVE_TOPIC_RANKING,
    streams.serving_refresh_and_classify: streams_sql.SERVED_TOPICS_AND_COUNTS,
    streams.stream_labels: streams_sql.RECORD_LABELS,
    streams.stream_progress: streams_sql.SHARD_PROGRESS,
    streams.stream_decode_messages: streams_sql.DECODED_MESSAGES,
    streams.stream_distinct_counts: streams_sql.DISTINCT_PAYLOAD_COUNTS,
    streams.stream_deletions: streams_sql.COUNTS_AFTER_DELETIONS,
    streams.stream_hourly_counts: streams_sql.ON_TIME_HOURLY_COUNTS,
    streams.stream_sliding_leaderboard: streams_sql.SLIDING_LEADERBOARDS,
    streams.stream_user_sessions: streams_sql.USER_SESSIONS,
    streams.stream_train: streams_sql.TRAINED_WEIGHTS,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_folder, odd_folder):
    def check_query(query, tables):
        folder = {"sample": sample_folder, "odd": odd_folder}[tables]
        result = query(spark, folder)
        assert_matches_sql(result, REFERENCE_QUERIES[query], folder)
        assert_scalable_plan(result)

    with assert_scalable_writes(), run_ahead(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_query_matches_reference_sql(request, outcomes, query, tables):
    outcomes[request.node.name].result()


def test_assert_scalable_writes_detects_cross_join(spark):
    with assert_scalable_writes(), pytest.raises(AssertionError, match="NestedLoop"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")
