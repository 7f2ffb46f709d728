"""Reports on stored English messages by topic, time, user and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import audience, diagnostics, influence, leaderboards
from topicmill.operators.classify import Classifier
from topicmill.plans.common import (
    classified_english_messages,
    forum_classifier,
    forum_model,
    labelled_threads,
)
from topicmill.sources.tables import Tables


def topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all topics by classified message count, including topics with no messages."""
    tables = Tables(spark, folder)
    model = forum_model(tables)
    return leaderboards.rank_all_topics(
        Classifier.of(model).wins(tables.english()), model
    )


def soft_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fractional topic counts, splitting each message across its candidate topics."""
    tables = Tables(spark, folder)
    return diagnostics.fractional_topic_counts(
        tables.english(), forum_classifier(tables)
    )


def daily_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten topics by message count, with their previous-day rank."""
    return leaderboards.daily_leaderboards(
        classified_english_messages(Tables(spark, folder), "created_at")
    )


def leaderboard_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative leaderboard as of the end of each hour."""
    tables = Tables(spark, folder)
    model = forum_model(tables)
    classified_df = Classifier.of(model).wins(tables.english("received_at"))
    return leaderboards.cumulative_leaderboards(
        classified_df, tables.read("messages"), model.topics
    )


def trending_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts per topic, flagging spikes relative to the preceding 24 hours."""
    return leaderboards.detect_bursts(
        classified_english_messages(Tables(spark, folder), "created_at")
    )


def user_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top three topics by message count."""
    return audience.top_topics_per_user(
        classified_english_messages(Tables(spark, folder), "user_id", "msg_id")
    )


def leaderboard_by_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten topics by distinct users, so a single bot cannot inflate the ranking."""
    return audience.top_topics_by_audience(
        classified_english_messages(Tables(spark, folder), "user_id")
    )


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the user overlap between pairs of topics."""
    tables = Tables(spark, folder)
    model = forum_model(tables)
    return audience.compute_audience_overlap(
        Classifier.of(model).wins(tables.english("user_id")), model
    )


def topic_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend three new topics per user, based on audience overlap with their current topics."""
    tables = Tables(spark, folder)
    model = forum_model(tables)
    return audience.recommend_topics(
        Classifier.of(model).wins(tables.english("user_id")), model
    )


def topic_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Score user influence per topic from replies received, weighted by the replier's influence."""
    threads = labelled_threads(Tables(spark, folder), "user_id")
    return influence.compute_influence(influence.build_reply_edges(threads))


def hashtag_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent topic for each hashtag."""
    return audience.top_topic_per_hashtag(
        classified_english_messages(Tables(spark, folder), "hashtags")
    )


def topic_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and distinct users by topic and country, with subtotals."""
    return audience.country_rollup(
        classified_english_messages(Tables(spark, folder), "country", "user_id")
    )


def topic_top_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most frequent message texts for each topic."""
    tables = Tables(spark, folder)
    return audience.most_repeated_texts(
        tables.english("msg_id"), forum_classifier(tables)
    )
