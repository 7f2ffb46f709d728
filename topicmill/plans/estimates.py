"""Approximate queries that trade accuracy for lower cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.cluster.scratch import new_scratch_path
from topicmill.operators import estimates
from topicmill.operators.champions import ChampionListClassifier
from topicmill.plans.common import (
    classified_english_messages,
    forum_classifier,
    forum_model,
)
from topicmill.sources.endpoints import Endpoint
from topicmill.sources.tables import Tables


def approx_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Label English deliveries using each word's top-weighted topics; a few labels may be inexact."""
    tables = Tables(spark, folder)
    labels = ChampionListClassifier.of(forum_model(tables)).label(
        tables.english("delivery_id")
    )
    return labels.select("delivery_id", "status", "topic")


def approx_topic_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct words per topic, to size the index before training."""
    tables = Tables(spark, folder)
    return estimates.vocabulary_sizes(tables.corpus(), tables.tokenizer)


def approx_topic_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct users per topic from stored daily sketches."""
    classified = classified_english_messages(
        Tables(spark, folder), "user_id", "received_at"
    )
    sketches = Endpoint(new_scratch_path(spark, "sketches"))
    sketches.write(estimates.build_audience_sketches(classified))
    return estimates.daily_reach(sketches.read(spark))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score quantiles per predicted topic, to find topics assigned on weak evidence."""
    return estimates.score_quantiles(classified_english_messages(Tables(spark, folder)))


def sampled_topic_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each topic's share of messages from a 10% random sample of English deliveries."""
    tables = Tables(spark, folder)
    return estimates.estimate_topic_shares(
        tables.english("delivery_id"), forum_classifier(tables)
    )
