"""Topic similarity, clustering and drift queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import similarity
from topicmill.operators.classify import Classifier
from topicmill.operators.leaderboards import count_messages
from topicmill.operators.model import Model
from topicmill.operators.vocabulary import compute_topic_drift
from topicmill.plans.common import dump_tally, forum_model
from topicmill.sources.tables import Tables


def topic_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each topic's vocabulary drift between the forum comments and the new dump."""
    tables = Tables(spark, folder)
    return compute_topic_drift(
        forum_model(tables), Model.from_tally(dump_tally(tables), tables.tokenizer)
    )


def similar_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's five nearest neighbours by vocabulary, which match similar messages."""
    return similarity.nearest_topics(forum_model(Tables(spark, folder)))


def approx_similar_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Find topic pairs with a cosine similarity of about 0.3 or more by sampling their words."""
    return similarity.find_similar_pairs(forum_model(Tables(spark, folder)))


def topic_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group similar topics so that a subject spanning several forums is counted as one."""
    tables = Tables(spark, folder)
    model = forum_model(tables)
    classified_df = Classifier.of(model).wins(tables.english())
    return similarity.group_topics(model, count_messages(classified_df))


def topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster topics by vocabulary into ten broad interest areas."""
    return similarity.cluster_topics(forum_model(Tables(spark, folder)))
