"""Topic audience analytics by user, country, hashtag and text.

``classified`` DataFrames hold messages with an assigned ``topic``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.cluster.scratch import materialize
from topicmill.operators.classify import Classifier, with_words
from topicmill.operators.leaderboards import (
    LEADERBOARD_SIZE,
    popularity_order,
    count_messages,
)
from topicmill.operators.model import Model
from topicmill.operators.overlap import pairwise_dot_products
from topicmill.operators.ranking import argmax_by_count, top_n, top_n_per_group
from topicmill.operators.scoring import MessageBlocks, WeightIndex, rank_topics

AFFINITY_DECIMALS = 9


def top_topics_per_user(classified: DataFrame, limit: int = 3) -> DataFrame:
    """Return each user's top ``limit`` topics by distinct ``msg_id`` count, with their ``share``."""
    deduplicated = (
        classified.dropna(subset="user_id")
        .select("user_id", "topic", "msg_id")
        .distinct()
    )
    share = F.col("n_messages") / F.sum("n_messages").over(
        Window.partitionBy("user_id")
    )
    shares = count_messages(deduplicated, "user_id").withColumn("share", share)
    top_topics = top_n_per_group(shares, ["user_id"], popularity_order(), limit)
    return top_topics.select("user_id", "rank", "topic", "n_messages", "share")


def top_topics_by_audience(
    classified: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``limit`` topics by user count, with the most active user's message share."""
    topic_stats = (
        count_messages(classified.dropna(subset="user_id"), "user_id")
        .groupBy("topic")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n_messages").alias("n_messages"),
            (F.max("n_messages") / F.sum("n_messages")).alias("top_user_share"),
        )
    )
    return top_n(topic_stats, [F.desc("n_users"), "topic"], limit).select(
        "position", *topic_stats.columns
    )


def compute_audience_overlap(classified: DataFrame, model: Model) -> DataFrame:
    """Compute ``n_shared`` users and the ``jaccard`` index for topic pairs with a user in common."""
    return _pairwise_overlaps(_audience_members(classified), model)


def recommend_topics(classified: DataFrame, model: Model, limit: int = 3) -> DataFrame:
    """Recommend up to ``limit`` new topics per user, ranked by audience overlap with their topics.

    A topic's ``affinity`` is the sum of its Jaccard indexes with the user's topics. This is the
    same matrix product as message scoring, with users as messages and their topics as words. Each
    topic has a large negative self-weight, so it is never recommended to its existing users.
    """
    members = _audience_members(classified)
    pairs = materialize(_pairwise_overlaps(members, model), "overlaps")
    symmetric_pairs_expr = (
        "stack(2, topic_a, topic_b, topic_b, topic_a) AS (word, topic)"
    )
    self_penalties = model.topics.select(
        "topic", "topic", F.lit(-float(model.size.topics))
    )
    weights = pairs.selectExpr(symmetric_pairs_expr, "jaccard AS weight").union(
        self_penalties
    )
    weights = model.join_topics(weights, model.topics.select("topic", "topic_id"))
    index_size = replace(model.size, postings=2 * pairs.count() + model.size.topics)
    index = replace(WeightIndex.of(model, weights), size=index_size)

    users = members.groupBy("user_id").agg(
        F.sort_array(F.collect_list("topic")).alias("words")
    )
    ranked = rank_topics(MessageBlocks.of(users), index, limit, AFFINITY_DECIMALS)
    return (
        ranked.select("user_id", F.posexplode("candidates").alias("place", "best"))
        .filter("best.score > 0")
        .selectExpr(
            "user_id", "place + 1L AS rank", "best.topic", "best.score AS affinity"
        )
    )


def _audience_members(classified: DataFrame) -> DataFrame:
    members = classified.dropna(subset="user_id").select("user_id", "topic").distinct()
    return materialize(members, "audiences")


def _pairwise_overlaps(members: DataFrame, model: Model) -> DataFrame:
    entries = model.join_topics(members, model.topics.select("topic", "topic_id"))
    entries = entries.selectExpr("user_id AS feature", "topic_id", "1D AS value")
    pairs = pairwise_dot_products(entries, model.topics)

    audience_sizes = members.groupBy("topic").count()
    for side in "ab":
        pairs = pairs.join(
            audience_sizes.toDF(f"topic_{side}", f"size_{side}"), f"topic_{side}"
        )
    return pairs.selectExpr(
        "topic_a",
        "topic_b",
        "CAST(product AS bigint) AS n_shared",
        "product / (size_a + size_b - product) AS jaccard",
    )


def top_topic_per_hashtag(classified: DataFrame) -> DataFrame:
    """Return the most frequent topic and its ``share`` of messages for each lowercased hashtag."""
    tags = F.array_distinct(F.transform("hashtags", lambda tag: F.lower(tag)))
    tagged = classified.select("topic", F.explode(tags).alias("hashtag")).filter(
        F.col("hashtag") != ""
    )
    return (
        tagged.groupBy("hashtag", "topic")
        .count()
        .groupBy("hashtag")
        .agg(
            F.sum("count").alias("n_messages"),
            F.count("*").alias("n_topics"),
            argmax_by_count("topic", "count").alias("topic"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
    )


def country_rollup(classified: DataFrame) -> DataFrame:
    """Count messages and distinct users by topic and country, with subtotals and a grand total."""
    per_user = (
        classified.fillna("unknown", "country")
        .groupBy("topic", "country", "user_id")
        .count()
    )
    levels = F.lit(["topic_country", "topic", "country", "total"])
    return (
        per_user.cube("topic", "country")
        .agg(
            levels[F.grouping_id()].alias("level"),
            F.sum("count").alias("n_messages"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .fillna("*", ["topic", "country"])
        .select("level", "topic", "country", "n_messages", "n_users")
    )


def most_repeated_texts(
    messages: DataFrame, classifier: Classifier, limit: int = 3
) -> DataFrame:
    """Return each topic's top ``limit`` texts by distinct ``msg_id`` count.

    Each distinct text is scored only once.
    """
    text_counts = messages.groupBy("text").agg(
        F.count_distinct("msg_id").alias("n_messages")
    )
    classified = classifier.wins(with_words(text_counts, classifier.index.tokenizer))
    order = [
        F.desc("n_messages"),
        F.round("score", classifier.rule.decimals).desc(),
        "text",
    ]
    top_texts = top_n_per_group(classified, ["topic"], order, limit)
    return top_texts.select("topic", "rank", "text", "n_messages", "score")
