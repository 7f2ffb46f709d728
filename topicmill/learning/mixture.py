"""Estimate the topic mixture of a set of messages with expectation-maximization (EM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.cluster.layout import compute_task_count
from topicmill.cluster.scratch import materialize
from topicmill.operators.classify import Rule, count_messages_per_word
from topicmill.operators.model import Model

_POSTINGS_PER_TASK = (50_000, 4_000_000)
_STEPS_PER_CHECKPOINT = 5


def estimate_topic_proportions(
    messages: DataFrame, model: Model, steps: int = 20, threshold: int = Rule.threshold
) -> DataFrame:
    """Return each large topic's ``share`` after ``steps`` EM iterations from uniform shares.

    Each iteration splits a word's message count among its topics in proportion to ``share * tf``.
    The messages are read once, and the postings stay partitioned by word across iterations.
    """
    topics = model.large_topics(threshold).select("topic")
    n_tasks = compute_task_count(
        topics.sparkSession, model.size.postings, *_POSTINGS_PER_TASK
    )
    postings = (
        model.frequencies()
        .filter(F.col("word_count") > threshold)
        .join(count_messages_per_word(messages, model.tokenizer), "word")
        .select("word", "topic", "tf", "n_deliveries")
        .repartition(n_tasks, "word")
        .sortWithinPartitions("word")
        .persist()
    )
    # An update depends only on the ratios of the shares, so normalize once at the end.
    shares = topics.withColumn("share", F.lit(1.0))
    weighted_tf = F.col("share") * F.col("tf")
    total_weighted_tf = F.sum(weighted_tf).over(Window.partitionBy("word"))
    expected_count = F.col("n_deliveries") * F.try_divide(
        weighted_tf, total_weighted_tf
    )
    try:
        for step in range(1, steps + 1):
            contributions = model.join_topics(postings, shares).select(
                "topic", expected_count.alias("part")
            )
            shares = contributions.groupBy("topic").agg(F.sum("part").alias("share"))
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                shares = materialize(shares, "shares")
    finally:
        postings.unpersist()
    total = shares.agg(F.sum("share")).first()[0] or 1.0
    shares = shares.withColumn("share", F.col("share") / total)
    return topics.join(shares, "topic", "left").fillna(0)
