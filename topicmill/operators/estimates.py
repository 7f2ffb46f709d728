"""Approximate aggregations that use sketches and sampling to trade bounded error for lower cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.cluster.scratch import materialize
from topicmill.functions.clock import to_utc_date
from topicmill.functions.text import Tokenizer
from topicmill.operators.classify import Classifier
from topicmill.operators.model import occurrences

# HyperLogLog sketches of 2^13 buckets have a standard error of about 1.2%.
SKETCH_BITS = 13
QUANTILE_ACCURACY = 1000

_SAMPLE_RESOLUTION = 1 << 40


def vocabulary_sizes(corpus: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count each topic's comments and tokens, and estimate its distinct words as ``n_words``.

    Only one sketch per topic is shuffled, whereas training shuffles every (topic, word) pair.
    """
    n_words = F.hll_sketch_estimate(F.hll_sketch_agg("word", SKETCH_BITS))
    return (
        occurrences(corpus, tokenizer)
        .groupBy("topic")
        .agg(
            F.count_if(F.col("word").isNull()).alias("n_comments"),
            F.count("word").alias("word_count"),
            n_words.alias("n_words"),
        )
    )


def build_audience_sketches(classified: DataFrame) -> DataFrame:
    """Aggregate ``n_messages`` and an HLL sketch of ``users`` per topic and ``received_at`` day."""
    return (
        classified.dropna(subset="user_id")
        .groupBy("topic", to_utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("n_messages"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def daily_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each topic's daily and cumulative distinct users."""
    cumulative_sketch = F.hll_union_agg("users").over(
        Window.partitionBy("topic").orderBy("day")
    )
    return sketches.select(
        "topic",
        "day",
        "n_messages",
        F.hll_sketch_estimate("users").alias("day_users"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_users"),
    )


def reach_between(
    sketches: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Count messages and estimate distinct users per topic over an inclusive date range."""
    n_users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    sketches_in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return sketches_in_range.groupBy("topic").agg(
        F.sum("n_messages").alias("n_messages"), n_users.alias("n_users")
    )


def score_quantiles(classified: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile scores of each topic's classified messages."""
    quantiles = F.percentile_approx("score", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return classified.groupBy("topic").agg(
        F.count("*").alias("n_messages"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])),
    )


def estimate_topic_shares(
    messages: DataFrame, classifier: Classifier, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each topic's ``share`` from a random ``fraction`` of the messages.

    Sampling uses a hash of ``delivery_id``, so it is deterministic regardless of partitioning.
    """
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "delivery_id"), F.lit(_SAMPLE_RESOLUTION)
    )
    sample = messages.filter(hash_bucket < fraction * _SAMPLE_RESOLUTION).select("text")
    topic_counts = (
        classifier.label(sample).groupBy("topic").agg(F.count("*").alias("n_won"))
    )
    topic_counts = materialize(topic_counts, "sample")
    n_sampled = F.lit(topic_counts.agg(F.sum("n_won")).first()[0] or 0).cast("bigint")
    return (
        classifier.index.topics.join(topic_counts, "topic", "left")
        .fillna(0, "n_won")
        .select("topic", n_sampled.alias("n_sampled"), "n_won")
        .withColumn("share", F.try_divide("n_won", "n_sampled"))
    )


def heavy_hitters(counts: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Prune counts ``n`` per ``word`` to at most ``capacity`` rows; also return the decrement applied.

    This is the merge step of the Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).
    Over any number of merges, the decrements sum to at most the total count divided by
    ``capacity + 1``.
    """
    top_counts = materialize(
        counts.orderBy(F.desc("n"), "word").limit(capacity + 1), "largest"
    )
    n_rows, min_count = top_counts.agg(F.count("*"), F.min("n")).first()
    decrement = min_count if n_rows > capacity else 0
    return (
        top_counts.withColumn("n", F.col("n") - decrement).filter(F.col("n") > 0),
        decrement,
    )
