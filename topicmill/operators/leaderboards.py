"""Topic rankings by message count, overall and over time.

``messages`` are classified messages: each row has its assigned ``topic``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.cluster.scratch import materialize
from topicmill.functions.clock import to_epoch_hour, hour_start, to_utc_date
from topicmill.operators.model import Model
from topicmill.operators.ranking import (
    with_global_row_number,
    with_group_rank,
    top_n,
    top_n_per_group,
)

LEADERBOARD_SIZE = 10


def popularity_order() -> list[Column]:
    """Return the sort order for all leaderboards: message count descending, then topic name."""
    return [F.desc("n_messages"), F.asc("topic")]


def count_messages(messages: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count messages as ``n_messages``, grouped by ``group_cols`` and topic."""
    return messages.groupBy(*group_cols, "topic").agg(F.count("*").alias("n_messages"))


def fill_missing_topics(counts: DataFrame, topics: DataFrame) -> DataFrame:
    """Sum the count columns per topic, zero-filling any ``topics`` missing from ``counts``."""
    count_cols = counts.drop("topic").columns
    filled = counts.unionByName(
        topics.select("topic"), allowMissingColumns=True
    ).fillna(0)
    return filled.groupBy("topic").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def rank_all_topics(messages: DataFrame, model: Model) -> DataFrame:
    """Return each topic's ``word_count``, ``n_messages`` and ``position``.

    Topics with no messages are included.
    """
    counts = model.topics.select("topic", "word_count").join(
        count_messages(messages), "topic", "left"
    )
    return with_global_row_number(
        counts.fillna(0), model.size.topics, popularity_order()
    )


def build_leaderboard(counts: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` topics by message count, with their ``position``."""
    return top_n(counts, popularity_order(), size)


def chart_rows(leaderboard: DataFrame, skip: int = 1) -> DataFrame:
    """Drop the top ``skip`` entries, which would dominate the chart, and renumber the rest."""
    remaining = with_group_rank(leaderboard, [], popularity_order()).filter(
        F.col("rank") > skip
    )
    return remaining.select(
        (F.col("rank") - skip).alias("position"), "topic", "n_messages"
    )


def daily_leaderboards(messages: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Build a leaderboard per ``created_at`` date, with each topic's previous-day position."""
    counts = count_messages(
        messages.dropna(subset="created_at"), to_utc_date("created_at").alias("day")
    )
    topic_window = Window.partitionBy("topic").orderBy("day")
    has_previous_day = F.datediff("day", F.lag("day").over(topic_window)) == 1
    prev_position = F.when(has_previous_day, F.lag("position").over(topic_window))
    return (
        with_group_rank(counts, ["day"], popularity_order(), "position")
        .select(
            "day",
            "position",
            "topic",
            "n_messages",
            prev_position.alias("previous_position"),
        )
        .filter(F.col("position") <= size)
    )


def cumulative_leaderboards(
    messages: DataFrame,
    arrivals: DataFrame,
    topics: DataFrame,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Build the all-time leaderboard as of the end of each ``received_at`` hour in ``arrivals``.

    Avoids a cross join of hours and topics. Cumulative counts never decrease, so a topic outside
    the top ``size`` of those updated in the same hour cannot enter a leaderboard until its next
    update. Only the remaining candidates are forward-filled up to their next update.
    """
    hour = to_epoch_hour("received_at").alias("hour")
    hours = materialize(arrivals.select(hour).distinct(), "hours")
    n_hours = hours.count()
    hours = with_global_row_number(hours, n_hours, ["hour"], "step")
    zero_counts = topics.selectExpr("topic", "0L AS step", "0L AS n_messages")
    deltas = (
        count_messages(messages, hour)
        .join(hours, "hour")
        .drop("hour")
        .unionByName(zero_counts)
    )

    topic_window = Window.partitionBy("topic").orderBy("step")
    running_totals = deltas.select(
        "topic",
        "step",
        F.sum("n_messages").over(topic_window).alias("n_messages"),
        F.coalesce(F.lead("step").over(topic_window) - 1, F.lit(n_hours)).alias(
            "last_step"
        ),
    )
    candidates = top_n_per_group(
        running_totals, ["step"], popularity_order(), size
    ).select(
        "topic", "n_messages", F.explode(F.sequence("step", "last_step")).alias("step")
    )
    leaderboards = top_n_per_group(
        candidates, ["step"], popularity_order(), size, "position"
    )
    hour_end = hour_start(F.col("hour") + 1).alias("hour_end")
    return leaderboards.join(hours, "step").select(
        hour_end, "position", "topic", "n_messages"
    )


def detect_bursts(
    messages: DataFrame,
    lookback_hours: int = 24,
    min_messages: int = 5,
    min_lift: float = 10,
) -> DataFrame:
    """Flag trending topics by comparing counts per ``created_at`` hour to the trailing average."""
    timestamped = messages.dropna(subset="created_at")
    counts = count_messages(timestamped, to_epoch_hour("created_at").alias("hour"))
    lookback_window = (
        Window.partitionBy("topic").orderBy("hour").rangeBetween(-lookback_hours, -1)
    )
    n_before = F.coalesce(F.sum("n_messages").over(lookback_window), F.lit(0)).alias(
        "n_before"
    )
    is_trending = (F.col("n_messages") >= min_messages) & (F.col("lift") >= min_lift)
    return (
        counts.withColumn("hour_start", hour_start(F.col("hour")))
        .select("topic", "hour_start", "n_messages", n_before)
        .withColumn(
            "lift", lookback_hours * F.col("n_messages") / (F.col("n_before") + 1)
        )
        .withColumn("trending", is_trending)
    )
