"""User influence per topic, computed with PageRank over each topic's reply graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.layout import lookup
from topicmill.cluster.scratch import IterationCheckpointer, materialize

_USER_KEY = ["topic", "user_id"]
_STEPS_PER_CHECKPOINT = 4


def build_reply_edges(messages: DataFrame) -> DataFrame:
    """Count the replies (``n``) from each ``user_id`` to another user (``answered``) per ``topic``.

    ``messages`` has one row per ``msg_id``. Each reply is counted under its own topic; replies
    without a topic are dropped.
    """
    messages = materialize(
        messages.select("msg_id", "reply_to_id", *_USER_KEY), "threads"
    )
    parents = messages.selectExpr("msg_id AS reply_to_id", "user_id AS answered")
    replies = (
        messages.dropna().join(parents, "reply_to_id").filter("user_id != answered")
    )
    return replies.groupBy(*_USER_KEY, "answered").agg(F.count("*").alias("n"))


def compute_influence(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute ``n_replies``, ``n_repliers`` and ``influence`` for each user in each topic.

    Influence is the PageRank score: the stationary probability of a random walk that follows an
    edge with probability ``damping`` and otherwise teleports to a random user in the topic.
    Dangling nodes always teleport. Scores are accurate to within a relative ``tolerance``.
    """
    edges = materialize(edges, "links")
    out_degrees = edges.groupBy(*_USER_KEY).agg(F.sum("n").alias("n_sent"))
    probability = (damping * F.col("n") / F.col("n_sent")).alias("share")
    transitions = lookup(edges, out_degrees, _USER_KEY).select(
        *_USER_KEY, "answered", probability
    )
    visits = _expected_visits(materialize(transitions, "shares"), tolerance)

    in_edges = edges.selectExpr("topic", "answered AS user_id", "n")
    users = (
        in_edges.unionByName(edges.select(*_USER_KEY), allowMissingColumns=True)
        .unionByName(visits, allowMissingColumns=True)
        .groupBy(*_USER_KEY)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_replies"),
            F.expr("count(n) AS n_repliers"),
            F.expr("1 + coalesce(sum(visits), 0) AS visits"),
        )
    )
    users = materialize(users, "visits")
    totals = users.groupBy("topic").agg(F.sum("visits").alias("total"))
    influence = (F.col("visits") / F.col("total")).alias("influence")
    return lookup(users, totals, "topic").select(
        *_USER_KEY, "n_replies", "n_repliers", influence
    )


def _expected_visits(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Compute expected visits per user, running one random walk from every user until it teleports.

    Teleportation is uniform, so PageRank is proportional to these visits plus 1. The largest
    increment any user receives in one iteration bounds the relative increase from all later
    iterations. Each topic is therefore dropped as soon as it converges, which keeps shrinking the
    frontier.
    """

    def sum_incoming_visits(edges: DataFrame) -> DataFrame:
        by_target = edges.groupBy("topic", F.col("answered").alias("user_id"))
        return by_target.agg(F.sum(F.col("share") * F.col("visits")).alias("visits"))

    def propagate_visits(visits: DataFrame) -> DataFrame:
        return sum_incoming_visits(lookup(transitions, visits, _USER_KEY))

    frontier_ckpt = IterationCheckpointer("front")
    total_ckpt = IterationCheckpointer("visits")
    frontier = frontier_ckpt.advance(
        sum_incoming_visits(transitions.withColumn("visits", F.lit(1.0)))
    )
    total = total_ckpt.advance(frontier)
    while not frontier.isEmpty():
        frontiers = [
            frontier := propagate_visits(frontier) for _ in range(_STEPS_PER_CHECKPOINT)
        ]
        flagged = (df.withColumn("is_last", F.lit(df is frontier)) for df in frontiers)
        new_visits = frontier_ckpt.advance(reduce(DataFrame.union, flagged))
        by_user = total.union(new_visits.drop("is_last")).groupBy(*_USER_KEY)
        total = total_ckpt.advance(by_user.agg(F.sum("visits").alias("visits")))
        frontier = new_visits.filter("is_last").drop("is_last")
        unconverged_topics = (
            frontier.filter(F.col("visits") > tolerance).select("topic").distinct()
        )
        frontier = lookup(frontier, unconverged_topics, "topic", "left_semi")
    return total
