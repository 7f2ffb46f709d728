"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to a scratch table to truncate lineage, so query plans stay small and
losing an executor only requires recomputing one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.layout import lookup
from topicmill.cluster.scratch import IterationCheckpointer, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest node in its connected component.

    Root nodes have no row of their own. Implements the alternating star contraction of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and each
    node's minimum neighbour is found by aggregation, so no task holds all edges of a high-degree
    node.
    """
    node_cols = pairs.columns
    checkpointer = IterationCheckpointer("stars")
    edges = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = checkpointer.advance(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        joined = lookup(edges, _min_roots(edges).toDF("root", "least"), "root", "left")
        edges = checkpointer.advance(
            joined.selectExpr("node", "coalesce(least, root) AS root")
        )
        small_stars = lookup(edges, _min_roots(edges), "node").selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
        edges = checkpointer.advance(small_stars.distinct())
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (name, points)")
    stats = nodes.groupBy("name").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("n")
    )
    return stats.filter("points AND n > 1").isEmpty()


def propagate_topics(messages: DataFrame) -> DataFrame:
    """Fill each null ``topic`` from the nearest ancestor in the reply chain that has one.

    ``messages`` has one row per ``msg_id`` with its ``reply_to_id``. The result adds
    ``source_msg_id`` and the number of ``hops``; all three are null if the chain ends or cycles
    before reaching a topic. Uses pointer jumping: each iteration doubles the distance covered by
    unresolved paths. All join inputs are materialized so that adaptive query execution can handle
    skew from messages with very many replies.
    """
    messages = materialize(messages.select("msg_id", "reply_to_id", "topic"), "threads")
    inherits = F.col("topic").isNull() & F.col("reply_to_id").isNotNull()
    resolved = messages.filter(~inherits).selectExpr(
        "msg_id", "topic", "msg_id", "0L", "true"
    )

    # After the first parent join, unresolved paths only point to replies that also inherit a topic.
    parents = messages.select(
        F.col("msg_id").alias("reached"), "topic", (~inherits).alias("done")
    )
    replies = messages.filter(inherits).selectExpr(
        "msg_id", "reply_to_id AS reached", "1L AS hops"
    )
    paths = replies.join(parents, "reached", "left").fillna(True, "done")
    checkpointer = IterationCheckpointer("walks")
    paths = checkpointer.advance(
        paths.select("msg_id", "topic", "reached", "hops", "done")
    )

    prev_n_pending = None
    n_pending = paths.filter("NOT done").count()
    # If an iteration resolves no paths, all remaining paths lead into a cycle.
    while n_pending not in (0, prev_n_pending):
        ancestor_paths = paths.toDF("reached", "topic", "further", "more_hops", "done")
        extended_paths = (
            paths.filter("NOT done")
            .select("msg_id", "reached", "hops")
            .join(ancestor_paths, "reached")
            .selectExpr("msg_id", "topic", "further", "hops + more_hops", "done")
        )
        paths = checkpointer.advance(paths.filter("done").union(extended_paths))
        prev_n_pending = n_pending
        n_pending = paths.filter("NOT done").count()

    return paths.union(resolved).selectExpr(
        "msg_id",
        "topic",
        "if(topic IS NULL, NULL, reached) AS source_msg_id",
        "if(topic IS NULL, NULL, hops) AS hops",
    )
