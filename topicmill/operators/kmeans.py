"""Spherical k-means over sparse word vectors.

Centroids have one dimension per vocabulary word, so they stay distributed and are joined on
``word`` rather than held on one machine. Only one row per cluster is ever broadcast or collected.
"""

from __future__ import annotations

import logging
import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from topicmill.cluster.scratch import IterationCheckpointer

_MIN_GAIN = 1e-12
_MIN_PROGRESS = 0.005

# Weight of an item's own norm in the gain from adding it to a cluster. At 1, weakly matched items
# all move to the smallest cluster; at 0, to the largest.
_SELF_NORM_FRACTION = 0.75

log = logging.getLogger(__name__)


def spherical_kmeans(
    vectors: DataFrame,
    initial_assignments: DataFrame,
    search_steps: int = 0,
    min_contrast: float = 0.0,
    tolerance: float = 0.03,
    last_resort: int | None = None,
) -> DataFrame:
    """Assign each ``item`` to a ``cluster`` and return its ``cosine`` similarity to the centroid.

    ``vectors`` holds a non-negative ``value`` per ``item`` and ``word``, L2-normalized per item. It
    is read on every iteration, so it should be materialized. ``initial_assignments`` lists every
    item with its cluster ID, or null if unassigned. An item that shares no word with any centroid
    falls back to the ``last_resort`` cluster.

    A sparse item tends to be nearest to its own centroid simply because it contributes to it, so
    standard k-means barely changes the initial assignments. Instead, each of the ``search_steps``
    local search iterations moves a random half of the items to the cluster where they most increase
    the norm of the other members' sum (Hartigan's rule). Items are then reassigned to their nearest
    centroid until every assignable item has a cluster and the fraction that would still move is at
    most ``tolerance``. The member nearest to each centroid is pinned to prevent empty clusters.

    Both phases repeat until the ratio of mean intra-cluster to inter-cluster cosine similarity
    reaches ``min_contrast`` or stops improving.
    """
    nearest = F.when(F.col("is_restless"), F.col("nearest"))
    checkpointer = IterationCheckpointer("clusters")

    def evaluate(assignments: DataFrame) -> _ClusteringState:
        return _ClusteringState.of(
            checkpointer.advance(_score_assignments(vectors, assignments))
        )

    state = evaluate(evaluate(initial_assignments).moved(nearest, last_resort))
    contrast = 0.0
    for first_step in count(step=search_steps):
        for step in range(first_step, first_step + search_steps):
            search_target = F.when(
                F.xxhash64(F.lit(step), "item") > 0, F.col("favourite")
            )
            state = evaluate(state.moved(search_target, last_resort))
        while not state.is_settled(tolerance):
            state = evaluate(state.moved(nearest, last_resort))
        prev_contrast = contrast
        contrast = state.contrast(vectors) if min_contrast else math.inf
        if contrast >= min_contrast:
            break
        if contrast <= prev_contrast * (1 + _MIN_PROGRESS):
            log.warning(
                "clusters are only %.2f times as close within as across", contrast
            )
            break
    return state.items.select("item", "cluster", "cosine")


def compute_centroids(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Sum the member vectors of each ``cluster`` into an unnormalized ``weight`` per ``word``."""
    assigned = vectors.join(assignments.select("item", "cluster"), "item")
    assigned = assigned.filter("cluster IS NOT NULL AND word IS NOT NULL")
    return assigned.groupBy("cluster", "word").agg(F.sum("value").alias("weight"))


def _score_assignments(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each item's cosine similarity to its own centroid and its best candidate clusters.

    ``nearest`` is the most similar cluster; ``favourite`` has the highest gain by Hartigan's rule.
    """
    centroids = compute_centroids(vectors, assignments).withColumnRenamed(
        "cluster", "centre"
    )
    sq_norms = centroids.groupBy("centre").agg(F.expr("sum(weight * weight) AS square"))
    dot_products = (
        vectors.join(centroids.hint("merge"), "word")
        .groupBy("item", "centre")
        .agg(F.expr("sum(value * weight) AS product"))
        .join(F.broadcast(sq_norms), "centre")
    )
    candidates = assignments.join(dot_products, "item", "left").selectExpr(
        "item",
        "cluster",
        "centre",
        "product / sqrt(square) AS closeness",
        "if(centre = cluster, product - 1, product) AS with_others",
        "if(centre = cluster, abs(square - 2 * product + 1), square) AS others_square",
    )
    gain = f"sqrt(others_square + 2 * with_others + {_SELF_NORM_FRACTION}) - sqrt(others_square)"
    own_cosine = "max(if(centre = cluster, closeness, 0))"
    return candidates.groupBy("item", "cluster").agg(
        F.expr(f"{own_cosine} AS cosine"),
        F.expr("min_by(centre, (-closeness, centre)) AS nearest"),
        F.expr(f"min_by(centre, (-({gain}), centre)) AS favourite"),
        F.expr(
            f"coalesce(max(closeness) > {own_cosine} + {_MIN_GAIN}, false) AS is_restless"
        ),
    )


class _ClusteringState(NamedTuple):
    """Scored ``items``, per-cluster statistics and the count of unassigned but assignable items."""

    items: DataFrame
    clusters: list[Row]
    n_placeable: int

    @classmethod
    def of(cls, items: DataFrame) -> _ClusteringState:
        cluster_stats = items.groupBy("cluster").agg(
            F.expr("min_by((item, is_restless), (-cosine, item)) AS anchor"),
            F.expr("count(*) AS size"),
            F.expr("count_if(is_restless) AS n_restless"),
            F.expr("count_if(cosine > 0) AS n_vectors"),
            F.expr("sum(cosine) AS length"),
        )
        rows = cluster_stats.collect()
        n_assignable = sum(row.n_restless for row in rows if row.cluster is None)
        return cls(
            items, [row for row in rows if row.cluster is not None], n_assignable
        )

    def moved(self, target: Column, last_resort: int | None) -> DataFrame:
        """Reassign items to ``target`` where it is non-null, except for each cluster's anchor."""
        new_cluster = F.when(
            ~F.col("item").isin([row.anchor.item for row in self.clusters]), target
        )
        cluster = F.coalesce(new_cluster, "cluster", F.lit(last_resort))
        return self.items.select("item", cluster.alias("cluster"))

    def is_settled(self, tolerance: float) -> bool:
        n_movable = sum(
            row.n_restless - row.anchor.is_restless for row in self.clusters
        )
        n_assigned = sum(row.size for row in self.clusters)
        return self.n_placeable == 0 and n_movable <= tolerance * n_assigned

    def contrast(self, vectors: DataFrame) -> float:
        """Return the ratio of mean intra-cluster to mean inter-cluster cosine similarity.

        The cosine similarities of all ordered pairs in a set of unit vectors add up to the squared
        norm of the vectors' sum.
        """
        n_assigned = sum(row.size for row in self.clusters)
        n_intra_pairs = sum(row.size * (row.size - 1) for row in self.clusters)
        n_inter_pairs = n_assigned * (n_assigned - 1) - n_intra_pairs
        global_sum = (
            compute_centroids(vectors, self.items)
            .groupBy("word")
            .agg(F.sum("weight").alias("sum"))
        )
        global_sq_norm = global_sum.agg(F.expr("sum(sum * sum)")).first()[0] or 0.0
        cluster_sq_norms = sum(row.length**2 for row in self.clusters)
        intra_sum = cluster_sq_norms - sum(row.n_vectors for row in self.clusters)
        if not n_intra_pairs or global_sq_norm <= cluster_sq_norms * (1 + _MIN_GAIN):
            return math.inf
        return (
            intra_sum
            * n_inter_pairs
            / ((global_sq_norm - cluster_sq_norms) * n_intra_pairs)
        )
