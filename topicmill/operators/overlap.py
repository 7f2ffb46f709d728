"""Pairwise dot products between topics, without emitting a row per topic pair and shared feature.

A feature (a word or user) shared by 30,000 topics would produce 450 million pairs in a self-join.
Instead, topics are partitioned into blocks, and a feature's values within a block are packed into a
sparse vector (``strip``). For each pair of blocks, a task streams these vectors and accumulates
their products into one dense tile. Task memory is bounded by the block size, and each task returns
only the requested products.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.layout import repartition_by_index, cores
from topicmill.operators.tile_math import product_finder

BLOCK_TOPICS = 2048

# Each sparse vector is shuffled once per block, so past this limit the cost of more blocks
# outweighs the added parallelism.
_MAX_BLOCKS_FOR_PARALLELISM = 32


def pairwise_dot_products(
    entries: DataFrame,
    topics: DataFrame,
    min_product: float = 0.0,
    nearest: int | None = None,
    block_topics: int = BLOCK_TOPICS,
) -> DataFrame:
    """Return the dot ``product`` of each pair ``topic_a`` < ``topic_b``.

    Only positive products of at least ``min_product`` are returned. ``entries`` has at most one
    non-negative ``value`` per ``feature`` and ``topic_id`` in ``topics``. If ``nearest`` is set,
    pairs that cannot rank in the top ``nearest`` for either topic may be pruned.
    """
    n_ids = (topics.agg(F.max("topic_id")).first()[0] or 0) + 1
    n_cores = cores(entries.sparkSession)
    blocks_for_parallelism = min(
        n_ids, math.isqrt(2 * n_cores), _MAX_BLOCKS_FOR_PARALLELISM
    )
    n_blocks = max(math.ceil(n_ids / block_topics), blocks_for_parallelism)
    block_size = math.ceil(n_ids / n_blocks)
    # Without pruning, partial sums can be merged later, so skewed tiles can be split by feature.
    n_splits = 1 if min_product or nearest else math.isqrt(n_cores)

    entry = F.struct(
        F.floor(F.col("topic_id") / n_blocks).cast("int").alias("slot"), "value"
    )
    block_vectors = (
        entries.repartition("feature")
        .groupBy("feature", (F.col("topic_id") % n_blocks).alias("block"))
        .agg(F.collect_list(entry).alias("strip"))
    )
    left, right = (
        block_vectors.selectExpr(
            "feature",
            f"block AS {side}_block",
            f"strip.slot AS {side}_slots",
            f"strip.value AS {side}_values",
        )
        for side in ("left", "right")
    )
    vector_pairs = left.join(right, "feature").filter(
        "left_block < right_block OR (left_block = right_block AND size(left_slots) > 1)"
    )
    block_pair_id = F.expr("right_block * (right_block + 1) DIV 2 + left_block")
    tile = (
        block_pair_id * n_splits + F.pmod(F.xxhash64("feature"), F.lit(n_splits))
    ).cast("int")
    n_tiles = n_blocks * (n_blocks + 1) // 2 * n_splits
    products = (
        repartition_by_index(
            vector_pairs.withColumn("tile", tile).drop("feature"), "tile", n_tiles
        )
        .groupBy("tile", "left_block", "right_block")
        .applyInArrow(
            product_finder(n_blocks, block_size, min_product, nearest),
            "left_id bigint, right_id bigint, product double",
        )
    )
    if n_splits > 1:
        products = products.groupBy("left_id", "right_id").agg(
            F.sum("product").alias("product")
        )

    for side in ("left", "right"):
        topic_names = topics.selectExpr(
            f"topic_id AS {side}_id", f"topic AS {side}_topic"
        )
        products = products.join(topic_names, f"{side}_id")
    return products.select(
        F.least("left_topic", "right_topic").alias("topic_a"),
        F.greatest("left_topic", "right_topic").alias("topic_b"),
        "product",
    )
