"""Cosine similarity between the TF-IDF vectors of topics.

Only topics with more than ``threshold`` tokens are included, as only those can be assigned
messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.layout import lookup
from topicmill.cluster.scratch import materialize
from topicmill.operators.classify import Rule
from topicmill.operators.graphs import connected_components
from topicmill.operators.kmeans import spherical_kmeans
from topicmill.operators.model import Model
from topicmill.operators.overlap import pairwise_dot_products
from topicmill.operators.ranking import argmax_by_count, top_n, top_n_per_group

COSINE_DECIMALS = 9

_SIGNATURE_WORDS = 256
_SAMPLING_MARGIN = 0.8


def unit_vectors(model: Model, threshold: int = Rule.threshold) -> DataFrame:
    """Return each large topic's L2-normalized vector as rows of ``word`` and non-zero ``value``."""
    weights = model.weights().filter(
        (F.col("word_count") > threshold) & (F.col("weight") > 0)
    )
    weights = materialize(
        weights.select("topic", "topic_id", "word", "weight"), "vectors"
    )
    norms = weights.groupBy("topic").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    )
    with_norms = model.join_topics(weights, norms)
    return with_norms.selectExpr(
        "topic", "topic_id", "word", "weight / length AS value"
    )


def nearest_topics(
    model: Model, top_k: int = 5, threshold: int = Rule.threshold
) -> DataFrame:
    """Return each topic's exact ``top_k`` nearest neighbours with positive cosine similarity."""
    pairs = _pairwise_cosines(
        unit_vectors(model, threshold), model.large_topics(threshold), nearest=top_k
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, topic_a, topic_b, topic_b, topic_a) AS (topic, neighbour)", "cosine"
    )
    order_by = [F.round("cosine", COSINE_DECIMALS).desc(), "neighbour"]
    neighbours = top_n_per_group(symmetric_pairs, ["topic"], order_by, top_k)
    return neighbours.select("topic", "rank", "neighbour", "cosine")


def find_similar_pairs(
    model: Model,
    min_cosine: float = 0.3,
    tolerance: float = 0.05,
    threshold: int = Rule.threshold,
) -> DataFrame:
    """Find pairs at or above roughly ``min_cosine``, estimating ``cosine`` within ``tolerance``.

    Only pairs from ``find_candidate_pairs`` are scored, using a larger sample of each topic's words
    (Daliri et al., "Sampling methods for inner product sketching", 2024). Each term is divided by
    its probability of inclusion in both samples, and the sum has a standard error of at most a
    fifth of the tolerance.
    """
    vectors = materialize(unit_vectors(model, threshold), "unit-vectors")
    candidate_pairs = find_candidate_pairs(
        vectors, model.large_topics(threshold), min_cosine
    )
    size = 2 * (5 / tolerance) ** 2
    sample = _sample_vectors(vectors, size, seed=2).select("topic", "word", "value")
    terms = candidate_pairs.join(sample.toDF("topic_a", "word", "a"), "topic_a")
    terms = terms.join(sample.toDF("topic_b", "word", "b"), ["topic_b", "word"])
    cosine = F.expr(
        f"least(sum(a * b / least(1, {size} * pow(least(a, b), 2))), 1) AS cosine"
    )
    cosines = terms.groupBy("topic_a", "topic_b").agg(cosine)
    return cosines.filter(F.col("cosine") >= min_cosine - tolerance / 2)


def find_candidate_pairs(
    vectors: DataFrame, topics: DataFrame, min_cosine: float
) -> DataFrame:
    """Find pairs that may reach ``min_cosine``, using a few hundred sampled words per topic.

    Sampled words are upweighted to compensate for omitted ones, so the expected dot product of two
    samples is at least the squared weight the vectors share. That is bounded below by
    1 - sqrt(1 - cosine ** 2), and is far higher in all but pathological cases.
    """
    clamped = F.greatest("value", F.lit(_SIGNATURE_WORDS**-0.5))
    signatures = _sample_vectors(vectors, _SIGNATURE_WORDS, seed=1).withColumn(
        "value", clamped
    )
    min_product = max(1 - (1 - min_cosine**2) ** 0.5, min_cosine / 3) * _SAMPLING_MARGIN
    return _pairwise_cosines(signatures, topics, min_product).drop("cosine")


def group_topics(
    model: Model,
    counts: DataFrame,
    min_cosine: float = 0.1,
    threshold: int = Rule.threshold,
) -> DataFrame:
    """Group topics into connected components, linking pairs at or above ``min_cosine``.

    A group is named after its largest member, and sums its members' ``n_messages`` in ``counts``.
    """
    topics = model.large_topics(threshold)
    lower_bound = min_cosine - 10.0**-COSINE_DECIMALS
    pairs = _pairwise_cosines(
        unit_vectors(model, threshold), topics, at_least=lower_bound
    )
    edges = pairs.filter(F.round("cosine", COSINE_DECIMALS) >= min_cosine).drop(
        "cosine"
    )
    members = (
        topics.join(connected_components(edges).toDF("topic", "root"), "topic", "left")
        .join(counts, "topic", "left")
        .select(
            "topic",
            "word_count",
            "n_messages",
            F.coalesce("root", "topic").alias("root"),
        )
    )
    members = materialize(members.fillna(0), "members")
    groups = members.groupBy("root").agg(
        argmax_by_count("topic", "word_count").alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("n_messages").alias("group_messages"),
    )
    return lookup(members.select("topic", "root"), groups, "root").drop("root")


def cluster_topics(
    model: Model,
    n_clusters: int = 10,
    search_steps: int = 8,
    min_contrast: float = 1.5,
    threshold: int = Rule.threshold,
) -> DataFrame:
    """Cluster topics with spherical k-means, seeded with the largest topics.

    Each cluster is named after its lexicographically first member. The search continues until
    topics are ``min_contrast`` times as similar within clusters as between them.
    """
    topics = model.large_topics(threshold).select(
        F.col("topic").alias("item"), "word_count"
    )
    vectors = unit_vectors(model, threshold).select(
        F.col("topic").alias("item"), "word", "value"
    )
    seeds = top_n(topics, [F.desc("word_count"), "item"], n_clusters, "cluster").drop(
        "word_count"
    )
    initial_clusters = materialize(
        topics.select("item").join(seeds, "item", "left"), "seeds"
    )
    vectors = materialize(vectors, "vectors")
    fitted = spherical_kmeans(
        vectors, initial_clusters, search_steps, min_contrast, last_resort=1
    )
    cluster_names = fitted.groupBy("cluster").agg(F.min("item").alias("name"))
    return lookup(fitted.join(topics, "item"), cluster_names, "cluster").selectExpr(
        "item AS topic", "word_count", "name AS cluster", "cosine AS centre_cosine"
    )


def _sample_vectors(vectors: DataFrame, size: float, seed: int) -> DataFrame:
    """Sample up to about ``size`` words per vector, weighted by squared value.

    Sampling is coordinated: a word hashes to the same random value in every vector.
    """
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "word"), F.lit(1 << 52)) / (1 << 52)
    return vectors.filter(uniform_hash < size * F.pow("value", 2))


def _pairwise_cosines(
    vectors: DataFrame,
    topics: DataFrame,
    at_least: float = 0.0,
    nearest: int | None = None,
) -> DataFrame:
    entries = vectors.select(F.col("word").alias("feature"), "topic_id", "value")
    products = pairwise_dot_products(entries, topics, at_least, nearest)
    return products.withColumnRenamed("product", "cosine")
