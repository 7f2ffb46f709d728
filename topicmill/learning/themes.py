"""Discover themes by clustering unclassified messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.cluster.layout import lookup
from topicmill.cluster.scratch import materialize
from topicmill.operators.classify import Classifier, Rule, with_words
from topicmill.operators.kmeans import compute_centroids, spherical_kmeans
from topicmill.operators.model import Model
from topicmill.operators.ranking import top_n, top_n_per_group

_SALIENCE_SMOOTHING = 2
_MIN_DOMINANCE_RATIO = 0.8


def discover_themes(
    messages: DataFrame,
    model: Model,
    n_themes: int = 10,
    n_words: int = 8,
    rule: Rule = Rule(),
) -> DataFrame:
    """Cluster unclassified messages into at most ``n_themes`` themes, ranked largest first.

    Each theme has one row per top word, with the theme's ``n_messages`` and the word's ``rank``
    and mean ``weight``. Messages are deduplicated by word set before clustering, so duplicates
    alone cannot form a theme. Each cluster is seeded from a word that ranks first in many messages,
    then expanded by k-means until convergence. A word is salient if at least half of its messages
    are unclassified. A message stays unassigned only if no chain of shared salient words connects
    it to a cluster.
    """
    word_sets = (
        with_words(messages, model.tokenizer)
        .groupBy("words")
        .agg(F.count("*").alias("copies"))
    )
    labelled = Classifier.of(model, rule).label(
        word_sets.withColumn("terms", F.col("words"))
    )
    item_id = F.sha1(F.array_join("terms", " ")).alias("item")
    word_sets = labelled.select(
        item_id, "terms", "copies", F.col("topic").isNull().alias("is_open")
    )
    word_sets = materialize(word_sets, "word_sets")
    occurrences = word_sets.select("item", "is_open", F.explode("terms").alias("word"))

    l2_norm = F.sqrt(F.sum(F.pow("salience", 2)).over(Window.partitionBy("item")))
    vectors = lookup(
        occurrences.filter("is_open"), _find_salient_words(occurrences, model), "word"
    )
    vectors = materialize(
        vectors.withColumn("value", F.col("salience") / l2_norm), "vectors"
    )

    initial_assignments = _seed_clusters(vectors, n_themes)
    assignments = spherical_kmeans(vectors, initial_assignments).dropna(
        subset="cluster"
    )

    cluster_sizes = (
        assignments.join(word_sets, "item")
        .groupBy("cluster")
        .agg(F.sum("copies").alias("n_messages"), F.count("*").alias("n_items"))
    )
    themes = top_n(cluster_sizes, [F.desc("n_messages"), "cluster"], n_themes, "theme")
    sort_order = [F.round("weight", 9).desc(), "word"]
    top_words = top_n_per_group(
        compute_centroids(vectors, assignments), ["cluster"], sort_order, n_words
    )
    return top_words.join(themes, "cluster").selectExpr(
        "theme", "rank", "word", "weight / n_items AS weight", "n_messages"
    )


def _find_salient_words(occurrences: DataFrame, model: Model) -> DataFrame:
    """Return words for which at least two messages, and at least half, are unclassified.

    ``n_open`` is the unclassified count. ``salience`` increases with the unclassified fraction and
    decreases with the number of topics that contain the word.
    """
    counts = occurrences.groupBy("word").agg(
        F.count_if("is_open").alias("n_open"), F.count("*").alias("n")
    )
    salient_words = counts.filter("n_open > 1 AND 2 * n_open >= n")
    salient_words = salient_words.join(model.vocabulary(), "word", "left").fillna(
        0, "df"
    )
    salience = F.pow(F.col("n_open") / (F.col("n") + _SALIENCE_SMOOTHING), 2) / (
        F.col("df") + 1
    )
    return salient_words.select("word", "n_open", salience.alias("salience"))


def _seed_clusters(vectors: DataFrame, n_themes: int) -> DataFrame:
    """Pick seed words by ``strength`` and assign to each the messages in which it ranks first.

    A word that is often outranked in its own messages is skipped: it belongs to the higher-ranked
    word's theme, and seeding from it would only split that cluster.
    """
    vectors = vectors.withColumn("strength", F.col("salience") * F.col("n_open"))
    top_word_per_item = top_n_per_group(
        vectors, ["item"], [F.desc("strength"), "word"], 1
    )
    candidates = top_word_per_item.groupBy("word", "n_open", "strength").count()
    candidates = candidates.filter(
        F.col("count") >= _MIN_DOMINANCE_RATIO * F.col("n_open")
    )
    seeds = top_n(candidates, [F.desc("strength"), "word"], n_themes, "cluster").select(
        "word", "cluster"
    )
    initial_assignments = top_word_per_item.join(
        F.broadcast(seeds), "word", "left"
    ).select("item", "cluster")
    return materialize(initial_assignments, "seeds")
