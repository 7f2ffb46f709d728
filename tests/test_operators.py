"""Test ranking, skewed joins, dot products and graph operators against brute-force results."""

import random
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, get_physical_plan, rows_of, table
from topicmill.cluster.layout import fan_out, lookup, replicate
from topicmill.operators.graphs import connected_components, propagate_topics
from topicmill.operators.influence import compute_influence
from topicmill.operators.kmeans import spherical_kmeans
from topicmill.operators.overlap import pairwise_dot_products
from topicmill.operators.ranking import with_global_row_number, top_n_per_group


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("one_task_rows", [1000, 64])
def test_global_row_number_with_single_and_range_partitioning(spark, one_task_rows):
    df = spark.range(500).select("id", (F.col("id") % 3).alias("n"))
    result = with_global_row_number(
        df, 500, [F.desc("n"), "id"], one_task_rows=one_task_rows
    )
    sorted_ids = sorted(range(500), key=lambda row_id: (-(row_id % 3), row_id))
    assert_rows_equal(result.select("position", "id"), enumerate(sorted_ids, start=1))


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).select("id", (F.col("id") % 2).alias("key"))
    plan_lines = get_physical_plan(top_n_per_group(df, ["key"], ["id"], 3)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_lookup_uses_skew_join_for_hot_key(spark):
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    key_counts = spark.range(5000).groupBy((F.col("id") % 1000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        joined = lookup(facts, key_counts, "key", "left")
        assert len(joined.toArrow()) == 90_000
    assert "skew=true" in get_physical_plan(joined)


def test_row_replication_is_spread_across_partitions(spark):
    single_row = table(spark, "word string, payload int", [("everywhere", 7)])
    target_blocks = spark.range(1000).selectExpr(
        "'everywhere' AS word", "int(id) AS block"
    )
    for replicas in (
        fan_out(single_row, target_blocks, "word", "block", 1000),
        replicate(single_row, "block", 1000),
    ):
        blocks, partition_ids = zip(
            *rows_of(replicas.select("block", F.spark_partition_id()))
        )
        assert sorted(blocks) == list(range(1000))
        assert max(map(partition_ids.count, set(partition_ids))) < 200


@pytest.fixture(scope="module")
def matrix(spark):
    """Return sparse matrix entries, names and expected nonzero dot products for 60 topics.

    Features range from those shared by all non-empty topics to those unique to one topic.
    """
    rng = np.random.default_rng(5)
    values = rng.random((200, 60)) * (
        rng.random((200, 60)) < 1 / np.arange(1, 201)[:, None]
    )
    values[:, 7] = 0
    rows = [(int(f), int(t), values[f, t]) for f, t in zip(*values.nonzero())]
    entries = table(spark, "feature bigint, topic_id int, value double", rows)
    names = [f"t{59 - topic_id:02}" for topic_id in range(60)]
    products = {
        (names[a], names[b]): float(product)
        for (a, b), product in np.ndenumerate(values.T @ values)
        if names[a] < names[b] and product > 0
    }
    return (
        entries,
        table(spark, "topic_id int, topic string", enumerate(names)),
        products,
    )


@pytest.mark.parametrize(("block_topics", "at_least"), [(512, 0.0), (7, 0.0), (7, 0.6)])
def test_pairwise_dot_products_match_matrix_product(matrix, block_topics, at_least):
    entries, topics, products = matrix
    result = pairwise_dot_products(entries, topics, at_least, block_topics=block_topics)
    assert_rows_equal(
        result,
        [(*pair, value) for pair, value in products.items() if value >= at_least],
    )


def test_nearest_neighbor_pruning_keeps_top_pairs_per_topic(matrix):
    entries, topics, products = matrix
    result_pairs = {
        (a, b) for a, b, _ in rows_of(pairwise_dot_products(entries, topics, nearest=2))
    }
    assert len(result_pairs) < len(products) / 2
    for _, name in rows_of(topics):
        topic_pairs = sorted(
            (pair for pair in products if name in pair), key=products.get
        )
        assert set(topic_pairs[-2:]) <= result_pairs


def test_connected_components_handles_long_shuffled_chain(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(500, 600)),
        (700, 701),
        (701, 700),
    ]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in (*range(501, 600), 900)
    ]
    assert_rows_equal(
        connected_components(table(spark, "a int, b int", edges)),
        [*expected, (701, 700)],
    )


def test_propagate_topics_matches_sequential_traversal(spark):
    rng = random.Random(2)
    parents = {
        n: rng.choice([None, 5, 999_999, *rng.sample(range(300), 9)])
        for n in range(300)
    }
    parents |= {n: n - 1 for n in range(1000, 1400)}
    parents |= {n: 2000 + (n + 1) % 8 for n in range(2000, 2020)}
    topics = {n: f"t{n}" for n in (*rng.sample(range(300), 30), 1000)}

    def find_labeled_ancestor(msg_id):
        path = [msg_id]
        while path[-1] not in topics:
            parent = parents[path[-1]]
            if parent not in parents or parent in path:
                return msg_id, None, None, None
            path.append(parent)
        return msg_id, topics[path[-1]], path[-1], len(path) - 1

    rows = [(n, parent, topics.get(n)) for n, parent in parents.items()]
    messages = table(spark, "msg_id bigint, reply_to_id bigint, topic string", rows)
    assert_rows_equal(propagate_topics(messages), map(find_labeled_ancestor, parents))


def assert_influence(result, edges):
    """Assert that ``result`` matches exact PageRank for (topic, author, replied-to user) edges."""
    expected = {}
    for topic in {edge[0] for edge in edges}:
        pairs = [edge[1:] for edge in edges if edge[0] == topic]
        users = sorted({user for pair in pairs for user in pair})
        adjacency = np.array([[pairs.count((a, b)) for b in users] for a in users])
        damped_probs = (
            0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        transitions = damped_probs + (
            1 - damped_probs.sum(axis=1, keepdims=True)
        ) / len(users)
        for user, in_weights, pagerank in zip(
            users, adjacency.T, np.linalg.matrix_power(transitions, 512)[0]
        ):
            expected[topic, user] = (
                in_weights.sum(),
                np.count_nonzero(in_weights),
                pytest.approx(pagerank, 1e-3),
            )
    assert {row[:2]: row[2:] for row in rows_of(result)} == expected


def test_influence_handles_cycles_hubs_and_dangling_nodes(spark):
    edges = [
        ("loop", 1, 2),
        ("loop", 2, 1),
        ("loop", 2, 1),
        ("loop", 2, 3),
        ("pair", 1, 2),
    ]
    edges += [("loop", user_id, 1) for user_id in range(10, 40)]
    edges_df = table(spark, "topic string, user_id bigint, answered bigint", edges)
    edges_df = edges_df.groupBy(edges_df.columns).agg(F.count("*").alias("n"))
    assert_influence(compute_influence(edges_df), edges)


def test_kmeans_separates_vocabularies_and_keeps_every_cluster(spark):
    words = {"a1": "x", "a2": "x", "a3": "x", "b1": "y", "b2": "y", "alone": "z"}
    rows = [(item, word, 1.0) for item, word in words.items()]
    vectors = table(spark, "item string, word string, value double", rows)
    seeds = {"a1": 1, "a2": 2, "b1": 3}
    initial_clusters = table(
        spark,
        "item string, cluster bigint",
        [(item, seeds.get(item)) for item in words],
    )
    assert_rows_equal(
        spherical_kmeans(vectors, initial_clusters).select("item", "cluster"),
        [*seeds.items(), ("a3", 1), ("b2", 3), ("alone", None)],
    )


def test_kmeans_search_escapes_local_optimum_caused_by_self_similarity(spark):
    items = [(f"{subject}{i}", subject) for subject in "ab" for i in range(8)]
    rows = [(item, item, 0.96) for item, _ in items] + [(*pair, 0.28) for pair in items]
    vectors = table(spark, "item string, word string, value double", rows)
    expected = [(item, 1 if subject == "a" else 2) for item, subject in items]
    misassigned = [
        (item, 3 - cluster if item.endswith("7") else cluster)
        for item, cluster in expected
    ]
    initial_clusters = table(spark, "item string, cluster bigint", misassigned)
    assert_rows_equal(
        spherical_kmeans(vectors, initial_clusters).drop("cosine"), misassigned
    )
    assert_rows_equal(
        spherical_kmeans(vectors, initial_clusters, search_steps=6).drop("cosine"),
        expected,
    )
