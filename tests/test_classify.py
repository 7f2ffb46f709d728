"""Tests for scoring, the topic size threshold and tiled execution."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, get_physical_plan, rows_of, table
from topicmill import Classifier, Model, ModelStore, Rule, Tokenizer
from topicmill.cluster.layout import fan_out
from topicmill.operators.classify import BEST_SCORE_RULE
from topicmill.operators.diagnostics import explode_candidates, fractional_topic_counts
from topicmill.operators.leaderboards import (
    chart_rows,
    build_leaderboard,
    rank_all_topics,
)
from topicmill.operators.scoring import TilingConfig, WeightIndex
from topicmill.operators.tile_math import tile_scorer
from topicmill.streaming.labels import LabelStream

TEXTS = [
    "Moon!",
    "orbit ORBIT pasta",
    "rocket",
    "the and",
    "zebra",
    "orébit",
    "today launch",
    "sauce",
]


def create_messages_df(spark, texts):
    return table(spark, "id bigint, text string", enumerate(texts))


@pytest.mark.parametrize(
    ("rule", "outcomes"),
    [
        (
            Rule(2, 2),
            "food food below_threshold no_tokens no_known_words space space food",
        ),
        (Rule(3, 2), "food food space no_tokens no_known_words space space food"),
        (
            Rule(2, 6),
            "space space below_threshold no_tokens no_known_words space space below_threshold",
        ),
        (BEST_SCORE_RULE, "food food mini no_tokens no_known_words space space food"),
        (Rule(1, 0, "tf"), "food food mini no_tokens no_known_words space mini food"),
    ],
)
def test_top_k_is_applied_before_strict_size_threshold(
    spark, small_model, rule, outcomes
):
    labels = Classifier.of(small_model, rule).label(create_messages_df(spark, TEXTS))
    assert_rows_equal(
        labels.select("id", F.coalesce("topic", "status")), enumerate(outcomes.split())
    )


def test_leaderboard_includes_zero_counts_and_chart_excludes_top_topic(
    spark, small_model
):
    wins = Classifier.of(small_model, Rule(2, 2)).wins(create_messages_df(spark, TEXTS))
    leaderboard = build_leaderboard(
        rank_all_topics(wins, small_model).select("topic", "n_messages"), 3
    )
    assert_rows_equal(leaderboard, [("food", 3, 1), ("space", 2, 2), ("empty", 0, 3)])
    assert_rows_equal(chart_rows(leaderboard), [(1, "space", 2), (2, "empty", 0)])


def test_word_in_every_topic_yields_zero_score_candidates(spark, small_corpus):
    model = Model.train(small_corpus.filter("topic != 'empty'"), Tokenizer())
    classifier = Classifier.of(model, Rule(3, 2))
    messages = create_messages_df(spark, ["today"])
    labels = classifier.label(messages).select("topic", "score", "n_candidates")
    assert_rows_equal(labels, [("food", 0.0, 4)])
    assert_rows_equal(
        fractional_topic_counts(messages, classifier),
        [("food", 1, 1, 0.5), ("space", 1, 0, 0.5)],
    )


def test_handles_empty_model_and_empty_input(spark, small_corpus, small_model):
    empty_classifier = Classifier.of(Model.train(small_corpus.limit(0), Tokenizer()))
    labels = empty_classifier.label(create_messages_df(spark, ["moon", None]))
    assert_rows_equal(
        labels.select("id", "status"), [(0, "no_known_words"), (1, "no_tokens")]
    )
    assert Classifier.of(small_model).label(create_messages_df(spark, [])).isEmpty()


def test_preserves_extra_columns_and_overwrites_conflicting_ones(spark, small_model):
    messages = spark.sql(
        """SELECT 'orbit' AS text, 7 AS score, map('k', array(1.5)) AS `user.data`,
                  timestamp_micros(1) AS moment"""
    )
    labels = Classifier.of(small_model, BEST_SCORE_RULE).label(messages)
    passthrough_columns = ["`user.data`", "moment"]
    assert_rows_equal(
        labels.select(passthrough_columns),
        rows_of(messages.select(passthrough_columns)),
    )
    assert_rows_equal(labels.select("topic", "score"), [("space", 2 / 8 * math.log(5))])


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(" ".join(TEXTS).split())), min_size=15),
    st.randoms(),
)
def test_labels_ignore_word_order_case_and_duplicates(
    spark, small_model, word_lists, rng
):
    original_texts = [" ".join(words) for words in word_lists]
    perturbed_texts = [
        " ".join(rng.sample(words * 2, 2 * len(words))).upper() for words in word_lists
    ]
    labels = Classifier.of(small_model, Rule(2, 2)).label(
        create_messages_df(spark, original_texts + perturbed_texts)
    )
    outcomes = [
        row[1:] for row in sorted(rows_of(labels.select("id", "label", "score")))
    ]
    assert outcomes[: len(original_texts)] == outcomes[len(original_texts) :]


@pytest.mark.parametrize("arguments", [{"top_k": 0}, {"scoring": "bm25"}])
def test_rule_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Rule(**arguments)


def brute_force_ranking(corpus, texts):
    """Yield all (topic, score) candidates for each text, sorted by descending TF-IDF score."""
    counts = defaultdict(Counter)
    for topic, text in corpus:
        counts[topic].update(text.split())
    doc_freq = Counter(word for word_counts in counts.values() for word in word_counts)
    for text in texts:
        scores = {
            topic: sum(
                word_counts[w]
                / word_counts.total()
                * math.log(len(counts) / doc_freq[w])
                for w in matched_words
            )
            for topic, word_counts in counts.items()
            if (matched_words := word_counts.keys() & text.split())
        }
        yield sorted(scores.items(), key=lambda entry: (-round(entry[1], 12), entry[0]))


def assert_ranking_matches_brute_force(spark, corpus, texts, tiling):
    model = Model.train(table(spark, "topic string, text string", corpus), Tokenizer())
    ranked = Classifier.of(model, Rule(top_k=7), tiling).rank(
        create_messages_df(spark, texts)
    )
    expected = [
        (msg_id, len(ranking), rank, topic, float(score))
        for msg_id, ranking in enumerate(brute_force_ranking(corpus, texts))
        for rank, (topic, score) in enumerate(ranking[:7], start=1)
    ]
    assert_rows_equal(
        explode_candidates(ranked, "id", "n_candidates").drop("word_count"), expected
    )


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(),
        TilingConfig(block_words=200),
        TilingConfig(shard_topics=64),
        TilingConfig(500, tile_postings=300),
    ],
)
def test_ranking_matches_brute_force_across_tiling_configs(spark, tiling):
    rng = random.Random(3)

    def generate_text(word_limit):
        return " ".join(
            f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(word_limit))
        )

    topics = [f"t{i}" for i in range(300)] + ["T1", "😀", "ﬁ"]
    corpus = [(topic, f"everywhere {generate_text(12)}") for topic in topics]
    texts = (
        [generate_text(7) for _ in range(200)]
        + ["w1 w2"] * 100
        + ["everywhere", "everywhere w30"]
    )
    assert_ranking_matches_brute_force(spark, corpus, texts, tiling)


def test_ranking_matches_brute_force_with_sparse_candidates(spark):
    corpus = [
        (str(n), f"own{n} pair{n // 2} " + f"dozen{n // 12} " * (n % 3))
        for n in range(1500)
    ]
    texts = [f"dozen{n} pair{6 * n} own{13 * n} unknown" for n in range(120)] + [
        "",
        "unknown",
    ]
    assert_ranking_matches_brute_force(spark, corpus, texts, TilingConfig())


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(shard_topics=3), TilingConfig(tile_postings=1)],
)
def test_sharded_index_ranking_matches_unsharded(spark, small_model, tmp_path, tiling):
    store = ModelStore(spark, str(tmp_path), TilingConfig(tile_postings=4))
    stored_model = store.replace(small_model.tally, Tokenizer())
    assert stored_model.list_shards == 4
    messages = create_messages_df(spark, TEXTS)
    unsharded = Classifier.of(small_model).rank(messages, n_postings=F.col("df"))
    sharded = Classifier.of(stored_model, tiling=tiling).rank(
        messages, n_postings=F.col("df")
    )
    assert ("arrays_zip" in get_physical_plan(sharded)) == (tiling.tile_postings < 4)
    columns = ["id", "n_candidates", "n_postings"]
    assert_rows_equal(
        explode_candidates(sharded, *columns),
        rows_of(explode_candidates(unsharded, *columns)),
    )


def test_full_tile_stays_within_memory_budget():
    n_topics, postings_per_word = 34_000, 3000
    n_words = TilingConfig().tile_postings // postings_per_word
    offsets = np.arange(n_words + 1) * postings_per_word
    ids = pa.ListArray.from_arrays(
        offsets, np.arange(offsets[-1], dtype=np.int32) % n_topics
    )
    weights = pa.ListArray.from_arrays(
        offsets, np.random.default_rng(0).random(offsets[-1])
    )
    words = [f"w{i}" for i in range(n_words)]
    topics = [
        dict(topic=str(n), topic_id=n, word_count=1, divisor=1.0)
        for n in range(n_topics)
    ]
    postings = pa.table(
        {"word": words, "scale": [1.0] * n_words, "ids": ids, "weights": weights}
    )
    index = pa.concat_tables(
        [postings, pa.table({"roster": [topics]})], promote_options="default"
    )
    messages = pa.table({"row_id": [1], "carried": [1], "words": [words[:500]]})
    candidate_type = pa.struct(
        {"topic": pa.string(), "score": pa.float64(), "word_count": pa.int64()}
    )
    result_fields = {"candidates": pa.list_(candidate_type), "n_candidates": pa.int64()}
    schema = pa.schema({"row_id": pa.int64(), "carried": pa.int64(), **result_fields})

    tracemalloc.start()
    scored = tile_scorer(10, 12, [], schema)(messages, index)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert scored["n_candidates"].to_pylist() == [n_topics]
    assert index.nbytes + peak_bytes < 600 << 20


def score_with_peak_memory(n_topics, counts, word_lists):
    """Return each message's best (topic, score) and the peak memory used by scoring, in bytes.

    ``counts`` is a word-by-topic matrix covering the first ``counts.shape[1]`` topics.
    """
    candidate_type = pa.struct(
        {"topic": pa.string(), "score": pa.float64(), "word_count": pa.int64()}
    )
    result_fields = {"candidates": pa.list_(candidate_type), "n_candidates": pa.int64()}
    schema = pa.schema({"row_id": pa.int64(), "carried": pa.int64(), **result_fields})
    row_ids = range(len(word_lists))
    words = [[*map(str, word_ids)] for word_ids in word_lists]
    messages = pa.table({"row_id": row_ids, "carried": row_ids, "words": words})
    topics = [
        dict(topic=str(n), topic_id=n, word_count=1, divisor=1.0)
        for n in range(n_topics)
    ]
    n_words, postings_per_word = counts.shape
    postings = {
        "word": [*map(str, range(n_words))],
        "scale": np.ones(n_words),
        "ids": [np.arange(postings_per_word)] * n_words,
        "weights": [*counts],
    }
    parts = [pa.table({"roster": [topics]}), pa.table(postings)]
    index = pa.concat_tables(parts, promote_options="default")
    score_tile = tile_scorer(1, 12, [], schema)

    tracemalloc.start()
    for offset in range(0, len(index), 50):
        score_tile(messages[:0], index[offset : offset + 50])
    scored = score_tile(messages, index[:0])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return [
        (best["topic"], best["score"]) for (best,) in scored["candidates"].to_pylist()
    ], peak_bytes


def test_outlier_counts_do_not_upcast_all_postings():
    counts = np.ones((8000, 500))
    counts[[3, 4000, 7998, 7999], [1, 2, 3, 4]] = [255, 70_000, 254, 256]
    predictions, peak_bytes = score_with_peak_memory(
        34_000, counts, [[3], [4000], [7998], [7999]]
    )
    assert predictions == [("1", 255), ("2", 70_000), ("3", 254), ("4", 256)]
    assert peak_bytes < 4 * counts.size


def test_nearly_dense_postings_stay_packed():
    counts = np.ones((2000, 1999))
    counts[[3, 1999], [1, 2]] = [300, 7]
    predictions, peak_bytes = score_with_peak_memory(2000, counts, [[3, 4], [0, 1999]])
    assert predictions == [("1", 301), ("2", 8)]
    assert peak_bytes < 8 * counts.size


def test_long_messages_are_scored_in_batches():
    counts = np.ones((1064, 90))
    counts[np.arange(64), np.arange(64)] = 100 - np.arange(64)
    predictions, peak_bytes = score_with_peak_memory(
        2000, counts, [range(n, n + 1000) for n in range(64)]
    )
    assert predictions == [(str(n), 1099 - n) for n in range(64)]
    assert peak_bytes < 80 << 20


def test_large_vocabulary_has_low_memory_overhead_per_word():
    counts = np.ones((100_000, 2))
    counts[[3, 99_999]] = [[1, 5], [0, 0]]
    predictions, peak_bytes = score_with_peak_memory(3, counts, [[0], [3, 4], [99_999]])
    assert predictions == [("0", 1), ("1", 6), ("0", 0)]
    _, baseline_peak_bytes = score_with_peak_memory(3, counts[:5], [[0], [3, 4]])
    assert peak_bytes - baseline_peak_bytes < 40 * len(counts)


def test_common_word_rows_are_scaled_in_batches():
    counts = np.ones((1000, 4000))
    counts[[0, 500, 999], 7] = [2, 3, 4]
    predictions, peak_bytes = score_with_peak_memory(
        4000, counts, [range(1000), [1, 999]]
    )
    assert predictions == [("7", 1006), ("7", 5)]
    assert peak_bytes < 8 * counts.size


@pytest.mark.parametrize("n_short", [0, 6000])
def test_message_matching_entire_tile_is_scored_in_chunks(n_short):
    counts = np.ones((30_000, 100))
    counts[[0, 29_999], 7] = [2, 3]
    predictions, peak_bytes = score_with_peak_memory(
        34_000, counts, [range(30_000)] + [[n + 1] for n in range(n_short)]
    )
    assert predictions == [("7", 30_003)] + [("0", 1)] * n_short
    assert peak_bytes < 10 * counts.size


def test_large_block_is_sent_to_python_worker_in_chunks(spark, small_model):
    def make_checked_scorer(*args):
        score_tile = tile_scorer(*args)

        def score_with_size_check(messages, index):
            assert len(messages) < 30_000
            return score_tile(messages, index)

        return score_with_size_check

    duplicate_messages = spark.range(100_000).select(F.lit("moon rocket").alias("text"))
    with (
        patch("topicmill.cluster.layout.cores", return_value=1),
        patch("topicmill.operators.scoring.tile_scorer", make_checked_scorer),
    ):
        labels = Classifier.of(small_model, Rule(threshold=0)).label(duplicate_messages)
    assert_rows_equal(labels.groupBy("topic").count(), [("mini", 100_000)])


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(piece_entries=60),
        TilingConfig(100, shard_topics=32, piece_entries=60),
    ],
)
def test_ranking_matches_brute_force_with_chunked_tiles(spark, tiling):
    corpus = [
        (str(n), f"wide own{n} mod{n % 2} " + f"ten{n // 10} " * (n % 3))
        for n in range(250)
    ]
    texts = [f"wide mod{n % 3} ten{n // 4} own{3 * n}" for n in range(100)] + [
        "",
        "unknown",
    ]
    assert_ranking_matches_brute_force(spark, corpus, texts, tiling)


def test_single_tile_is_not_repartitioned_by_chunk(spark, small_model):
    plan = get_physical_plan(
        Classifier.of(small_model).label(create_messages_df(spark, TEXTS))
    )
    assert not [
        line for line in plan.splitlines() if "Exchange" in line and "piece" in line
    ]


def test_weight_packing_is_lossless(spark, small_model):
    weights = [0.0, 1.0, 255.0, 256.0, 65_536.0, 2.0**24 + 1, 2.0**32, -3.0, 0.1]
    words = [f"w{i}" for i in range(len(weights))]
    topic_id = F.lit(small_model.topics.first().topic_id)
    weights_df = table(spark, "word string, weight double", zip(words, weights))
    index = WeightIndex.of(small_model, weights_df.withColumn("topic_id", topic_id))
    ranked = Classifier(index, tiling=TilingConfig(piece_entries=1)).rank(
        create_messages_df(spark, words)
    )
    assert sorted(rows_of(ranked.selectExpr("id", "candidates[0].score"))) == [
        *enumerate(weights)
    ]


@pytest.mark.parametrize(("block_words", "n_copies"), [(4_000_000, 2), (40_000, 3)])
def test_posting_list_replication_is_reduced_when_shards_saturate_cores(
    spark, small_model, block_words, n_copies
):
    classifier = Classifier.of(
        small_model, Rule(3, 2), TilingConfig(block_words, shard_topics=2)
    )
    duplicate_messages = spark.range(40_000).select(F.lit("moon rocket").alias("text"))
    with (
        patch("topicmill.cluster.layout.cores", return_value=8),
        patch("topicmill.operators.scoring.fan_out", wraps=fan_out) as fan_out_spy,
    ):
        labels = classifier.label(duplicate_messages)
    assert fan_out_spy.call_args.args[-1] == n_copies
    assert_rows_equal(labels.groupBy("topic").count(), [("space", 40_000)])


@pytest.mark.parametrize(("threshold", "n_gathered"), [(0, 1), (2, 4)])
def test_stream_keeps_lower_ranked_candidates_only_if_they_can_win(
    spark, small_model, tmp_path, threshold, n_gathered
):
    rule = Rule(threshold=threshold)
    messages = create_messages_df(spark, TEXTS)
    labels = LabelStream(spark, str(tmp_path), small_model, rule).classifier.label(
        messages
    )
    assert labels.agg(F.max(F.size("candidates"))).first()[0] == n_gathered
    columns = ["id", "status", "topic", "score", "label"]
    expected = Classifier.of(small_model, rule).label(messages)
    assert_rows_equal(labels.select(columns), rows_of(expected.select(columns)))


def test_duplicate_texts_do_not_skew_block_sizes(spark, small_model):
    duplicate_messages = spark.range(6000).select(F.lit("moon rocket").alias("text"))
    blocks = Classifier.of(small_model, tiling=TilingConfig(block_words=3000)).blocks(
        duplicate_messages
    )
    sizes = [size for _, size in rows_of(blocks.rows.groupBy("block").count())]
    assert len(sizes) == blocks.n_blocks == 6
    assert max(sizes) < 1200


def test_each_scoring_input_is_shuffled_by_tile_once(spark, small_model):
    multi_tile_classifier = Classifier.of(
        small_model, tiling=TilingConfig(block_words=5)
    )
    plan = get_physical_plan(
        multi_tile_classifier.label(create_messages_df(spark, TEXTS))
    )
    assert (
        len(
            [
                line
                for line in plan.splitlines()
                if "Exchange" in line and "tile" in line
            ]
        )
        == 2
    )
