"""Check error bounds and holdout accuracy for queries that have no exact expected result."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, rows_of, run_duckdb_query, table
from tests.test_operators import assert_influence
from topicmill import Classifier, Model, Rule, Tokenizer
from topicmill.learning import log_ratio
from topicmill.learning.themes import discover_themes
from topicmill.operators.champions import ChampionListClassifier
from topicmill.operators.estimates import build_audience_sketches, reach_between
from topicmill.operators.evaluation import to_eval_messages, split_by_time
from topicmill.operators.similarity import (
    cluster_topics,
    find_candidate_pairs,
    unit_vectors,
)
from topicmill.plans import (
    estimates,
    estimates_sql,
    evaluation_sql,
    labels_sql,
    learning,
    learning_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    topics,
    topics_sql,
    words_sql,
)
from topicmill.plans.common import TEST_START, forum_model
from topicmill.sources.tables import Tables


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def sql_to_pandas(sql, folder) -> pd.DataFrame:
    return run_duckdb_query(sql, folder).to_pandas()


def join_ground_truth(result, sql, folder, join_keys) -> pd.DataFrame:
    """Join estimates to the ground truth, asserting that ``join_keys`` match on both sides."""
    joined = to_pandas(result).merge(
        sql_to_pandas(sql, folder), "outer", join_keys, suffixes=("", "_true")
    )
    assert joined.notna().all(axis=None)
    return joined


def assert_close_counts(estimated, exact):
    error = (estimated - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 2)).sum() >= math.floor(0.95 * len(exact))
    assert (error <= np.maximum(0.15 * exact, 3)).all()


def test_exported_index_decodes_to_term_frequencies(spark, folder):
    rows = rows_of(models.index_export(spark, folder))
    exported = [(word, json.loads(counts), doc_freq) for word, counts, doc_freq in rows]
    assert all(len(counts) == doc_freq for _, counts, doc_freq in exported)
    decoded = [
        (word, *entry) for word, counts, _ in exported for entry in counts.items()
    ]
    assert_rows_equal(
        run_duckdb_query(models_sql.TERM_FREQUENCIES, folder).select([0, 1, 2]), decoded
    )


def test_approximate_labels_mostly_match_exact_labels(spark, folder):
    exact = set(
        rows_of(
            run_duckdb_query(labels_sql.THRESHOLDED_LABELS, folder).select([0, 1, 2])
        )
    )
    approximate = rows_of(estimates.approx_classify(spark, folder))
    assert len(approximate) == len(exact)
    assert len(exact.intersection(approximate)) >= math.floor(0.95 * len(exact))
    mismatch_statuses = {
        status for _, status, _ in exact.symmetric_difference(approximate)
    }
    assert mismatch_statuses <= {"classified", "below_threshold"}


def test_ambiguous_messages_fall_back_to_exact_scoring(spark):
    # The correct topic ranks third for each word alone, but first for both words combined.
    corpus = [
        (f"{word}{n}", word * 6 + "x " * 4)
        for word in ("left ", "right ")
        for n in (1, 2)
    ]
    corpus += [("both", "left right " * 5), *((f"other{n}", "x") for n in range(20))]
    model = Model.train(table(spark, "topic string, text string", corpus), Tokenizer())
    messages = table(spark, "text string", [("left right",)] * 400)
    without_fallback = ChampionListClassifier.of(
        model, Rule(threshold=0), depth=1, caution=0.0
    )
    assert_rows_equal(
        without_fallback.label(messages).distinct(), [("classified", "left 1", False)]
    )
    with_fallback = ChampionListClassifier.of(model, Rule(threshold=0), depth=1)
    assert_rows_equal(
        with_fallback.label(messages).distinct(), [("classified", "both", True)]
    )


@pytest.mark.parametrize("scoring", ["tfidf", "tf"])
def test_champion_lists_store_counts_and_match_exact_scores(
    spark, small_model, scoring
):
    classifier = ChampionListClassifier.of(small_model, Rule(scoring=scoring))
    rocket_postings = classifier.quick.index.lists.where("word = 'rocket'")
    assert_rows_equal(
        rocket_postings.selectExpr("explode(weights)"), [(1.0,), (1.0,), (2.0,)]
    )
    messages = table(spark, "text string", [("rocket moon",)])
    approximate, exact = (
        ranker.rank(messages).first() for ranker in (classifier.quick, classifier.exact)
    )
    assert len(exact.candidates) == 4
    assert approximate.candidates == exact.candidates


def test_approximate_labels_do_not_depend_on_partitioning(spark, sample_folder):
    tables = Tables(spark, sample_folder)
    classifier = ChampionListClassifier.of(forum_model(tables), depth=4)
    messages = tables.english("delivery_id")
    assert_rows_equal(
        classifier.label(messages.repartition(7)), rows_of(classifier.label(messages))
    )


def test_approximate_vocabulary_sizes_are_within_tolerance(spark, folder):
    result = estimates.approx_topic_vocabulary(spark, folder)
    join_keys = ["topic", "n_comments", "word_count"]
    joined = join_ground_truth(result, models_sql.TOPIC_TOTALS, folder, join_keys)
    assert_close_counts(joined.n_words, joined.n_words_true)
    assert (joined.n_words[joined.word_count == 0] == 0).all()


def test_approximate_reach_is_within_tolerance(spark, folder):
    result = estimates.approx_topic_reach(spark, folder)
    joined = join_ground_truth(
        result, estimates_sql.EXACT_REACH, folder, ["topic", "day", "n_messages"]
    )
    assert_close_counts(joined.day_users, joined.day_users_true)
    assert_close_counts(joined.total_users, joined.total_users_true)


def test_daily_sketches_merge_over_date_range(spark):
    classified = spark.range(120_000).selectExpr(
        "'t' AS topic",
        "timestamp_seconds(id DIV 30000 * 86400) AS received_at",
        "id DIV 30000 * 10000 + id % 30000 AS user_id",
    )
    reach = reach_between(
        build_audience_sketches(classified), dt.date(1970, 1, 2), dt.date(1970, 1, 3)
    ).first()
    assert reach.n_messages == 60_000
    assert reach.n_users == pytest.approx(40_000, rel=0.05)


def test_score_quantile_rank_error_is_within_one_percent(spark, folder):
    result = estimates.approx_score_quantiles(spark, folder)
    joined = join_ground_truth(
        result, estimates_sql.SORTED_WINNING_SCORES, folder, "topic"
    )
    for row in joined.itertuples():
        n = len(row.scores)
        assert row.n_messages == n and row.p10 <= row.p50 <= row.p90
        for q, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            rank_bounds = np.clip(
                [math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n) + 1], 1, n
            )
            low, high = row.scores[rank_bounds - 1]
            assert low * (1 - 1e-9) <= estimate <= high * (1 + 1e-9)


def test_sampled_shares_are_within_tolerance_and_deterministic(spark, folder):
    result = estimates.sampled_topic_shares(spark, folder)
    joined = join_ground_truth(result, reports_sql.TOPIC_RANKING, folder, "topic")
    n_english = len(
        run_duckdb_query("SELECT 1 FROM messages WHERE lang = 'en'", folder)
    )
    (n_sampled,), true_share = set(joined.n_sampled), joined.n_messages / n_english
    assert abs(n_sampled - n_english / 10) <= 1.5 * math.sqrt(n_english) + 1
    assert (joined.n_won <= joined.n_messages).all()
    tolerance = 5 * np.sqrt(true_share / n_sampled) + 5 / n_sampled
    assert ((joined.share - true_share).abs() <= tolerance).all()
    assert_rows_equal(estimates.sampled_topic_shares(spark, folder), rows_of(result))


def test_approx_frequent_words_finds_all_heavy_hitters(spark, folder):
    exact = dict(rows_of(run_duckdb_query(streams_sql.EXACT_WORD_COUNTS, folder)))
    approximate = dict(rows_of(streams.approx_frequent_words(spark, folder)))
    error_bound = 0.001 * sum(exact.values())
    assert {word for word, n in exact.items() if n >= 2 * error_bound} <= set(
        approximate
    )
    assert all(
        exact[word] >= error_bound >= abs(exact[word] - n)
        for word, n in approximate.items()
    )


def test_approx_similar_topics_finds_all_high_similarity_pairs(spark, folder):
    exact = {
        (a, b): cosine
        for a, b, cosine in rows_of(run_duckdb_query(topics_sql.PAIR_COSINES, folder))
    }
    result = topics.approx_similar_topics(spark, folder)
    approximate = {(a, b): cosine for a, b, cosine in rows_of(result)}
    assert (
        set()
        < {pair for pair, cosine in exact.items() if cosine >= 0.3}
        <= set(approximate)
    )
    assert all(
        exact[pair] >= 0.2 and abs(exact[pair] - approximate[pair]) <= 0.05
        for pair in approximate
    )


def test_candidate_generation_prunes_most_topic_pairs(spark, sample_folder):
    model = forum_model(Tables(spark, sample_folder))
    large_topics = model.large_topics(Rule.threshold)
    assert (
        find_candidate_pairs(unit_vectors(model), large_topics, 0.3).count()
        < math.comb(large_topics.count(), 2) / 10
    )


def test_influence_matches_exact_pagerank(spark, folder):
    messages = sql_to_pandas(
        "SELECT DISTINCT ON (msg_id) * FROM messages ORDER BY delivery_id", folder
    )
    first_delivery_ids = set(messages.delivery_id)
    sql = "SELECT delivery_id, msg_id, reply_to_id, user_id FROM messages"
    messages = [
        row
        for row in rows_of(run_duckdb_query(sql, folder))
        if row[0] in first_delivery_ids
    ]
    topic_by_delivery = dict(
        rows_of(run_duckdb_query(labels_sql.THRESHOLDED_LABELS, folder).select([0, 2]))
    )
    author_by_message = {msg_id: user for _, msg_id, _, user in messages}
    edges = [
        (topic_by_delivery.get(row[0]), row[3], author_by_message.get(row[2]))
        for row in messages
    ]
    edges = [edge for edge in edges if None not in edge and edge[1] != edge[2]]
    assert_influence(reports.topic_influencers(spark, folder), edges)


def test_topic_clusters_are_stable_and_cohesive(spark, folder):
    result = (
        to_pandas(topics.topic_clusters(spark, folder)).set_index("topic").sort_index()
    )
    vectors = sql_to_pandas(topics_sql.UNIT_VECTORS, folder)
    assert_good_clusters(result, vectors)


def test_cluster_quality_holds_for_thousands_of_topics(spark):
    # Each topic has 120 tokens: 12 from one of 60 subjects, the rest from a common vocabulary.
    rng = random.Random(8)

    def generate_text(subject: int) -> str:
        subject_words = [f"s{subject}w{rng.randrange(8)}" for _ in range(12)]
        return " ".join(
            subject_words + [f"w{int(600 ** rng.random())}" for _ in range(108)]
        )

    corpus = [(f"t{i}", generate_text(rng.randrange(60))) for i in range(3000)]
    model = Model.train(table(spark, "topic string, text string", corpus), Tokenizer())
    result = to_pandas(cluster_topics(model)).set_index("topic").sort_index()
    assert_good_clusters(result, to_pandas(unit_vectors(model)))


def assert_good_clusters(result: pd.DataFrame, vectors: pd.DataFrame):
    vectors = vectors.pivot(index="topic", columns="word", values="value").fillna(0)
    assert list(result.index) == list(vectors.index)
    assert result.cluster.nunique() == 10
    assert all(
        name == min(members.index) for name, members in result.groupby("cluster")
    )

    centroids = vectors.groupby(result.cluster).mean()
    cosines = vectors @ centroids.T / np.linalg.norm(centroids, axis=1)
    assigned_cosines = [
        cosines.at[topic, cluster] for topic, cluster in result.cluster.items()
    ]
    assert np.allclose(result.centre_cosine, assigned_cosines, rtol=0, atol=1e-6)
    assert (cosines.max(axis=1) - assigned_cosines <= 1e-9).mean() >= 0.9

    pair_cosines = (vectors @ vectors.T).to_numpy()
    same_cluster = np.equal.outer(result.cluster.to_numpy(), result.cluster.to_numpy())
    assert (
        pair_cosines[np.triu(same_cluster, 1)].mean()
        >= 1.5 * pair_cosines[~same_cluster].mean()
    )


def test_learned_classifier_holdout_accuracy_meets_tf_idf_baseline(
    spark, sample_folder
):
    predictions = to_pandas(learning.learned_topic_classifier(spark, sample_folder))
    baseline = sql_to_pandas(evaluation_sql.PRECISION_AND_RECALL, sample_folder)
    accuracy = (predictions.predicted_topic == predictions.true_topic).mean()
    assert accuracy >= baseline.n_correct.sum() / baseline.n_true.sum()


def test_learned_classifier_is_robust_to_catch_all_topic(spark, sample_folder):
    noisy_topic = F.when(F.xxhash64("id") % 3 == 0, "everything").otherwise(
        F.col("topic")
    )
    corpus = Tables(spark, sample_folder).corpus().withColumn("topic", noisy_topic)
    train_df, test_df = split_by_time(corpus, TEST_START)
    predictions = log_ratio.predict(
        to_eval_messages(test_df), log_ratio.fit(train_df, Tokenizer())
    )
    baseline = Classifier.of(Model.train(train_df, Tokenizer())).label(
        to_eval_messages(test_df)
    )
    n_correct = predictions.where("predicted_topic = true_topic").count()
    assert n_correct >= baseline.where("topic = true_topic").count()


def test_every_holdout_record_gets_known_topic_based_only_on_body(spark, odd_folder):
    comments = sql_to_pandas(
        "SELECT * FROM forum_comments WHERE subreddit IS NOT NULL", odd_folder
    )
    holdout = comments[comments.created_utc >= TEST_START].drop_duplicates(
        ["id", "retrieved_on"]
    )
    predictions = to_pandas(learning.learned_topic_classifier(spark, odd_folder))
    joined = holdout.merge(predictions, on=["id", "retrieved_on"])
    assert len(joined) == len(holdout) == len(predictions)
    assert set(joined.predicted_topic) <= set(
        comments.subreddit[comments.created_utc < TEST_START]
    )
    assert (joined.groupby("body", dropna=False).predicted_topic.nunique() == 1).all()


def test_confidence_brier_score_beats_base_rate(spark, folder):
    labels = sql_to_pandas(learning_sql.CALIBRATION_AND_TEST_LABELS, folder)
    is_test = labels.pop("created_utc") >= TEST_START
    result = learning.label_confidence_model(spark, folder).toArrow()
    assert_rows_equal(
        result.drop(["confidence"]), labels[is_test].drop_duplicates().values.tolist()
    )

    predictions = result.to_pandas()
    assert predictions.confidence.between(0, 1).all()
    if min(len(predictions), (~is_test).sum()) >= 500:
        baseline_brier = (
            (labels.correct[~is_test].mean() - predictions.correct) ** 2
        ).mean()
        assert (
            (predictions.confidence - predictions.correct) ** 2
        ).mean() <= 0.9 * baseline_brier


def test_discovers_synthetic_themes(spark, small_model):
    rng = random.Random(6)
    true_themes = {
        name: [f"{name}{n}" for n in range(6)] for name in ("storm", "vote", "cup")
    }
    texts = [
        " ".join([*rng.sample(true_themes[name], 3), f"noise{rng.randrange(10**6)}"])
        for name, n_messages in (("storm", 60), ("vote", 40), ("cup", 25))
        for _ in range(n_messages)
    ]
    messages = table(
        spark, "text string", zip(texts + ["same spam again"] * 80 + [None, "the"])
    )
    words_by_theme, sizes = defaultdict(set), {}
    for theme, _, word, _, size in rows_of(
        discover_themes(messages, small_model, 3, n_words=6)
    ):
        words_by_theme[theme].add(word)
        sizes[theme] = size
    assert words_by_theme == {
        theme_id: set(words)
        for theme_id, words in enumerate(true_themes.values(), start=1)
    }
    assert sizes == {1: 60, 2: 40, 3: 25}


def test_theme_propagates_along_long_cooccurrence_chain(spark, small_model):
    texts = [f"link0 extra{n}" for n in range(5)] + [
        f"link{n} link{n + 1}" for n in range(12)
    ]
    themes = discover_themes(
        table(spark, "text string", zip(texts)), small_model, n_themes=1
    )
    assert_rows_equal(
        themes.select("theme", "n_messages").distinct(), [(1, len(texts))]
    )


def test_theme_words_come_from_unclassified_messages(spark, sample_folder):
    message_words = sql_to_pandas(words_sql.MESSAGE_WORDS, sample_folder)
    message_words = message_words.merge(
        sql_to_pandas(labels_sql.THRESHOLDED_LABELS, sample_folder)
    )
    unclassified_counts = Counter(
        message_words.word[message_words.status != "classified"]
    )
    themes = to_pandas(learning.emerging_themes(spark, sample_folder))
    assert themes.theme.nunique() == 10
    assert all(unclassified_counts[word] > 1 for word in themes.word)
