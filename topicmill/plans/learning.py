"""Topic inference methods other than per-message TF-IDF scoring."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from topicmill.cluster.scratch import new_scratch_path
from topicmill.learning import confidence, log_ratio, naive_bayes
from topicmill.learning.mixture import estimate_topic_proportions
from topicmill.learning.self_training import self_train
from topicmill.learning.themes import discover_themes
from topicmill.operators.classify import Classifier
from topicmill.operators.evaluation import to_eval_messages, split_by_time
from topicmill.operators.graphs import propagate_topics
from topicmill.operators.model import Model
from topicmill.plans.common import (
    CALIBRATION_START,
    TEST_START,
    forum_model,
    labelled_threads,
)
from topicmill.sources.tables import Tables
from topicmill.storage.models import ModelStore, WeightStore

_FETCH_KEY = ["id", "retrieved_on"]


def reply_topic_inheritance(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each unclassified reply the topic of its nearest classified ancestor."""
    return propagate_topics(labelled_threads(Tables(spark, folder)))


def topic_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the topic mixture that best fits the combined words of all English deliveries."""
    tables = Tables(spark, folder)
    return estimate_topic_proportions(tables.english(), forum_model(tables))


def self_training(spark: SparkSession, folder: str) -> DataFrame:
    """Label English deliveries after retraining the forum model three times on its own labels."""
    tables = Tables(spark, folder)
    store = ModelStore(spark, new_scratch_path(spark, "model"))
    return self_train(tables.english("delivery_id"), forum_model(tables), store)


def naive_bayes_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Label English deliveries with smoothed naive Bayes, which needs no topic size threshold."""
    tables = Tables(spark, folder)
    store = WeightStore(spark, new_scratch_path(spark, "bayes"))
    weights = store.replace(naive_bayes.fit(forum_model(tables)))
    return naive_bayes.predict(tables.english("delivery_id"), weights)


def learned_topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the topics of held-out comments with word weights learned from earlier comments."""
    tables = Tables(spark, folder)
    store = WeightStore(spark, new_scratch_path(spark, "weights"))
    train_set, test_set = split_by_time(tables.corpus(), TEST_START)
    weights = store.replace(log_ratio.fit(train_set, tables.tokenizer))
    return log_ratio.predict(_distinct_eval_messages(test_set), weights)


def label_confidence_model(spark: SparkSession, folder: str) -> DataFrame:
    """Label held-out comments and estimate the probability that each label is correct."""
    tables = Tables(spark, folder)
    path = new_scratch_path(spark, "confidence")
    train_and_calibration, test_set = split_by_time(tables.corpus(), TEST_START)
    train_set, calibration_set = split_by_time(train_and_calibration, CALIBRATION_START)
    classifier = Classifier.of(Model.train(train_set, tables.tokenizer))
    confidence.fit(classifier.wins(to_eval_messages(calibration_set))).save(path)
    classified = classifier.wins(_distinct_eval_messages(test_set))
    calibrated = confidence.with_confidence(
        classified, LogisticRegressionModel.load(path)
    )
    return calibrated.selectExpr(
        *_FETCH_KEY, "topic", "topic = true_topic AS correct", "confidence"
    )


def emerging_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Discover themes and their top words in unclassified English deliveries."""
    tables = Tables(spark, folder)
    return discover_themes(tables.english(), forum_model(tables))


def _distinct_eval_messages(corpus: DataFrame) -> DataFrame:
    return to_eval_messages(corpus, *_FETCH_KEY).distinct()
