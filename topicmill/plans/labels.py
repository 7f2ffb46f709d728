"""Batch classification and label diagnostics for stored messages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill import jobs
from topicmill.cluster.scratch import new_scratch_path
from topicmill.operators import diagnostics
from topicmill.operators.classify import BEST_SCORE_RULE, Classifier, Rule
from topicmill.operators.model import Model
from topicmill.plans.common import (
    dump_tally,
    forum_classifier,
    forum_model,
    stored_forum_model,
)
from topicmill.sources.endpoints import Endpoint
from topicmill.sources.tables import Tables

_OUTCOME_COLUMNS = ["delivery_id", "status", "topic", "score"]


def classify_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Label each English delivery with its best top-10 TF-IDF topic above the size threshold."""
    tables = Tables(spark, folder)
    labels = Endpoint(new_scratch_path(spark, "labels"))
    jobs.classify(
        spark, tables.endpoint("messages"), stored_forum_model(tables), labels
    )
    return labels.read(spark)


def classify_argmax(spark: SparkSession, folder: str) -> DataFrame:
    """Label each English delivery with its highest-scoring topic, regardless of topic size."""
    return _classify_deliveries(Tables(spark, folder), BEST_SCORE_RULE)


def classify_by_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Label each English delivery by plain term frequency, without IDF weighting."""
    return _classify_deliveries(Tables(spark, folder), Rule(scoring="tf"))


def classify_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Label deliveries in all languages, using Unicode tokenization for training and inference."""
    tables = Tables(spark, folder)
    model = Model.train(tables.corpus(), replace(tables.tokenizer, unicode=True))
    messages = tables.read("messages").select("delivery_id", "text")
    return Classifier.of(model).label(messages).select(_OUTCOME_COLUMNS)


def top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 topics per English delivery, with their scores and eligibility."""
    tables = Tables(spark, folder)
    classifier = forum_classifier(tables)
    candidates = diagnostics.explode_candidates(
        classifier.rank(tables.english("delivery_id")), "delivery_id"
    )
    is_eligible = F.col("word_count") > classifier.rule.threshold
    return candidates.withColumn("eligible", is_eligible).drop("word_count")


def postings_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the indexed words, postings and candidate topics matched by each English delivery."""
    tables = Tables(spark, folder)
    return diagnostics.index_coverage(
        tables.english("delivery_id"), forum_model(tables)
    )


def gate_blocking_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Find undersized topics that fill the top-k candidate list and leave messages unclassified."""
    tables = Tables(spark, folder)
    return diagnostics.blocking_topics(tables.english(), forum_model(tables))


def explain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's contribution to the predicted topic's score, per classified delivery."""
    tables = Tables(spark, folder)
    return diagnostics.word_contributions(
        tables.english("delivery_id"), forum_model(tables)
    )


def unknown_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-vocabulary words in messages, a sign that the model needs retraining."""
    tables = Tables(spark, folder)
    messages = tables.english("delivery_id", "user_id", "received_at")
    return diagnostics.missing_vocabulary(messages, forum_model(tables))


def stop_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find message words that occur in at least 25% of topics, and report their scoring cost."""
    tables = Tables(spark, folder)
    return diagnostics.widespread_words(tables.english(), forum_model(tables))


def relabel_after_update(spark: SparkSession, folder: str) -> DataFrame:
    """Count label transitions for stored messages if the new dump were added to the model."""
    tables = Tables(spark, folder)
    old = forum_model(tables)
    new = old.plus(dump_tally(tables))
    return diagnostics.count_label_transitions(
        tables.english(), Classifier.of(old), Classifier.of(new)
    )


def daily_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts of all deliveries, English deliveries and each classification status."""
    tables = Tables(spark, folder)
    return diagnostics.daily_health(tables.read("messages"), forum_model(tables))


def _classify_deliveries(tables: Tables, rule: Rule) -> DataFrame:
    return (
        forum_classifier(tables, rule)
        .label(tables.english("delivery_id"))
        .select(_OUTCOME_COLUMNS)
    )
