"""Queries that evaluate how well the classifier predicts the forums of held-out comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import evaluation
from topicmill.operators.classify import Classifier
from topicmill.operators.model import Model
from topicmill.plans.common import TEST_START
from topicmill.sources.tables import Tables

SWEPT_TOP_KS = (1, 3, 10, 30)
SWEPT_THRESHOLDS = (0, 100, 1000, 10000)


def holdout_topic_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall per topic using a time-based train/test split."""
    model, test_messages = _holdout(Tables(spark, folder))
    return evaluation.topic_metrics(
        Classifier.of(model).label(test_messages), model.topics
    )


def holdout_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for the test set, including unclassified comments."""
    model, test_messages = _holdout(Tables(spark, folder))
    return evaluation.confusion_matrix(Classifier.of(model).label(test_messages))


def gate_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure test set coverage and accuracy over a grid of top-k limits and size thresholds."""
    model, test_messages = _holdout(Tables(spark, folder))
    return evaluation.sweep_rule_params(
        test_messages, model, SWEPT_TOP_KS, SWEPT_THRESHOLDS
    )


def cross_validate_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compare TF-IDF with plain term frequency by four-fold cross-validation on the full corpus."""
    tables = Tables(spark, folder)
    return evaluation.cross_validate(tables.corpus(), tables.tokenizer)


def _holdout(tables: Tables) -> tuple[Model, DataFrame]:
    train_set, test_set = evaluation.split_by_time(tables.corpus(), TEST_START)
    return Model.train(train_set, tables.tokenizer), evaluation.to_eval_messages(
        test_set
    )
