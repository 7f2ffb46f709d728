"""Estimate the probability that a label is correct, using logistic regression on its ranking."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.scratch import materialize
from topicmill.operators.classify import Rule, filter_eligible

_SCORE_FLOOR = 1e-6


def fit(
    classified: DataFrame, rule: Rule = Rule(), reg_param: float = 0.003
) -> LogisticRegressionModel:
    """Fit a model predicting whether a classified comment's ``topic`` equals its ``true_topic``."""
    features = _build_confidence_features(rule)
    is_correct = (F.col("topic") == F.col("true_topic")).cast("double")
    examples = classified.select(
        F.array(*features).alias("features"), is_correct.alias("label")
    )
    examples = materialize(examples, "examples")
    # One all-zero example per class acts as a prior, so fitting works even on empty input.
    prior = classified.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id"
    )
    training = examples.union(prior).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    return LogisticRegression(regParam=reg_param, tol=1e-4).fit(training)


def with_confidence(
    classified: DataFrame, model: LogisticRegressionModel, rule: Rule = Rule()
) -> DataFrame:
    """Add the ``confidence``, from 0 to 1, of each classified message's topic."""
    features = array_to_vector(F.array(*_build_confidence_features(rule)))
    predictions = model.transform(classified.withColumn("features", features))
    confidence = vector_to_array(F.col("probability"))[1]
    return predictions.select(*classified.columns, confidence.alias("confidence"))


def _build_confidence_features(rule: Rule) -> list[Column]:
    """Build the feature columns of the confidence model.

    They cover the predicted topic's absolute and relative score, rank and size, and the message's
    word and candidate counts.
    """
    eligible = filter_eligible("candidates", rule.threshold)
    score = F.col("score") + _SCORE_FLOOR
    topic_size = F.get(eligible, 0)["word_count"]
    runner_up_score = F.coalesce(F.get(eligible, 1)["score"], F.lit(0.0))
    max_weighted_score = F.array_max(
        F.transform(eligible, lambda c: c["score"] * c["word_count"])
    )
    return [
        F.log(score),
        runner_up_score / score,
        F.log(F.array_position("candidates.topic", F.col("topic"))),
        F.log(topic_size),
        F.col("score") * topic_size / (max_weighted_score + _SCORE_FLOOR),
        F.log("n_words"),
        F.log("n_candidates"),
    ]
