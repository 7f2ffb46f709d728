"""Adapt a model to the message domain by self-training on pseudo-labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.scratch import IterationCheckpointer, scratch_scope
from topicmill.operators.classify import Classifier, Rule
from topicmill.operators.model import Model, merge_term_counts, count_tokenized_terms
from topicmill.storage.models import ModelStore


def self_train(
    messages: DataFrame,
    model: Model,
    store: ModelStore,
    n_iterations: int = 3,
    rule: Rule = Rule(),
) -> DataFrame:
    """Retrain ``n_iterations`` times, save the final model to ``store`` and report label changes.

    Each iteration adds one comment to the original model for every message classified in the
    previous iteration. The result has the input columns except ``text``, ``first_topic`` from the
    original model, the final ``status`` and ``topic``, and ``n_changes``, the number of iterations
    that changed the topic.
    """
    classifier = Classifier.of(model, rule)
    blocks = classifier.blocks(messages)
    initial_exprs = [
        "row_id",
        "topic AS first_topic",
        "status",
        "topic",
        "0L AS n_changes",
    ]
    checkpointer = IterationCheckpointer("labels")
    history = checkpointer.advance(classifier.label(blocks).selectExpr(*initial_exprs))
    for remaining in reversed(range(n_iterations)):
        pseudo_labelled = history.dropna(subset="topic").join(blocks.rows, "row_id")
        term_counts = merge_term_counts(
            model.tally, count_tokenized_terms(pseudo_labelled)
        )
        build_model = Model.from_tally if remaining else store.replace
        with scratch_scope(messages.sparkSession):
            labels = Classifier.of(
                build_model(term_counts, model.tokenizer), rule
            ).label(blocks)
            history = checkpointer.advance(
                history.selectExpr(
                    "row_id", "first_topic", "topic AS last_topic", "n_changes"
                )
                .join(labels.select("row_id", "status", "topic"), "row_id")
                .withColumn(
                    "n_changes", F.expr("n_changes + if(topic <=> last_topic, 0, 1)")
                )
                .select(history.columns)
            )
    passthrough_columns = [f"carried.{name}" for name in messages.drop("text").columns]
    return blocks.rows.join(history, "row_id").select(
        *passthrough_columns, *history.drop("row_id").columns
    )
