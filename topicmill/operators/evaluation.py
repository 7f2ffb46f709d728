"""Classifier evaluation on comments with ground-truth topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.cluster.layout import run_in_parallel
from topicmill.cluster.scratch import materialize
from topicmill.functions.clock import SECONDS_PER_DAY
from topicmill.functions.text import Tokenizer
from topicmill.operators.classify import SCORINGS, Classifier, Rule, with_words
from topicmill.operators.model import Model, merge_term_counts, count_corpus_terms
from topicmill.operators.scoring import MessageBlocks


def split_by_time(corpus: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Split the corpus into comments created before ``cutoff`` (epoch seconds) and the rest."""
    is_before_cutoff = F.col("created_utc") < cutoff
    return corpus.filter(is_before_cutoff), corpus.filter(~is_before_cutoff)


def to_eval_messages(corpus: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert comments to evaluation messages, with the ground truth in ``true_topic``."""
    return corpus.select(*passthrough_cols, F.col("topic").alias("true_topic"), "text")


def topic_metrics(labels: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute precision and recall for each topic in ``true_topic`` or ``topics``."""
    pair_counts = labels.groupBy("true_topic", "topic").count()
    partial_counts = pair_counts.selectExpr(
        """stack(2, true_topic, count, 0L, if(topic = true_topic, count, 0L), topic, 0L, count, 0L)
           AS (topic, n_true, n_predicted, n_correct)"""
    )
    return (
        partial_counts.dropna(subset="topic")
        .union(topics.selectExpr("topic", "0L", "0L", "0L"))
        .groupBy("topic")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_true", "n_predicted", "n_correct")
            )
        )
        .withColumn("precision", F.try_divide("n_correct", "n_predicted"))
        .withColumn("recall", F.try_divide("n_correct", "n_true"))
    )


def confusion_matrix(labels: DataFrame) -> DataFrame:
    """Compute the count and share of each ``true_topic``'s comments by status and label."""
    cells = labels.groupBy("true_topic", "status", "label").agg(
        F.count("*").alias("n_comments")
    )
    topic_total = F.sum("n_comments").over(Window.partitionBy("true_topic"))
    return cells.withColumn("share", F.col("n_comments") / topic_total)


def sweep_rule_params(
    eval_messages: DataFrame,
    model: Model,
    top_ks: Sequence[int],
    thresholds: Sequence[int],
) -> DataFrame:
    """Evaluate coverage and accuracy for every combination of ``top_ks`` and ``thresholds``.

    Comments are scored once. For each threshold, they are aggregated by the rank and correctness of
    their first eligible candidate. The metrics for each ``top_k`` are derived from those counts.
    """
    ranked = Classifier.of(model, Rule(top_k=max(top_ks))).rank(eval_messages)
    is_large = F.transform(
        "candidates.word_count", lambda word_count: word_count > F.col("threshold")
    )
    predicted_topic = F.get("candidates.topic", (F.col("place") - 1).cast("int"))
    outcomes = (
        ranked.withColumn("threshold", _explode_values(thresholds))
        .withColumn("place", F.array_position(is_large, True))
        .groupBy(
            "threshold",
            "place",
            (predicted_topic == F.col("true_topic")).alias("is_right"),
            (F.col("n_candidates") > 0).alias("has_candidates"),
        )
        .count()
    )
    all_thresholds = eval_messages.sparkSession.range(1).select(
        _explode_values(thresholds).alias("threshold")
    )

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_classified = F.col("place").between(1, F.col("top_k"))
    return (
        outcomes.unionByName(all_thresholds, allowMissingColumns=True)
        .withColumn("top_k", _explode_values(top_ks))
        .groupBy("top_k", "threshold")
        .agg(
            count_where(F.lit(True)).alias("n_test"),
            count_where(is_classified).alias("n_classified"),
            count_where(is_classified & F.col("is_right")).alias("n_correct"),
            count_where(~is_classified & F.col("has_candidates")).alias(
                "n_below_threshold"
            ),
        )
    )


def cross_validate(
    corpus: DataFrame, tokenizer: Tokenizer, n_folds: int = 4, rule: Rule = Rule()
) -> DataFrame:
    """Run k-fold cross-validation for both scoring methods, assigning days to folds round-robin.

    The corpus is read twice regardless of the number of folds: once to count terms for all models,
    and once to tokenize all evaluation messages.
    """
    day = F.floor(F.col("created_utc") / SECONDS_PER_DAY)
    corpus = corpus.withColumn("fold", F.pmod(day, F.lit(n_folds)))
    training_counts = _training_counts_per_fold(corpus, tokenizer, n_folds)
    eval_messages = with_words(
        to_eval_messages(corpus, "fold").sortWithinPartitions("fold"), tokenizer
    )
    holdout_blocks = MessageBlocks.of(eval_messages.drop("text")).split("fold", n_folds)

    def label_fold(fold: int) -> DataFrame:
        model = Model.from_tally(
            training_counts[fold], tokenizer, write=_write_derived_table
        )
        classifiers = [
            Classifier.of(model, replace(rule, scoring=name)) for name in SCORINGS
        ]
        blocks = holdout_blocks[fold]
        labels = (
            c.label(blocks).withColumn("scoring", F.lit(c.rule.scoring))
            for c in classifiers
        )
        return reduce(DataFrame.union, labels)

    labels = reduce(
        DataFrame.union,
        run_in_parallel(corpus.sparkSession, label_fold, range(n_folds)),
    )
    true_topic = F.col("true_topic")
    return labels.groupBy("fold", "scoring").agg(
        F.count("*").alias("n_test"),
        F.count("topic").alias("n_classified"),
        F.count_if(F.col("topic") == true_topic).alias("n_correct"),
        F.count_if(F.array_contains("candidates.topic", true_topic)).alias("n_in_top"),
    )


def _training_counts_per_fold(
    corpus: DataFrame, tokenizer: Tokenizer, n_folds: int
) -> list[DataFrame]:
    """For each fold, return the term counts of all other folds, backed by one materialized table."""
    training_cols = {
        f"n_outside_{fold}": F.when(F.col("fold") != fold, F.col("n"))
        for fold in range(n_folds)
    }
    fold_counts = count_corpus_terms(corpus, tokenizer, by=["fold"]).withColumns(
        training_cols
    )
    totals = materialize(
        merge_term_counts(fold_counts, counts=list(training_cols)), "folds"
    )
    return [
        totals.selectExpr("topic", "word", f"{name} AS n").filter("n > 0")
        for name in training_cols
    ]


def _write_derived_table(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a model table, skipping the term counts ("tally"), which are already stored."""
    return rows if name == "tally" else materialize(rows, name)


def _explode_values(values: Sequence[int]) -> Column:
    return F.explode(F.lit(sorted(set(values))).cast("array<bigint>"))
