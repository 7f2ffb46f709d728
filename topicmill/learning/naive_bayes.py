"""Multinomial naive Bayes fitted from a topic model's term counts.

A topic's log score is its log prior, plus the log probability of an unseen word for each word in
the message, plus a correction for each word that occurs in the topic. Only the correction is stored
per word and topic. The first two terms are the weights of two sentinel tokens present in every
topic, so all topics are scored while the index stays sparse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.classify import with_words
from topicmill.operators.diagnostics import split_by_vocabulary
from topicmill.operators.model import Model
from topicmill.operators.scoring import MessageBlocks, WeightIndex, rank_topics

LOG_SCORE_DECIMALS = 9

_PRIOR_TOKEN = "<prior>"
_ANY_WORD_TOKEN = "<word>"


def fit(model: Model, smoothing: float = 0.1) -> WeightIndex:
    """Fit the weights, adding ``smoothing`` to the count of every word in every topic."""
    vocab_size = max(1, model.counts().select("word").distinct().count())
    n_comments = model.topics.agg(F.sum("n_comments")).first()[0] or 1
    log_prior = F.log(F.col("n_comments") / n_comments)
    unseen_log_prob = F.log(smoothing / (F.col("word_count") + smoothing * vocab_size))
    correction = F.log1p(F.col("n") / smoothing).alias("weight")
    weights = (
        model.frequencies()
        .select("word", "topic_id", correction)
        .union(model.topics.select(F.lit(_PRIOR_TOKEN), "topic_id", log_prior))
        .union(model.topics.select(F.lit(_ANY_WORD_TOKEN), "topic_id", unseen_log_prob))
    )
    return WeightIndex.of(model, weights)


def predict(messages: DataFrame, weights: WeightIndex) -> DataFrame:
    """Return each message's most likely ``topic`` and ``log_score``, or nulls if no word is known.

    The columns other than ``text`` must form a unique key.
    """
    key_columns = messages.drop("text").columns
    tokenized = with_words(messages, weights.tokenizer).drop("text")
    n_known = F.size("words")
    sentinels = F.array_append(
        F.array_repeat(F.lit(_ANY_WORD_TOKEN), n_known), _PRIOR_TOKEN
    )
    terms = F.when(n_known > 0, F.concat(sentinels, "words")).otherwise(F.col("words"))
    in_vocab = split_by_vocabulary(tokenized, weights.vocabulary()).select(
        *key_columns, terms.alias("words")
    )
    top_candidate = F.get("candidates", 0)
    return rank_topics(
        MessageBlocks.of(in_vocab), weights, 1, LOG_SCORE_DECIMALS
    ).select(
        *key_columns,
        top_candidate["topic"].alias("topic"),
        top_candidate["score"].alias("log_score"),
    )
