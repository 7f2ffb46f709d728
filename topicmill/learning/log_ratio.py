"""A linear classifier weighted by the log ratio of observed to expected word counts.

The observed count is the number of a topic's comments that contain the word. The expected count
assumes the word is distributed uniformly over all comments. Each topic's bias is the log of its
share of the comments. Unlike TF-IDF, this accounts for the limited sample size of small topics, so
it needs no minimum topic size. Fitting takes one pass, and the weights are stored as a sparse table
because a dense word-by-topic matrix would not fit on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.text import Tokenizer
from topicmill.operators.classify import with_words
from topicmill.operators.model import Model, count_tokenized_terms
from topicmill.operators.scoring import MessageBlocks, WeightIndex, rank_topics

_BIAS_TOKEN = "<bias>"


def fit(corpus: DataFrame, tokenizer: Tokenizer, smoothing: float = 0.3) -> WeightIndex:
    """Fit weights on comments with ``topic`` and ``text`` columns.

    ``smoothing`` is added to the numerator and denominator to shrink the weights of rare words.
    """
    comments = with_words(corpus.dropna(subset="topic"), tokenizer)
    model = Model.from_tally(count_tokenized_terms(comments), tokenizer)
    n_comments = model.topics.agg(F.sum("n_comments")).first()[0] or 1
    prior = (F.col("n_comments") / n_comments).alias("share")
    priors = model.topics.select("topic", "topic_id", prior)

    expected_count = F.col("share") * F.sum("n").over(Window.partitionBy("word"))
    weight = F.log((F.col("n") + smoothing) / (expected_count + smoothing)).alias(
        "weight"
    )
    weights = model.join_topics(model.counts(), priors).select(
        "word", "topic_id", weight
    )
    biases = priors.select(F.lit(_BIAS_TOKEN), "topic_id", F.log("share"))
    return WeightIndex.of(model, weights.union(biases))


def predict(comments: DataFrame, weights: WeightIndex) -> DataFrame:
    """Replace ``text`` with ``predicted_topic``, using only the biases if no word is known."""
    words = F.array_append(weights.tokenizer.message_words("text"), _BIAS_TOKEN)
    blocks = MessageBlocks.of(comments.withColumn("words", words).drop("text"))
    predicted = F.get("candidates.topic", 0).alias("predicted_topic")
    return rank_topics(blocks, weights, 1).select(
        *comments.drop("text").columns, predicted
    )
