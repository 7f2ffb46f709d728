"""Token and vocabulary queries over comments, messages and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators import vocabulary
from topicmill.plans.common import forum_model
from topicmill.sources.tables import Tables


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's tokens in order, joined by spaces, and its token count."""
    tables = Tables(spark, folder)
    return (
        tables.corpus()
        .withColumn("tokens", tables.tokenizer.tokens("text"))
        .selectExpr(
            "id",
            "topic",
            "array_join(tokens, ' ') AS tokens",
            "bigint(size(tokens)) AS n_tokens",
        )
    )


def message_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct words the classifier looks up for each English message delivery."""
    tables = Tables(spark, folder)
    word = F.explode(tables.tokenizer.message_words("text")).alias("word")
    return tables.english("delivery_id").select("delivery_id", word)


def comment_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sparse document-term matrix: word counts per comment and retrieval time."""
    tables = Tables(spark, folder)
    return vocabulary.count_document_terms(tables.corpus(), tables.tokenizer)


def inverse_topic_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vocabulary with the number of topics containing each word and its IDF weight."""
    return forum_model(Tables(spark, folder)).vocabulary()


def word_topic_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the topics containing each word by raw term count."""
    return vocabulary.topics_by_count(forum_model(Tables(spark, folder)))


def topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's top ten words by TF-IDF weight."""
    return vocabulary.extract_keywords(forum_model(Tables(spark, folder)))
