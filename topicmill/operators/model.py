"""The topic model: term counts per topic.

Everything derives from a term counts table (``Model.tally``) with the columns ``topic``, ``word``
and ``n``. A row with a word holds its occurrence count. Each topic also has a sentinel row with a
null word that holds its comment count, so topics without tokens stay in the model. Term counts can
be added and subtracted, which allows incremental updates without rescanning the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.cluster.layout import lookup
from topicmill.cluster.scratch import materialize
from topicmill.functions.text import Tokenizer

TERM_COUNTS_SCHEMA = "topic string, word string, n bigint"
TOPICS_SCHEMA = (
    "topic string, word_count bigint, n_words bigint, n_comments bigint, topic_id int"
)

BROADCAST_BYTES = 64 << 20
_BYTES_PER_TOPIC_ROW = 96
_ID_BUCKETS = 17


@dataclass(frozen=True)
class ModelSize:
    """Size statistics collected when a model is built and used to plan the jobs that read it."""

    topics: int
    postings: int
    name_bytes: int

    @property
    def topics_fit_broadcast(self) -> bool:
        return self.name_bytes + self.topics * _BYTES_PER_TOPIC_ROW <= BROADCAST_BYTES


@dataclass(frozen=True)
class Model:
    """A trained model, with one row per topic in ``topics``.

    A persisted model also has a ``version`` and per-word posting lists in ``lists``, which are
    split into ``list_shards`` shards.
    """

    tally: DataFrame
    topics: DataFrame
    size: ModelSize
    tokenizer: Tokenizer
    version: int | None = None
    lists: DataFrame | None = None
    list_shards: int = 1

    @classmethod
    def train(cls, corpus: DataFrame, tokenizer: Tokenizer) -> Model:
        """Train a model on a corpus with ``topic`` and ``text`` columns."""
        return cls.from_tally(count_corpus_terms(corpus, tokenizer), tokenizer)

    @classmethod
    def from_tally(
        cls,
        term_counts: DataFrame,
        tokenizer: Tokenizer,
        write: Callable[[DataFrame, str], DataFrame] = materialize,
    ) -> Model:
        """Build a model, materializing the term counts and their topic totals with ``write``."""
        term_counts = write(term_counts.select("topic", "word", "n"), "tally")
        topics = write(with_topic_ids(topic_totals(term_counts)), "topics")
        stats = topics.agg(
            F.count("*"), F.sum("n_words"), F.sum(F.octet_length("topic"))
        )
        return cls(
            term_counts,
            topics,
            ModelSize(*(value or 0 for value in stats.first())),
            tokenizer,
        )

    def plus(self, deltas: DataFrame) -> Model:
        """Return a new model with the term count ``deltas`` applied. Deltas may be negative."""
        return Model.from_tally(merge_term_counts(self.tally, deltas), self.tokenizer)

    def join_topics(
        self, df: DataFrame, topic_attrs: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a narrow per-topic table to ``df``, broadcasting it if the size statistics allow."""
        if self.size.topics_fit_broadcast:
            return df.join(F.broadcast(topic_attrs), "topic", how)
        return lookup(df, topic_attrs, "topic", how)

    def large_topics(self, threshold: int) -> DataFrame:
        """Return the topics with more than ``threshold`` tokens."""
        return self.topics.filter(F.col("word_count") > threshold)

    def idf(self, doc_freq: Column) -> Column:
        """Return the unsmoothed IDF of a word found in ``doc_freq`` topics; 0 if it is in all."""
        return F.log(self.size.topics / doc_freq)

    def counts(self) -> DataFrame:
        """Return the term counts (``topic``, ``word``, ``n``) without the sentinel rows."""
        return self.tally.filter(F.col("word").isNotNull())

    def frequencies(self) -> DataFrame:
        """Return the term counts with ``topic_id``, ``word_count`` and term frequency ``tf``."""
        return self._with_tf(self.counts())

    def weights(self) -> DataFrame:
        """Return the term frequencies with each word's ``idf`` and the TF-IDF ``weight``."""
        idf = self.idf(F.count("*").over(Window.partitionBy("word")))
        frequencies = self._with_tf(self.counts().withColumn("idf", idf))
        return frequencies.withColumn("weight", F.col("tf") * F.col("idf"))

    def vocabulary(self) -> DataFrame:
        """Return ``occurrences``, document frequency ``df``, ``n_topics`` and ``idf`` per word."""
        return (
            self.counts()
            .groupBy("word")
            .agg(F.sum("n").alias("occurrences"), F.count("*").alias("df"))
            .withColumn("n_topics", F.lit(self.size.topics).cast("bigint"))
            .withColumn("idf", self.idf(F.col("df")))
        )

    def _with_tf(self, counts: DataFrame) -> DataFrame:
        totals = self.topics.select("topic", "topic_id", "word_count")
        return self.join_topics(counts, totals).withColumn(
            "tf", F.col("n") / F.col("word_count")
        )


def occurrences(
    corpus: DataFrame, tokenizer: Tokenizer, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each labelled comment into a row per token, plus a sentinel with a null ``word``."""
    labelled = corpus.filter(F.col("topic").isNotNull())
    words = labelled.select(
        *extra_cols, "topic", _explode_words_with_null(tokenizer.runs("text"))
    )
    # Remove stop words after the explode: row filters use codegen, but array lambdas do not.
    return words.filter(F.col("word").isNull() | tokenizer.keeps("word"))


def count_corpus_terms(
    corpus: DataFrame, tokenizer: Tokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Compute term counts per topic in one pass, additionally grouped by the ``by`` columns."""
    words = occurrences(corpus, tokenizer, by)
    return words.groupBy(*by, "topic", "word").agg(F.count("*").alias("n"))


def count_tokenized_terms(comments: DataFrame) -> DataFrame:
    """Compute term counts from pre-tokenized comments with a ``topic`` and a ``words`` array."""
    words = comments.select("topic", _explode_words_with_null(F.col("words")))
    return words.groupBy("topic", "word").agg(F.count("*").alias("n"))


def term_count_deltas(
    removed: DataFrame, added: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return the term count deltas for the ``removed`` and ``added`` comments.

    Each row is a delta of +1 or -1. Aggregation is deferred until they are merged into the counts.
    """
    signed = (
        corpus.select("topic", "text", F.lit(sign).alias("sign"))
        for corpus, sign in ((removed, -1), (added, 1))
    )
    words = occurrences(reduce(DataFrame.union, signed), tokenizer, ["sign"])
    return words.select("topic", "word", F.col("sign").cast("bigint").alias("n"))


def merge_term_counts(*dfs: DataFrame, counts: Sequence[str] = ("n",)) -> DataFrame:
    """Sum the ``counts`` columns by topic and word, dropping rows where no sum is positive."""
    combined = reduce(
        DataFrame.union, (df.select("topic", "word", *counts) for df in dfs)
    )
    sums = combined.groupBy("topic", "word").agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    return sums.filter(reduce(or_, (F.col(name) > 0 for name in counts)))


def topic_totals(term_counts: DataFrame) -> DataFrame:
    """Return the number of tokens, distinct words and comments per topic."""
    is_word = F.col("word").isNotNull()
    return term_counts.groupBy("topic").agg(
        F.sum(F.when(is_word, F.col("n")).otherwise(0)).alias("word_count"),
        F.count("word").alias("n_words"),
        F.sum(F.when(is_word, 0).otherwise(F.col("n"))).alias("n_comments"),
    )


def with_topic_ids(topics: DataFrame) -> DataFrame:
    """Assign each topic a small, unique ``topic_id`` without a global sort.

    Larger topics get lower IDs, so IDs stay nearly contiguous after filtering by a minimum size.
    """
    bucket = F.pmod(F.hash("topic"), F.lit(_ID_BUCKETS))
    row_num = F.row_number().over(
        Window.partitionBy(bucket).orderBy(F.desc("word_count"), "topic")
    )
    return topics.withColumn("topic_id", (row_num - 1) * _ID_BUCKETS + bucket)


def _explode_words_with_null(words: Column) -> Column:
    return F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word")
