"""Streaming word counts: incremental training on comments and frequent words in messages."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.cluster.layout import ensure_min_partitions
from topicmill.cluster.scratch import materialize
from topicmill.functions.text import Tokenizer
from topicmill.operators.estimates import heavy_hitters
from topicmill.operators.model import Model, count_corpus_terms, topic_totals
from topicmill.storage.commits import BatchTable
from topicmill.storage.counters import CounterTable
from topicmill.storage.models import ModelStore, totals_table
from topicmill.streaming.job import StreamJob


class TrainingStream(StreamJob):
    """Updates stored term counts and topic totals from batches of comments (``topic``, ``text``).

    Only raw counts are stored, so the cost of a batch scales with its size, not the model's.
    """

    def __init__(self, spark: SparkSession, output: str, tokenizer: Tokenizer):
        super().__init__(spark, output)
        self.tokenizer = tokenizer
        self.tally = CounterTable(
            spark, f"{output}/tally", "topic string, word string", ["n"]
        )
        self.totals = totals_table(spark, f"{output}/totals")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("topic", "text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        term_counts = materialize(
            count_corpus_terms(ensure_min_partitions(batch), self.tokenizer), "tally"
        )
        self.tally.add(term_counts, batch_id)
        self.totals.add(topic_totals(term_counts), batch_id)

    def model(self) -> Model:
        """Return the model as of the last committed batch."""
        return Model.from_tally(self._finished_tally(), self.tokenizer)

    def publish(self, store: ModelStore) -> Model:
        """Publish the model as of the last committed batch as the current model in ``store``."""
        return store.replace(self._finished_tally(), self.tokenizer)

    def _finished_tally(self) -> DataFrame:
        # The totals table is written last, so any batch committed there is complete.
        last_batch_id = self.totals.commits.latest()
        return self.tally.read(before=0 if last_batch_id is None else last_batch_id + 1)


class FrequentWordStream(StreamJob):
    """Tracks approximate message counts for the most frequent words in fixed-size state.

    Counts are underestimated by less than ``error`` times the total count of all words. That total
    and the exact undercount bound are stored in the summary row where ``word`` is null.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tokenizer: Tokenizer,
        error: float = 0.0005,
    ):
        super().__init__(spark, output)
        self.tokenizer = tokenizer
        self.capacity = math.ceil(1 / error)
        schema = "word string, n bigint, loss bigint"
        self.summaries = BatchTable(spark, f"{output}/summary", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            F.explode(self.tokenizer.message_words("text")).alias("word")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = materialize(
            batch.groupBy("word").agg(F.count("*").alias("n")), "words"
        )
        previous_summary = self.summaries.latest(before=batch_id)
        merged = counts.union(
            previous_summary.dropna(subset="word").select("word", "n")
        )
        top_words, error_bound = heavy_hitters(
            merged.groupBy("word").agg(F.sum("n").alias("n")), self.capacity
        )
        totals = (
            counts.agg(F.sum("n").alias("n"), F.lit(error_bound).alias("loss"))
            .union(previous_summary.filter(F.col("word").isNull()).select("n", "loss"))
            .agg(F.sum("n").alias("n"), F.sum("loss").alias("loss"))
        )
        self.summaries.append(
            top_words.unionByName(totals, allowMissingColumns=True), batch_id
        )
        self.summaries.commits.retire(keep=(batch_id - 1, batch_id))

    def frequent(self, min_share: float = 0.002) -> DataFrame:
        """Return words that may reach ``min_share`` of the total count, with ``n_deliveries``."""
        summary = self.summaries.latest()
        total, error_bound = (
            summary.filter(F.col("word").isNull())
            .agg(F.sum("n"), F.sum("loss"))
            .first()
        )
        words = summary.dropna(subset="word").select(
            "word", F.col("n").alias("n_deliveries")
        )
        return words.filter(
            F.col("n_deliveries") + (error_bound or 0) >= min_share * (total or 0)
        )
