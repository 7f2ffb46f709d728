"""The model's serving format, designed for key-value stores.

It has two tables: totals ``(subreddit, word_count)`` with a row per topic, and an index
``(word, counts)`` whose ``counts`` is a JSON object mapping topic to term frequency.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.model import Model
from topicmill.operators.scoring import build_posting_lists

TOTALS_SCHEMA = "subreddit string, word_count bigint"
INDEX_SCHEMA = "word string, counts string"

_COUNT_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ServingTables:
    """The totals and index tables of the serving format."""

    totals: DataFrame
    index: DataFrame

    @classmethod
    def of(cls, model: Model) -> ServingTables:
        """Build a model's serving tables. The index holds posting lists alongside ``counts``."""
        postings = build_posting_lists(model.frequencies(), "n", "topic", "tf")
        counts = F.to_json(F.map_from_arrays("topic", "tf")).alias("counts")
        return cls(
            model.topics.select(F.col("topic").alias("subreddit"), "word_count"),
            postings.select("word", counts, "df", "ids", "weights"),
        )

    def frequencies(self) -> DataFrame:
        """Explode the index into ``word``, ``topic`` and ``tf``, with the stored ``word_count``."""
        entries = F.explode(F.from_json("counts", "map<string,double>")).alias(
            "topic", "tf"
        )
        return self.index.select("word", entries).join(self._topics(), "topic", "left")

    def tally(self) -> DataFrame:
        """Recover the raw counts. Comment counts are not stored, so they default to 1 per topic."""
        raw_count = F.round(F.col("tf") * F.col("word_count")).cast("bigint")
        counts = self.frequencies().select("topic", "word", raw_count.alias("n"))
        comments = self._topics().selectExpr(
            "topic", "CAST(NULL AS string) AS word", "1L AS n"
        )
        return counts.union(comments)

    def audit(self) -> DataFrame:
        """Reconcile each topic's total against the index.

        Returns each topic's ``word_count``, its number of indexed words (``n_words``), their
        ``tf_sum`` and a ``finding``. If both tables come from the same training run, every tf times
        the total is an integer count; where it is not, the finding is "mismatch". The other
        findings are "missing_total", "missing_words" and "ok".
        """
        count = F.col("tf") * F.col("word_count")
        count_error = F.abs(count - F.greatest(F.rint(count), F.lit(1.0)))
        index_stats = (
            self.frequencies()
            .groupBy("topic")
            .agg(
                F.count("*").alias("n_words"),
                F.sum("tf").alias("tf_sum"),
                F.max(count_error).alias("off_by"),
            )
        )
        finding = (
            F.when(F.col("word_count").isNull(), "missing_total")
            .when((F.col("word_count") > 0) & (F.col("n_words") == 0), "missing_words")
            .when(F.col("off_by") > _COUNT_TOLERANCE, "mismatch")
            .otherwise("ok")
        )
        topics = (
            self._topics()
            .join(index_stats, "topic", "full")
            .fillna(0, ["n_words", "tf_sum"])
        )
        return topics.select(
            "topic", "word_count", "n_words", "tf_sum", finding.alias("finding")
        )

    def _topics(self) -> DataFrame:
        return self.totals.select(F.col("subreddit").alias("topic"), "word_count")
