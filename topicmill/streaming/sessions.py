"""Incremental sessionization of user messages, with support for arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmill.cluster.scratch import materialize
from topicmill.functions.clock import MICROS_PER_MINUTE
from topicmill.operators.classify import Classifier
from topicmill.operators.ranking import argmax_by_count
from topicmill.storage.counters import CounterTable
from topicmill.streaming.job import StreamJob


class SessionStream(StreamJob):
    """Sessionizes each user's classified messages, splitting on gaps longer than ``gap_minutes``.

    The state is a count per session and topic, with times in microseconds. Each batch retracts the
    stored sessions within one gap of that user's time range in the batch and adds the merged
    result; other sessions are unchanged. Spark's built-in session windows would need a watermark,
    which drops late messages and withholds open sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        classifier: Classifier,
        gap_minutes: int = 30,
    ):
        super().__init__(spark, output)
        self.classifier = classifier.prepared()
        self.gap = gap_minutes * MICROS_PER_MINUTE
        key_schema = "user_id bigint, first bigint, last bigint, topic string"
        self.spans = CounterTable(
            spark, f"{output}/sessions", key_schema, ["n_messages"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_messages = stream.dropna(subset=["user_id", "created_at"])
        return valid_messages.select(
            "user_id", F.unix_micros("created_at").alias("moment"), "text"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Messages in the same gap-sized time bucket always share a session. Pre-aggregating per
        # bucket bounds a user's row count by the time range, even for high-volume bots.
        new_spans = (
            self.classifier.wins(batch)
            .groupBy(
                "user_id", F.floor(F.col("moment") / self.gap).alias("slot"), "topic"
            )
            .agg(
                F.min("moment").alias("first"),
                F.max("moment").alias("last"),
                F.count("*").alias("n_messages"),
            )
            .drop("slot")
        )
        new_spans = materialize(new_spans, "spans")
        bounds = new_spans.groupBy(F.col("user_id").alias("active_user")).agg(
            (F.min("first") - self.gap).alias("since"),
            (F.max("last") + self.gap).alias("until"),
        )
        # Use the batch's earliest event time as a literal so the scan can skip old session files.
        is_recent = (
            F.col("last") >= (new_spans.agg(F.min("first")).first()[0] or 0) - self.gap
        )
        overlaps = is_recent & F.expr(
            "user_id = active_user AND last >= since AND first <= until"
        )
        affected = materialize(
            self.spans.matching(bounds, overlaps, before=batch_id), "touched"
        )
        merged = sessionize_spans(new_spans.unionByName(affected), self.gap)
        self.spans.add(merged.unionByName(self.spans.negated(affected)), batch_id)

    def sessions(self) -> DataFrame:
        """Return all sessions, including open ones, each with its most frequent ``topic``."""
        return (
            self.spans.read()
            .groupBy(
                "user_id",
                F.timestamp_micros("first").alias("session_start"),
                F.timestamp_micros("last").alias("session_end"),
            )
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.count("*").alias("n_topics"),
                argmax_by_count("topic", "n_messages").alias("topic"),
            )
        )


def sessionize_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Replace each span's ``first`` and ``last`` with the bounds of its user session."""
    spans = spans.withColumn("slot", F.floor(F.col("first") / gap_micros))
    buckets = spans.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    by_user = Window.partitionBy("user_id").orderBy("slot")
    previous_end = F.max("last").over(
        by_user.rowsBetween(Window.unboundedPreceding, -1)
    )
    by_session = Window.partitionBy("user_id", "session")
    bounds = (
        buckets.withColumn("after_pause", F.col("first") - previous_end > gap_micros)
        .withColumn("session", F.count_if("after_pause").over(by_user))
        .withColumns(
            {
                "first": F.min("first").over(by_session),
                "last": F.max("last").over(by_session),
            }
        )
        .select("user_id", "slot", "first", "last")
    )
    return spans.drop("first", "last").join(bounds, ["user_id", "slot"]).drop("slot")
