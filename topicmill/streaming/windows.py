"""Windowed topic counts over a stream of decoded messages.

Lateness is computed from each message's own timestamps rather than a watermark, so results do not
depend on the order in which a backlog is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.cluster.scratch import materialize
from topicmill.functions.clock import MICROS_PER_MINUTE, to_epoch_hour, hour_start
from topicmill.operators.classify import Classifier
from topicmill.operators.leaderboards import (
    LEADERBOARD_SIZE,
    popularity_order,
    count_messages,
)
from topicmill.operators.ranking import top_n_per_group
from topicmill.storage.commits import BatchTable
from topicmill.storage.counters import CounterTable
from topicmill.streaming.job import StreamJob

QUARANTINE_SCHEMA = (
    "delivery_id bigint, created_at timestamp, received_at timestamp, topic string"
)
LEADERBOARD_SCHEMA = (
    "window_start timestamp, position bigint, topic string, n_messages bigint"
)


class HourlyCountStream(StreamJob):
    """Maintains ``counts`` per topic and event-time hour.

    A classified message is quarantined in ``set_aside`` instead if it has no event time or arrived
    more than ``max_delay_minutes`` after it was created.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        classifier: Classifier,
        max_delay_minutes: int = 60,
    ):
        super().__init__(spark, output)
        self.classifier = classifier.prepared()
        self.max_delay = max_delay_minutes * MICROS_PER_MINUTE
        key_schema = "window_start timestamp, topic string"
        self.counts = CounterTable(
            spark, f"{output}/counts", key_schema, ["n_messages"]
        )
        self.set_aside = BatchTable(spark, f"{output}/set_aside", QUARANTINE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("delivery_id", "created_at", "received_at", "text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        classified = self.classifier.wins(batch).select(
            *batch.drop("text").columns, "topic"
        )
        classified = materialize(classified, "wins")
        delay = F.unix_micros("received_at") - F.unix_micros("created_at")
        is_on_time = F.coalesce(delay <= self.max_delay, F.lit(False))
        window_start = hour_start(to_epoch_hour("created_at")).alias("window_start")
        self.counts.add(
            count_messages(classified.filter(is_on_time), window_start), batch_id
        )
        self.set_aside.append(classified.filter(~is_on_time), batch_id)


class SlidingBoardStream(StreamJob):
    """Maintains a leaderboard per arrival-time window of ``window_hours``, sliding on the hour.

    Counts are stored per hour. After each batch, the leaderboards of the affected windows are
    recomputed from the hourly counts and appended to ``published``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        classifier: Classifier,
        window_hours: int = 6,
        size: int = LEADERBOARD_SIZE,
    ):
        super().__init__(spark, output)
        self.classifier = classifier.prepared()
        self.window_hours = window_hours
        self.size = size
        key_schema = "hour bigint, topic string"
        self.counts = CounterTable(
            spark, f"{output}/counts", key_schema, ["n_messages"]
        )
        self.published = BatchTable(spark, f"{output}/boards", LEADERBOARD_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(to_epoch_hour("received_at").alias("hour"), "text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deltas = materialize(
            count_messages(self.classifier.wins(batch), "hour"), "gains"
        )
        self.counts.add(deltas, batch_id)

        offset = self.window_hours - 1
        batch_hours = deltas.select("hour").distinct()
        affected_windows = batch_hours.select(
            _explode_hour_range(-offset, 0).alias("start")
        )
        required_hours = batch_hours.select(
            _explode_hour_range(-offset, offset).alias("hour")
        )
        window_counts = (
            self.counts.matching(required_hours, "hour")
            .withColumn("start", _explode_hour_range(-offset, 0))
            .join(affected_windows, "start", "left_semi")
            .groupBy(hour_start(F.col("start")).alias("window_start"), "topic")
            .agg(F.sum("n_messages").alias("n_messages"))
        )
        leaderboards = top_n_per_group(
            window_counts, ["window_start"], popularity_order(), self.size, "position"
        )
        self.published.append(leaderboards, batch_id)

    def boards(self) -> DataFrame:
        """Return the latest leaderboard for each window."""
        key_cols = ["window_start", "position"]
        latest = top_n_per_group(
            self.published.read(), key_cols, [F.desc("batch_id")], 1
        )
        return latest.select(*key_cols, "topic", "n_messages")


def _explode_hour_range(start_offset: int, end_offset: int) -> Column:
    return F.explode(
        F.sequence(F.col("hour") + start_offset, F.col("hour") + end_offset)
    )
