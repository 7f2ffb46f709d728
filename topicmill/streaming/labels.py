"""Streaming classification of the message log: labels, running counts and published snapshots."""

from __future__ import annotations

import logging
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.cluster.layout import lookup
from topicmill.cluster.scratch import materialize
from topicmill.operators.classify import CLASSIFIED, Classifier, Rule, with_words
from topicmill.operators.leaderboards import (
    LEADERBOARD_SIZE,
    count_messages,
    fill_missing_topics,
)
from topicmill.operators.model import Model
from topicmill.operators.ranking import top_n_per_group
from topicmill.operators.vocabulary import find_changed_words
from topicmill.sources.endpoints import Endpoint
from topicmill.sources.messages import extract_record_texts
from topicmill.storage.commits import BatchTable
from topicmill.storage.counters import CounterTable
from topicmill.storage.models import ModelStore
from topicmill.storage.snapshots import SnapshotStore
from topicmill.streaming.job import StreamJob

BAD_PAYLOAD = "bad_payload"

LABEL_SCHEMA = """
    shard_id bigint, log_offset bigint, status string, topic string, score double, label string,
    msg_id bigint, model_version bigint
"""
RELABEL_SCHEMA = f"{LABEL_SCHEMA}, old_topic string"
REPORT_SCHEMA = """
    n_input_rows bigint, duration_ms bigint, records_per_second double, n_topics bigint,
    shards array<struct<shard_id: bigint, n_records: bigint, n_bad: bigint, n_classified: bigint,
                        first_offset: bigint, last_offset: bigint>>
"""

_LOG_ORDER = ["shard_id", "log_offset"]

log = logging.getLogger(__name__)


class ThroughputMetrics(NamedTuple):
    """A stream's sustained throughput and its target rate."""

    records_per_second: int
    n_topics: int
    goal: int = 1000


def label_records(texts: DataFrame, classifier: Classifier) -> DataFrame:
    """Label the output of ``extract_record_texts``.

    Unreadable records get the status "bad_payload" and a null label.
    """
    is_readable = F.col("readable")
    return classifier.label(texts).withColumns(
        {
            "status": F.when(is_readable, F.col("status")).otherwise(BAD_PAYLOAD),
            "label": F.when(is_readable, F.col("label")),
        }
    )


class LabelStream(StreamJob):
    """Appends one row per log record to ``labels`` and one row per batch to ``reports``.

    The model is fixed for the duration of a run; restart the stream to switch models.
    If ``preview_rows`` is set, that many labels are printed for each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: Model,
        rule: Rule = Rule(),
        preview_rows: int = 0,
    ):
        super().__init__(spark, output)
        self.model = model
        self.classifier = Classifier.of(model, rule.for_winners()).prepared()
        self.preview_rows = preview_rows
        self.labels = BatchTable(spark, f"{output}/labels", LABEL_SCHEMA)
        self.relabelled = BatchTable(spark, f"{output}/relabelled", RELABEL_SCHEMA)
        self.reports = BatchTable(spark, f"{output}/reports", REPORT_SCHEMA)
        log.info(
            "classifying into %d topics, model version %s",
            model.size.topics,
            model.version,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_record_texts(stream.select(*_LOG_ORDER, "payload"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        if batch_id not in self.labels:
            self.labels.append(self._label(batch), batch_id)
        # Derive all downstream output from the stored labels, even if another model wrote them.
        labels = self.labels.batch(batch_id)
        self.use_labels(labels, batch_id)
        self._report(labels, batch_id, time.monotonic() - start_time)
        if self.preview_rows:
            print(f"Batch {batch_id}")
            preview = labels.select(*_LOG_ORDER, "status", "label").orderBy(*_LOG_ORDER)
            preview.show(self.preview_rows, truncate=False)

    def use_labels(self, labels: DataFrame, batch_id: int) -> None:
        """Hook for subclasses to post-process a batch's labels."""

    def current_labels(self) -> DataFrame:
        """Return each record's label from the latest model version that labelled it."""
        relabelled = self.relabelled.read().drop("old_topic", "batch_id")
        latest = top_n_per_group(
            relabelled, _LOG_ORDER, [F.desc("model_version")], 1
        ).drop("rank")
        unchanged = (
            self.labels.read()
            .drop("batch_id")
            .join(relabelled, _LOG_ORDER, "left_anti")
        )
        return unchanged.unionByName(latest)

    def relabel(self, records: DataFrame, store: ModelStore) -> None:
        """Update labels written by older models in ``store`` to match this job's model.

        Only log ``records`` containing a word affected by the model change are rescored.
        New labels are written once per model version, so the call is idempotent. Call this
        between runs of the stream.
        """
        version = self.model.version
        if version in self.relabelled:
            return
        stale = self.current_labels().filter(F.col("model_version") < version)
        stale = stale.select(
            *_LOG_ORDER, "model_version", F.col("topic").alias("old_topic")
        )
        tokenized = with_words(self.prepare(records), self.model.tokenizer).drop("text")
        stale = materialize(stale.join(tokenized, _LOG_ORDER), "stale")

        changes = self.spark.createDataFrame(
            [], "word string, model_version bigint"
        ).limit(0)
        for (old_version,) in stale.select("model_version").distinct().collect():
            changed_words = find_changed_words(store.load(old_version), self.model)
            changes = changes.union(changed_words.select("word", F.lit(old_version)))
        words = stale.select(
            *_LOG_ORDER, "model_version", F.explode("words").alias("word")
        )
        affected_keys = (
            lookup(words, changes, changes.columns, "left_semi")
            .select(*_LOG_ORDER)
            .distinct()
        )
        self.relabelled.append(
            self._label(stale.join(affected_keys, _LOG_ORDER)), version
        )

    def previewed(self) -> DataFrame:
        """Return the labels printed as previews, with their ``batch_id`` and ``position``."""
        labels = self.labels.read()
        preview = top_n_per_group(
            labels, ["batch_id"], _LOG_ORDER, self.preview_rows, "position"
        )
        return preview.select("batch_id", "position", *_LOG_ORDER, "status", "label")

    def progress(self) -> DataFrame:
        """Aggregate the batch reports per shard; ``n_missing`` counts skipped offsets."""
        shard_stats = self.reports.read().select(F.inline("shards"))
        totals = shard_stats.groupBy("shard_id").agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_records", "n_bad", "n_classified")
            ),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        return totals.withColumn(
            "n_missing", F.expr("last_offset - first_offset - n_records + 1")
        )

    def throughput(self) -> ThroughputMetrics:
        """Return the throughput across all batches so far, excluding idle time between them."""
        rate = F.try_divide(1000 * F.sum("n_input_rows"), F.sum("duration_ms"))
        rate = self.reports.read().agg(rate).first()[0] or 0
        return ThroughputMetrics(round(rate), self.model.size.topics)

    def _label(self, texts: DataFrame) -> DataFrame:
        version = F.lit(self.model.version).cast("bigint")
        return label_records(texts, self.classifier).withColumn(
            "model_version", version
        )

    def _report(self, labels: DataFrame, batch_id: int, elapsed_seconds: float) -> None:
        shard_stats = labels.groupBy("shard_id").agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("status") == BAD_PAYLOAD).alias("n_bad"),
            F.count_if(F.col("status") == CLASSIFIED).alias("n_classified"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
        report = shard_stats.agg(
            F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_input_rows"),
            F.lit(round(elapsed_seconds * 1000)).alias("duration_ms"),
            F.lit(self.model.size.topics).alias("n_topics"),
            F.collect_list(F.struct(*shard_stats.columns)).alias("shards"),
        )
        rate = F.col("n_input_rows") / elapsed_seconds
        self.reports.append(report.withColumn("records_per_second", rate), batch_id)
        log.info("batch %d finished in %.1f s", batch_id, elapsed_seconds)


class CountStream(LabelStream):
    """A ``LabelStream`` that also maintains topic counts and publishes them after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: Model,
        rule: Rule = Rule(),
        preview_rows: int = 0,
        leaderboard_size: int = LEADERBOARD_SIZE,
        mirror: Endpoint | None = None,
    ):
        super().__init__(spark, output, model, rule, preview_rows)
        self.counts = CounterTable(
            spark, f"{output}/counts", "topic string", ["n_messages"]
        )
        self.moves = CounterTable(
            spark, f"{output}/moves", "topic string", ["n_messages"]
        )
        self.snapshots = SnapshotStore(spark, output, leaderboard_size, mirror)

    def start(self, stream: DataFrame, interval: float | None = None) -> StreamingQuery:
        # A live stream's first batch may be slow to arrive, so seed the dashboard with zeros.
        if interval is not None and self.counts.commits.latest() is None:
            self._publish()
        return super().start(stream, interval)

    def use_labels(self, labels: DataFrame, batch_id: int) -> None:
        self.counts.add(count_messages(labels.dropna(subset="topic")), batch_id)
        self._publish()

    def relabel(self, records: DataFrame, store: ModelStore) -> None:
        """Relabel records, adjust the counts for those whose topic changed, and republish."""
        super().relabel(records, store)
        relabelled = self.relabelled.batch(self.model.version)
        deltas = relabelled.selectExpr(
            "stack(2, topic, 1L, old_topic, -1L) AS (topic, n_messages)"
        )
        self.moves.add(deltas.dropna(), self.model.version)
        self._publish()

    def _publish(self) -> None:
        deltas = self.counts.entries().union(self.moves.entries())
        self.snapshots.publish(fill_missing_topics(deltas, self.model.topics))
