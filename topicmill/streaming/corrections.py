"""Running counts corrected for duplicate and deleted messages."""

from __future__ import annotations

from contextlib import suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.cluster.scratch import materialize, scratch_scope
from topicmill.operators.classify import Classifier
from topicmill.operators.leaderboards import fill_missing_topics
from topicmill.sources.messages import (
    ENGLISH,
    is_accepted,
    extract_record_texts,
    validate_lines,
)
from topicmill.storage.commits import BatchTable
from topicmill.storage.counters import CounterTable
from topicmill.storage.snapshots import SnapshotStore
from topicmill.streaming.job import StreamJob, start_query

_LABEL_KEYS = "msg_id bigint, status string, topic string"
# An event with a null ``n_lines`` is a delete notice.
_EVENT_SCHEMA = f"{_LABEL_KEYS}, n_lines bigint, batch bigint"
_LEDGER_POLL_SECONDS = 0.2


class _CountingJob(StreamJob):
    """Tracks ``n_messages`` and one other counter per topic, publishing a snapshot every batch."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        classifier: Classifier,
        counters: list[str],
    ):
        super().__init__(spark, output)
        self.classifier = classifier.prepared()
        self.counts = CounterTable(spark, f"{output}/counts", "topic string", counters)
        self.snapshots = SnapshotStore(spark, output)

    def totals(self) -> DataFrame:
        """Return the current counters for every topic."""
        return fill_missing_topics(self.counts.entries(), self.classifier.index.topics)

    def _count(self, deltas: DataFrame, batch_id: int) -> None:
        self.counts.add(deltas.dropna(subset="topic"), batch_id)
        self.snapshots.publish(self.totals())


class DistinctCountStream(_CountingJob):
    """Counts log records (``n_records``) and distinct payloads (``n_messages``) per topic.

    Spark's state store holds a digest of every payload with no TTL, since a duplicate may arrive
    at any time. Each batch looks up only its own digests.
    """

    def __init__(self, spark: SparkSession, output: str, classifier: Classifier):
        super().__init__(spark, output, classifier, ["n_records", "n_messages"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the records with a null-payload marker row for each previously unseen digest."""
        digest = F.unhex(F.sha2("payload", 256)).alias("digest")
        records = stream.dropna(subset="payload").select(digest, "payload")
        # Unlike dropDuplicates, an aggregation combines duplicates map-side before the shuffle.
        # current_timestamp() is fixed per batch and stays the same if the batch is replayed.
        by_digest = records.withColumn("now", F.current_timestamp()).groupBy("digest")
        new_digests = by_digest.agg(
            (F.min("now") == F.max("now")).alias("is_new")
        ).filter("is_new")
        return records.unionByName(new_digests, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        payloads = batch_df.groupBy("digest").agg(
            F.first("payload", ignorenulls=True).alias("payload"),
            F.count("payload").alias("n_records"),
            F.count("is_new").alias("n_messages"),
        )
        self._count(
            self.classifier.label(extract_record_texts(payloads.drop("digest"))),
            batch_id,
        )


class DeletionStream(_CountingJob):
    """Labels archive lines and applies delete notices, which may arrive before or after the line.

    ``labels`` holds the lines that have not been deleted. Per topic, ``n_messages`` counts those
    lines and ``n_withdrawn`` counts the deleted ones. A line is retracted using its stored label,
    so counts stay correct even if the model has since changed.

    Each batch's labels and delete notices are written to ``events``. A second query, ``ledger``,
    runs in lockstep with the first and aggregates those events by message id in Spark's state
    store. A batch therefore reads state only for its own ids, however long the stream has run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        classifier: Classifier,
        language: str = ENGLISH,
    ):
        super().__init__(spark, output, classifier, ["n_messages", "n_withdrawn"])
        self.language = language
        self.labels = CounterTable(spark, f"{output}/labels", _LABEL_KEYS, ["n_lines"])
        self.events = BatchTable(spark, f"{output}/events", _EVENT_SCHEMA)
        self.ledger: StreamingQuery | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = validate_lines(stream, self.language).withColumn(
            "accepted", is_accepted()
        )
        relevant = lines.filter(F.col("accepted") | F.col("deleted_id").isNotNull())
        return relevant.select("accepted", "msg_id", "text", "deleted_id")

    def start(self, stream: DataFrame, interval: float | None = None) -> StreamingQuery:
        self.ledger = self._start_ledger()
        query = super().start(stream, interval)
        Thread(target=_stop_after, args=(self.ledger, query), daemon=True).start()
        return query

    def catch_up(self, stream: DataFrame) -> None:
        query = self.start(stream)
        _stop_after(self.ledger, query)
        query.awaitTermination()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(batch_df, "lines")
        deletes = lines.selectExpr("deleted_id AS msg_id").dropna().distinct()
        labelled = self.classifier.label(
            lines.filter("accepted").select("msg_id", "text")
        )
        label_counts = labelled.groupBy(*self.labels.keys).agg(
            F.count("*").alias("n_lines")
        )
        events = label_counts.unionByName(deletes, allowMissingColumns=True)
        self.events.append(events.withColumn("batch", F.lit(batch_id)), batch_id)
        while batch_id not in self.counts:
            self.ledger.processAllAvailable()
            if not self.ledger.isActive:
                raise RuntimeError(
                    "the query that applies the delete notices was stopped"
                )
        self.ledger.processAllAvailable()
        self.snapshots.publish(self.totals())

    def _start_ledger(self) -> StreamingQuery:
        """Start the stateful query that emits the line and delete history of each id in a batch."""
        events = self.events.follow()
        line = F.struct("batch", "status", "topic", "n_lines")
        is_line = F.isnotnull("n_lines")
        histories = events.filter("msg_id IS NOT NULL").groupBy("msg_id")
        histories = histories.agg(
            F.collect_list(F.when(is_line, line)).alias("lines"),
            F.min(F.when(~is_line, F.col("batch"))).alias("deleted_in"),
        )
        without_id = events.filter("msg_id IS NULL").select(
            "msg_id", F.array(line).alias("lines")
        )
        writer = histories.unionByName(without_id, allowMissingColumns=True).writeStream
        writer = writer.outputMode("update").foreachBatch(self._settle)
        return start_query(
            writer, f"{self.output}/ledger_checkpoint", _LEDGER_POLL_SECONDS
        )

    def _settle(self, histories: DataFrame, batch_id: int) -> None:
        """Count the batch's lines and retract any line newly matched to its first delete notice."""
        lines = histories.select("msg_id", "deleted_in", F.inline("lines"))
        should_retract = (
            f"deleted_in IS NOT NULL AND greatest(batch, deleted_in) = {batch_id}"
        )
        deltas = lines.selectExpr(
            *self.labels.keys,
            f"if({should_retract}, n_lines, 0) AS n_withdrawn",
            f"if(batch = {batch_id}, n_lines, 0) - n_withdrawn AS n_messages",
        )
        with scratch_scope(self.spark):
            deltas = materialize(deltas, "changes")
            self.labels.add(deltas.withColumnRenamed("n_messages", "n_lines"), batch_id)
            self.counts.add(deltas.dropna(subset="topic"), batch_id)


def _stop_after(follower: StreamingQuery, leader: StreamingQuery) -> None:
    """Stop ``follower`` when ``leader`` terminates. The leader's owner must handle its failure."""
    with suppress(StreamingQueryException):
        leader.awaitTermination()
    follower.stop()
