"""Streaming jobs that run over stored tables until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill import jobs
from topicmill.cluster.scratch import new_scratch_path
from topicmill.plans.common import forum_classifier, stored_forum_model
from topicmill.settings import Settings
from topicmill.sources.comments import as_corpus
from topicmill.sources.endpoints import Endpoint
from topicmill.sources.messages import in_language
from topicmill.sources.tables import Tables
from topicmill.storage.models import ModelStore
from topicmill.storage.snapshots import (
    ALL_COUNTS_CATEGORY,
    LEADERBOARD_CATEGORY,
    SnapshotStore,
)
from topicmill.streaming.corrections import DeletionStream, DistinctCountStream
from topicmill.streaming.ingest import DecodeStream
from topicmill.streaming.labels import LabelStream
from topicmill.streaming.sessions import SessionStream
from topicmill.streaming.windows import HourlyCountStream, SlidingBoardStream
from topicmill.streaming.words import FrequentWordStream, TrainingStream

PREVIEW_ROWS = 10


def stream_classify_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the message log and return the latest snapshots: all counts and the leaderboard."""
    return _publish_counts(Tables(spark, folder)).read()


def dashboard_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the log and return the dashboard feed: the leaderboard excluding the top topic."""
    return _publish_counts(Tables(spark, folder)).feed()


def archive_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline and return each topic's count, leaderboard flag and feed position."""
    tables = Tables(spark, folder)
    settings = Settings(
        corpus=tables.endpoint("forum_comments"),
        archive=tables.stream_endpoint("archive_lines"),
        message_log=Endpoint(
            new_scratch_path(spark, "log"), options=tables.batch_limit()
        ),
        model_path=new_scratch_path(spark, "model"),
        output_path=new_scratch_path(spark, "stream"),
        tokenizer=tables.tokenizer,
    )
    feed_df = jobs.run_application(spark, settings)
    snapshots = SnapshotStore(spark, settings.output_path)
    leaderboard_df = snapshots.lookup(LEADERBOARD_CATEGORY).select(
        "topic", F.lit(True).alias("on_leaderboard")
    )
    return (
        snapshots.lookup(ALL_COUNTS_CATEGORY)
        .join(leaderboard_df, "topic", "left")
        .join(
            feed_df.select("topic", F.col("position").alias("feed_position")),
            "topic",
            "left",
        )
        .fillna(False)
    )


def serving_refresh_and_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the forum model, replace it with the dump model, and use that to classify the log."""
    tables = Tables(spark, folder)
    settings = Settings(
        corpus=tables.endpoint("forum_comments"),
        archive=tables.stream_endpoint("archive_lines"),
        message_log=tables.stream_endpoint("stream_records"),
        model_path=new_scratch_path(spark, "model"),
        output_path=new_scratch_path(spark, "stream"),
        serving_totals=Endpoint(new_scratch_path(spark, "totals")),
        serving_index=Endpoint(new_scratch_path(spark, "index")),
        tokenizer=tables.tokenizer,
    )
    jobs.run_training(spark, settings)
    jobs.publish_model(spark, settings)
    dump = tables.endpoint("comment_lines")
    jobs.train_from_dump(spark, dump, settings.model_path, settings.tokenizer)
    jobs.publish_model(spark, settings)

    jobs.import_published_model(spark, settings)
    jobs.start_classifier(spark, settings).awaitTermination()
    audit_df = (
        jobs.read_exported_model(spark, *settings.serving_tables())
        .audit()
        .drop("finding")
    )
    counts_df = SnapshotStore(spark, settings.output_path).lookup(ALL_COUNTS_CATEGORY)
    return audit_df.join(counts_df, "topic", "full").fillna(0)


def stream_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Run the labelling stream and return its output table, with one row per log record."""
    labels_df = _run_label_stream(Tables(spark, folder)).labels.read()
    return labels_df.drop("msg_id", "model_version", "batch_id")


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the labelling stream's batch metrics per shard for reconciliation with the log."""
    return _run_label_stream(Tables(spark, folder)).progress()


def stream_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Print the first ten labels of each micro-batch and return the printed rows."""
    return _run_label_stream(Tables(spark, folder), PREVIEW_ROWS).previewed()


def stream_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the message log into a typed table for later reclassification."""
    job = DecodeStream(spark, new_scratch_path(spark, "stream"))
    job.catch_up(Tables(spark, folder).stream("stream_records"))
    return job.messages.read().drop("batch_id")


def stream_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running topic counts from the log, deduplicating replayed messages."""
    tables = Tables(spark, folder)
    job = DistinctCountStream(
        spark, new_scratch_path(spark, "stream"), forum_classifier(tables)
    )
    job.catch_up(tables.stream("stream_records"))
    return job.totals()


def stream_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running topic counts from the archive, retracting messages on delete events."""
    tables = Tables(spark, folder)
    job = DeletionStream(
        spark, new_scratch_path(spark, "stream"), forum_classifier(tables)
    )
    job.catch_up(tables.stream("archive_lines"))
    return job.totals()


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count English messages per topic and event-time hour, dropping those over an hour late."""
    tables = Tables(spark, folder)
    job = HourlyCountStream(
        spark, new_scratch_path(spark, "stream"), forum_classifier(tables)
    )
    job.catch_up(in_language(tables.stream("messages")))
    return job.counts.read()


def stream_sliding_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank topics over six-hour arrival-time windows that slide hourly, so old activity expires."""
    tables = Tables(spark, folder)
    job = SlidingBoardStream(
        spark, new_scratch_path(spark, "stream"), forum_classifier(tables)
    )
    job.catch_up(in_language(tables.stream("messages")))
    return job.boards()


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's messages on gaps over 30 minutes, with the top topic per session."""
    tables = Tables(spark, folder)
    job = SessionStream(
        spark, new_scratch_path(spark, "stream"), forum_classifier(tables)
    )
    job.catch_up(in_language(tables.stream("messages")))
    return job.sessions()


def stream_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model incrementally on streamed forum comments and return its weights."""
    tables = Tables(spark, folder)
    job = TrainingStream(spark, new_scratch_path(spark, "stream"), tables.tokenizer)
    job.catch_up(as_corpus(tables.stream("forum_comments")))
    return job.model().weights().select("word", "topic", "n", "tf", "idf")


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent words in English messages without storing every word's count."""
    tables = Tables(spark, folder)
    job = FrequentWordStream(spark, new_scratch_path(spark, "stream"), tables.tokenizer)
    job.catch_up(in_language(tables.stream("messages")))
    return job.frequent()


def _publish_counts(tables: Tables) -> SnapshotStore:
    spark = tables.spark
    message_log = tables.stream_endpoint("stream_records")
    output_path = new_scratch_path(spark, "stream")
    jobs.classify_stream(
        spark, message_log, stored_forum_model(tables), output_path
    ).awaitTermination()
    return SnapshotStore(spark, output_path)


def _run_label_stream(tables: Tables, preview_rows: int = 0) -> LabelStream:
    spark = tables.spark
    model = ModelStore(spark, stored_forum_model(tables)).load()
    job = LabelStream(
        spark, new_scratch_path(spark, "stream"), model, preview_rows=preview_rows
    )
    job.catch_up(tables.stream("stream_records"))
    return job
