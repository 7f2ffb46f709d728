"""Ingestion streams that forward or decode messages without classifying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.cluster.scratch import materialize
from topicmill.sources.endpoints import Endpoint, read_lines
from topicmill.sources.messages import (
    ENGLISH,
    decode_records,
    validate_lines,
    prepare_for_publish,
)
from topicmill.storage.commits import BatchTable
from topicmill.streaming.job import StreamJob, start_query

DECODED_SCHEMA = """
    shard_id bigint, log_offset bigint, msg_id bigint, created_at timestamp, user_id bigint,
    lang string, text string, country string
"""
QUARANTINE_SCHEMA = "shard_id bigint, log_offset bigint, payload binary, problem string"


def start_archive_stream(
    spark: SparkSession,
    archive: Endpoint,
    sink: Endpoint,
    checkpoint: str,
    language: str = ENGLISH,
    interval: float | None = None,
) -> StreamingQuery:
    """Publish the accepted lines of archive files as they arrive.

    Delivery is exactly-once for file sinks, even across restarts, and at-least-once for Kafka.
    """
    validated = validate_lines(read_lines(spark, archive, streaming=True), language)
    writer = sink.stream_writer(prepare_for_publish(validated, sink))
    return start_query(writer, checkpoint, interval)


class DecodeStream(StreamJob):
    """Decodes log records into the typed ``messages`` table; invalid ones go to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.messages = BatchTable(spark, f"{output}/messages", DECODED_SCHEMA)
        self.quarantine = BatchTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        invalid_payload = F.when(F.col("problem").isNotNull(), F.col("payload"))
        return decode_records(stream).withColumn("payload", invalid_payload)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded = materialize(batch_df, "decoded")
        self.messages.append(decoded.filter(F.col("problem").isNull()), batch_id)
        self.quarantine.append(decoded.dropna(subset="problem"), batch_id)
