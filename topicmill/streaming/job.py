"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicmill.cluster.scratch import scratch_scope


def start_query(
    writer: DataStreamWriter, checkpoint: str, interval: float | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` seconds, or with ``availableNow`` if it is None."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{round(interval * 1000)} milliseconds")
    return writer.option("checkpointLocation", checkpoint).start()


class StreamJob(ABC):
    """A streaming job that processes micro-batches as static DataFrames via ``foreachBatch``.

    Spark replays a batch after a failure. Each of the job's tables commits a batch id at most once
    and reads its state as of *before* the batch, so a replay is idempotent and only completes
    missing writes. The checkpoint is stored with the tables in ``output``, because batch ids are
    only meaningful relative to that checkpoint.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations ahead of per-batch processing."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream."""

    def start(self, stream: DataFrame, interval: float | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint in ``output`` if there is one."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return start_query(writer, f"{self.output}/checkpoint", interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
