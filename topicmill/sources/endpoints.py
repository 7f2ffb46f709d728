"""Data sources and sinks for any format that has a Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicmill.cluster.layout import ensure_min_partitions

LINE_SCHEMA = "line_id bigint, file_name string, line string"
KAFKA_BATCH_RECORDS = 1_000_000

_FORMATS_WITH_DECLARED_SCHEMA = ("parquet", "orc", "json", "csv", "avro")


@dataclass(frozen=True)
class Endpoint:
    """A path or connector target, with its format and options."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format == "text":
            # By default Spark also splits on carriage returns, which are valid within a JSON line.
            object.__setattr__(self, "options", {"lineSep": "\n", **self.options})

    @classmethod
    def kafka(cls, servers: str, topic: str, **options: str) -> Endpoint:
        """Create a source or sink for a Kafka topic. Requires the Spark Kafka connector."""
        target = {
            "kafka.bootstrap.servers": servers,
            "subscribe": topic,
            "topic": topic,
        }
        # Without a size limit, the first micro-batch would read the entire backlog.
        read_options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(KAFKA_BATCH_RECORDS),
        }
        return cls(None, "kafka", target | read_options | options)

    @classmethod
    def cassandra(cls, keyspace: str, table: str, **options: str) -> Endpoint:
        """Create a Cassandra endpoint where appends upsert by key. Requires its Spark connector."""
        target = {"keyspace": keyspace, "table": table, "confirm.truncate": "true"}
        return cls(None, "org.apache.spark.sql.cassandra", target | options)

    def read(
        self, spark: SparkSession, schema: str | None = None, streaming: bool = False
    ) -> DataFrame:
        """Read a batch or streaming DataFrame. File sources use ``schema``, or infer it if unset."""
        # By default, a file stream skips new files whose timestamp is over a week old.
        reader = (
            spark.readStream.option("maxFileAge", "36500d") if streaming else spark.read
        )
        if schema and self.format in _FORMATS_WITH_DECLARED_SCHEMA:
            reader = reader.schema(schema)
        return reader.format(self.format).options(**self.options).load(self.path)

    def write(self, df: DataFrame, append: bool = False) -> None:
        """Write a new table or append to an existing one. Existing data is never deleted."""
        writer = df.write.format(self.format).options(**self.options)
        writer.save(self.path, mode="append" if append else "errorifexists")

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that appends to this endpoint."""
        writer = df.writeStream.format(self.format).options(**self.options)
        return writer.option("path", self.path) if self.path else writer


def read_lines(
    spark: SparkSession, source: Endpoint, streaming: bool = False
) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line`` from text files or a table with those columns.

    For text files, ``line_id`` increases within each file in batch mode and is null when streaming.
    """
    df = source.read(spark, LINE_SCHEMA, streaming)
    if source.format == "text":
        line_id = (
            F.lit(None).cast("bigint") if streaming else F.monotonically_increasing_id()
        )
        df = df.select(line_id, "_metadata.file_name", "value")
        df = df.toDF("line_id", "file_name", "line")
    return df if streaming else ensure_min_partitions(df)
