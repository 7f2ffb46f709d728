"""Input tables, stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.text import Tokenizer
from topicmill.sources.comments import COMMENT_SCHEMA, read_corpus
from topicmill.sources.endpoints import LINE_SCHEMA, Endpoint, read_lines
from topicmill.sources.messages import MESSAGE_SCHEMA, RECORD_SCHEMA, in_language

SCHEMAS = {
    "forum_comments": COMMENT_SCHEMA,
    "comment_lines": LINE_SCHEMA,
    "archive_lines": LINE_SCHEMA,
    "stream_records": RECORD_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "stop_words": "word string",
}

BATCH_BYTES_PER_CORE = 64 << 20


def read_stop_words(words_df: DataFrame) -> frozenset[str]:
    """Collect all stop words to the driver, with no size limit, to configure the tokenizer."""
    return frozenset(words_df.select("word").dropna().toArrow()["word"].to_pylist())


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``folder``. Each may be a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def endpoint(self, name: str) -> Endpoint:
        return Endpoint(f"{self.folder}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.endpoint(name).read(self.spark, SCHEMAS[name])

    def batch_limit(self) -> dict[str, str]:
        """Return stream options that cap micro-batch size based on the cluster's parallelism."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return {"maxBytesPerTrigger": str(batch_bytes)}

    def stream_endpoint(self, name: str) -> Endpoint:
        # The streaming file source only accepts a single file as a glob pattern, hence the braces.
        return Endpoint(f"{self.folder}/{{{name}.parquet}}", options=self.batch_limit())

    def stream(self, name: str) -> DataFrame:
        """Read a table in place as a streaming DataFrame."""
        return self.stream_endpoint(name).read(
            self.spark, SCHEMAS[name], streaming=True
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The ASCII tokenizer configured from the ``stop_words`` table."""
        return Tokenizer(read_stop_words(self.read("stop_words")))

    def corpus(self) -> DataFrame:
        """Read the forum comments that have a ``topic``, with their body as ``text``."""
        return read_corpus(self.spark, self.endpoint("forum_comments"))

    def dump(self) -> DataFrame:
        """Read the raw lines of the incoming comment dump."""
        return read_lines(self.spark, self.endpoint("comment_lines"))

    def english(self, *columns: str) -> DataFrame:
        """Select ``columns`` and ``text`` from English messages, including duplicate deliveries."""
        return in_language(self.read("messages")).select(*columns, "text")
