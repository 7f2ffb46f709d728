"""Message ingestion: validate archive lines, read the message log and decode its records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.cluster.scratch import materialize
from topicmill.functions import json_values as js
from topicmill.sources.endpoints import Endpoint

MESSAGE_SCHEMA = """
    delivery_id bigint, received_at timestamp, msg_id bigint, created_at timestamp, user_id bigint,
    lang string, text string, reply_to_id bigint, hashtags array<string>, country string
"""
RECORD_SCHEMA = (
    "shard_id bigint, log_offset bigint, appended_at timestamp, payload binary"
)

ENGLISH = "en"
ACCEPTED = "accepted"

_TIMESTAMP_DIGITS = 14


def in_language(messages: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Return the messages whose ``lang`` exactly matches ``language``."""
    return messages.filter(F.col("lang") == language)


def validate_lines(lines_df: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Validate each archive ``line`` for classification.

    Adds ``value`` (the stripped line), ``outcome`` ("accepted" or the rejection reason),
    ``msg_id``, ``text`` and, for delete events, ``deleted_id``.
    """
    stripped_df = lines_df.withColumn("value", js.strip("line"))
    parsed_df = js.with_parsed_record(
        stripped_df, F.col("value"), ["id", "text", "lang", "delete"]
    )
    record = F.col("record")
    text = js.as_string(record["text"])
    lang = js.as_string(record["lang"])
    outcome = (
        F.when(F.col("value") == "", "blank")
        .when(record.isNull(), "malformed")
        .when(record["text"].isNull(), "no_text")
        .when(text.isNull(), "bad_text")
        .when(lang.isNull(), "no_lang")
        .when(lang != language, "other_lang")
        .otherwise(ACCEPTED)
    )
    new_cols = {
        "outcome": outcome,
        "msg_id": js.as_integer(record["id"]),
        "text": text,
        "deleted_id": js.as_integer(js.get_field(record["delete"], "id")),
    }
    return parsed_df.withColumns(new_cols).drop("record")


def is_accepted() -> Column:
    """Return a predicate matching lines that passed validation."""
    return F.col("outcome") == ACCEPTED


def prepare_for_publish(validated_df: DataFrame, destination: Endpoint) -> DataFrame:
    """Select accepted lines as ``value``, with no key. Table sinks also keep lineage columns."""
    accepted_df = validated_df.filter(is_accepted())
    if destination.format in ("kafka", "text"):
        return accepted_df.select("value")
    return accepted_df.select("line_id", "file_name", "value")


def materialize_line_outcomes(validated_df: DataFrame) -> DataFrame:
    """Materialize each line's ``outcome``, keeping the raw ``line`` only for rejected rows."""
    rejected_line = F.when(~is_accepted(), F.col("line")).alias("line")
    outcomes_df = validated_df.select("line_id", "file_name", rejected_line, "outcome")
    return materialize(outcomes_df, "lines")


def read_log(
    spark: SparkSession, source: Endpoint, streaming: bool = True
) -> DataFrame:
    """Read the message log from Kafka or files into ``RECORD_SCHEMA``.

    Files contain either log records or published lines. For published lines, each file is treated
    as a shard, and the offset is the row index if the format provides one, as Parquet does.
    """
    df = source.read(spark, f"{RECORD_SCHEMA}, value string", streaming)
    if source.format == "kafka":
        return normalize_kafka_records(df)
    row_index = (
        F.col("_metadata.row_index") if source.format == "parquet" else F.lit(None)
    )
    fallback_cols = {
        "shard_id": F.xxhash64("_metadata.file_name"),
        "log_offset": row_index.cast("bigint"),
        "appended_at": F.col("_metadata.file_modification_time"),
        "payload": F.col("value").cast("binary"),
    }
    return df.select(
        [
            (F.coalesce(name, fallback) if name in df.columns else fallback).alias(name)
            for name, fallback in fallback_cols.items()
        ]
    )


def normalize_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``RECORD_SCHEMA``."""
    records_df = kafka_df.select(
        F.col("partition").cast("bigint"), "offset", "timestamp", "value"
    )
    return records_df.toDF("shard_id", "log_offset", "appended_at", "payload")


def extract_record_texts(records_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with its parsed ``msg_id`` and ``text``, plus a ``readable`` flag."""
    record = F.col("record")
    new_cols = {
        "readable": record.isNotNull(),
        "msg_id": js.as_integer(record["id"]),
        "text": js.as_string(record["text"]),
    }
    parsed_df = js.with_parsed_record(records_df, F.col("payload"), ["id", "text"])
    return parsed_df.withColumns(new_cols).drop("payload", "record")


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode each payload into typed message columns, setting ``problem`` for invalid records."""
    fields = ["id", "timestamp_ms", "user", "lang", "text", "place"]
    record = F.col("record")
    millis = js.as_quoted_integer(record["timestamp_ms"], _TIMESTAMP_DIGITS)
    text = js.as_string(record["text"])
    new_cols = {
        "msg_id": js.as_integer(record["id"]),
        "created_at": F.timestamp_millis(millis),
        "user_id": js.as_integer(js.get_field(record["user"], "id")),
        "lang": js.as_string(record["lang"]),
        "text": text,
        "country": js.as_string(js.get_field(record["place"], "country")),
        "problem": F.when(record.isNull(), "malformed").when(text.isNull(), "no_text"),
    }
    return (
        js.with_parsed_record(records_df, F.col("payload"), fields)
        .withColumns(new_cols)
        .drop("record")
    )
