"""Read the labelled corpus of forum comments from a typed table or a JSON Lines dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.cluster.layout import ensure_min_partitions
from topicmill.cluster.scratch import materialize
from topicmill.functions import json_values as js
from topicmill.sources.endpoints import Endpoint

# Comment fields in a dump, mapped to their Spark SQL types.
COMMENT_FIELDS = {
    "id": "string",
    "subreddit": "string",
    "body": "string",
    "subreddit_id": "string",
    "link_id": "string",
    "parent_id": "string",
    "author": "string",
    "author_flair_css_class": "string",
    "author_flair_text": "string",
    "distinguished": "string",
    "created_utc": "bigint",
    "retrieved_on": "bigint",
    "score": "bigint",
    "gilded": "bigint",
    "controversiality": "bigint",
    "edited": "boolean",
    "stickied": "boolean",
}
COMMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in COMMENT_FIELDS.items()
)


def read_corpus(spark: SparkSession, table: Endpoint) -> DataFrame:
    """Read a comments table as a labelled corpus."""
    return ensure_min_partitions(as_corpus(table.read(spark, COMMENT_SCHEMA)))


def as_corpus(comments: DataFrame) -> DataFrame:
    """Keep comments with a ``subreddit``, renaming it to ``topic`` and ``body`` to ``text``."""
    labelled_df = comments.filter(F.col("subreddit").isNotNull())
    return labelled_df.withColumnsRenamed({"subreddit": "topic", "body": "text"})


def parse_comments(
    lines_df: DataFrame, *fields: str, required: str | None = None
) -> DataFrame:
    """Parse each dump ``line`` into typed ``fields`` (all by default) and a ``problem`` column.

    A field with the wrong JSON type becomes null without affecting other fields. ``problem`` is
    "malformed" if the line is not a single JSON object, or "no_<field>" if the ``required`` field
    is null.
    """
    fields = fields or tuple(COMMENT_FIELDS)
    parsed_df = js.with_parsed_record(lines_df, js.strip("line"), fields)
    error_reason = F.when(F.col("record").isNull(), "malformed")
    if required:
        error_reason = error_reason.when(F.col(required).isNull(), f"no_{required}")
    typed_df = parsed_df.withColumns({name: _typed_field(name) for name in fields})
    return typed_df.withColumn("problem", error_reason).drop("record")


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed comments that passed validation."""
    return parsed_df.filter(F.col("problem").isNull()).drop(
        "file_name", "line", "problem"
    )


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the reason."""
    return parsed_df.dropna(subset="problem").select(
        "line_id", "file_name", "line", "problem"
    )


def materialize_parsed(parsed_df: DataFrame) -> DataFrame:
    """Materialize parsed lines so that valid and invalid rows can be read without reparsing."""
    invalid_line = F.when(F.col("problem").isNotNull(), F.col("line"))
    return materialize(parsed_df.withColumn("line", invalid_line), "dump")


def parse_dump_corpus(lines_df: DataFrame) -> DataFrame:
    """Parse dump lines into ``topic`` and ``text``, keeping only comments with a subreddit."""
    return as_corpus(parse_comments(lines_df, "subreddit", "body")).select(
        "topic", "text"
    )


def profile_field_types(lines_df: DataFrame) -> DataFrame:
    """Compute the count and share of a dump's JSON objects for each field and JSON type."""
    objects_df = js.with_parsed_record(lines_df, js.strip("line")).filter(
        F.col("record").isNotNull()
    )
    # Append a null sentinel entry to each line so the same pass also counts the lines.
    entries_df = objects_df.select(
        F.inline(F.array_append(F.map_entries("record"), F.lit(None)))
    )
    group_cols = F.col("key").alias("field"), js.json_type(F.col("value")).alias(
        "json_type"
    )
    counts_df = materialize(
        entries_df.groupBy(*group_cols).agg(F.count("*").alias("n_lines")), "fields"
    )
    n_objects = (
        counts_df.filter(F.col("field").isNull()).agg(F.sum("n_lines")).first()[0]
    )
    share = F.col("n_lines") / F.lit(n_objects).cast("double")
    return counts_df.dropna(subset="field").withColumn("share", share)


def _typed_field(name: str) -> Column:
    value = F.col("record")[name]
    if name == "edited":
        # Dumps store the edit timestamp instead of true.
        return F.when(js.json_type(value) == "number", True).otherwise(
            js.as_boolean(value)
        )
    if COMMENT_FIELDS[name] == "boolean":
        return js.as_boolean(value)
    if COMMENT_FIELDS[name] == "bigint":
        return F.coalesce(js.as_integer(value), js.as_quoted_integer(value))
    return js.as_string(value)
