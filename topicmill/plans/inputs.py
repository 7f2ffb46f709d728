"""Data quality reports for the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill import jobs
from topicmill.cluster.scratch import new_scratch_path
from topicmill.sources.comments import profile_field_types
from topicmill.sources.endpoints import Endpoint
from topicmill.sources.tables import Tables


def corpus_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the frequency of each JSON type for every top-level key in the new dump."""
    return profile_field_types(Tables(spark, folder).dump())


def ingest_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accepted and rejected lines in each archive file, by rejection reason."""
    archive = Tables(spark, folder).endpoint("archive_lines")
    return jobs.audit_archive(
        spark, archive, Endpoint(new_scratch_path(spark, "rejects"))
    )
