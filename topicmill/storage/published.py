"""Publish a model's serving tables to external storage."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from topicmill.operators.serving import INDEX_SCHEMA, TOTALS_SCHEMA, ServingTables
from topicmill.sources.endpoints import Endpoint
from topicmill.storage.commits import CommitLog


class PublishedModel:
    """The two serving tables, stored as files in any format or as database tables.

    Publishing replaces their entire contents. Database tables are overwritten. File destinations
    get a new ``version=<n>`` directory each time, and readers use the latest version present under
    both paths, so an interrupted publish leaves the previous version active. Unversioned files,
    such as those written by another system, are read directly.
    """

    def __init__(self, spark: SparkSession, totals: Endpoint, index: Endpoint):
        self.spark = spark
        self._places = [
            (table, CommitLog(spark, table.path, "version") if table.path else None)
            for table in (totals, index)
        ]

    def replace(self, serving: ServingTables) -> None:
        """Publish a model, replacing any previously published one."""
        version = (
            max((max(versions, default=0) for versions in self._versions()), default=0)
            + 1
        )
        dfs = serving.totals, serving.index.select("word", "counts")
        for (table, commits), df in zip(self._places, dfs):
            if commits:
                with commits.commit(version) as staging_dir:
                    replace(table, path=staging_dir).write(df, append=True)
            else:
                df.write.format(table.format).options(**table.options).save(
                    mode="overwrite"
                )

    def read(self) -> ServingTables:
        """Read the latest fully published model."""
        versions = self._versions()
        tables = [table for table, _ in self._places]
        if any(versions):
            complete_versions = set.intersection(*versions)
            if not complete_versions:
                raise FileNotFoundError("no model has been published in full")
            tables = [
                replace(table, path=commits and commits.path(max(complete_versions)))
                for table, commits in self._places
            ]
        with_schemas = zip(tables, (TOTALS_SCHEMA, INDEX_SCHEMA))
        return ServingTables(
            *(table.read(self.spark, schema) for table, schema in with_schemas)
        )

    def _versions(self) -> list[set[int]]:
        return [set(commits.numbers()) for _, commits in self._places if commits]
