"""Corpus storage, holding the most recently retrieved record for each comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.ranking import top_n_per_group
from topicmill.sources.comments import COMMENT_FIELDS, COMMENT_SCHEMA
from topicmill.storage.commits import BatchTable, CommitLog

_CHANGE_SCHEMA = (
    f"{COMMENT_SCHEMA}, action string, old_subreddit string, old_body string"
)


class CorpusStore:
    """A merge-on-read store: a base table keyed by comment id, plus a change log of merged dumps.

    A merge writes only inserted and updated comments, so an incremental dump does not rewrite the
    whole corpus. ``replace(read())`` compacts the changes into a new base table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.bases = CommitLog(spark, path, "version")

    def replace(self, comments: DataFrame) -> None:
        """Replace the corpus with ``comments``, keeping the latest record for each id."""
        with self.bases.commit(self.bases.next_number()) as staging_dir:
            _latest_fetches(comments).select(*COMMENT_FIELDS).write.parquet(
                f"{staging_dir}/base"
            )

    def merge(self, comments: DataFrame) -> int:
        """Upsert a dump's comments and return the merge id.

        An existing comment is updated only by a record with a later ``retrieved_on``; nulls count
        as earliest. Ties within the dump are broken by the highest ``line_id``.
        """
        existing = self.read().selectExpr(
            "id",
            "true AS is_known",
            "retrieved_on AS old_retrieved_on",
            "subreddit AS old_subreddit",
            "body AS old_body",
        )
        new_ts = F.col("retrieved_on")
        old_ts = F.col("old_retrieved_on")
        action = F.when(F.col("is_known").isNull(), "inserted").when(
            F.coalesce(new_ts > old_ts, new_ts.isNotNull()), "updated"
        )
        joined = _latest_fetches(comments, "line_id").join(existing, "id", "left")
        merges = self.merges()
        merge_id = merges.commits.next_number()
        merges.append(
            joined.withColumn("action", action).dropna(subset="action"), merge_id
        )
        return merge_id

    def merges(self) -> BatchTable:
        """Return the change log: comments with ``action``, ``old_subreddit`` and ``old_body``."""
        return BatchTable(self.spark, f"{self._folder()}/merges", _CHANGE_SCHEMA)

    def base(self) -> DataFrame:
        """Read the base table without applying any merges."""
        return self.spark.read.schema(COMMENT_SCHEMA).parquet(f"{self._folder()}/base")

    def read(self) -> DataFrame:
        """Read the current comments with their latest ``action``: inserted, updated or kept."""
        changes = self.merges().read()
        latest_changes = top_n_per_group(changes, ["id"], [F.desc("batch_id")], 1)
        unchanged = self.base().join(changes.select("id"), "id", "left_anti")
        return unchanged.withColumn("action", F.lit("kept")).unionByName(
            latest_changes.select(*COMMENT_FIELDS, "action")
        )

    def _folder(self) -> str:
        version = self.bases.latest()
        if version is None:
            raise FileNotFoundError(f"no corpus under {self.bases.root}")
        return self.bases.path(version)


def _latest_fetches(comments: DataFrame, *tie_breakers: str) -> DataFrame:
    order_by = [F.desc_nulls_last(name) for name in ("retrieved_on", *tie_breakers)]
    return top_n_per_group(comments.dropna(subset="id"), ["id"], order_by, 1).drop(
        "rank"
    )
