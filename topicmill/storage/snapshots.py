"""Topic count snapshots published for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.leaderboards import LEADERBOARD_SIZE, chart_rows
from topicmill.sources.endpoints import Endpoint
from topicmill.storage.commits import BatchTable

# Lookup keys that consumers use for the full topic counts and the leaderboard.
ALL_COUNTS_CATEGORY = "tweet_count"
LEADERBOARD_CATEGORY = "tweet_count_web"


class SnapshotStore:
    """Stores two ``(category, content)`` rows, each with a JSON object mapping topic to count.

    The rows are written under a stream's ``output`` directory, and each batch replaces both
    atomically. If ``mirror`` is set, they are also appended to that sink, which must upsert by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        leaderboard_size: int = LEADERBOARD_SIZE,
        mirror: Endpoint | None = None,
    ):
        self.table = BatchTable(
            spark, f"{output}/snapshots", "category string, content string"
        )
        self.leaderboard_size = leaderboard_size
        self.mirror = mirror

    def publish(self, counts: DataFrame) -> None:
        """Publish ``n_messages`` per ``topic`` as the latest snapshot."""
        entries = F.sort_array(F.collect_list(F.struct("topic", "n_messages"))).alias(
            "entries"
        )
        sortable = F.transform(
            "entries", lambda e: F.struct(-e["n_messages"], e.alias("entry"))
        )
        top_n = F.sort_array(
            F.slice(F.sort_array(sortable)["entry"], 1, self.leaderboard_size)
        )
        rows = F.array(
            _encode(ALL_COUNTS_CATEGORY, F.col("entries")),
            _encode(LEADERBOARD_CATEGORY, top_n),
        )
        snapshot_id = self.table.commits.next_number()
        self.table.append(counts.agg(entries).select(F.inline(rows)), snapshot_id)
        self.table.commits.retire(keep=[snapshot_id])
        if self.mirror:
            self.mirror.write(self.table.batch(snapshot_id), append=True)

    def read(self) -> DataFrame:
        """Read both latest snapshots as rows of ``category``, ``topic`` and ``n_messages``."""
        entries = F.explode(F.from_json("content", "map<string,bigint>"))
        return self.table.latest().select(
            "category", entries.alias("topic", "n_messages")
        )

    def lookup(self, category: str) -> DataFrame:
        """Return ``topic`` and ``n_messages`` from the latest snapshot of ``category``."""
        return self.read().filter(F.col("category") == category).drop("category")

    def feed(self, skip: int = 1) -> DataFrame:
        """Return the ranked leaderboard as dashboard chart rows, omitting the first ``skip``."""
        return chart_rows(self.lookup(LEADERBOARD_CATEGORY), skip)


def _encode(category: str, entries: Column) -> Column:
    content = F.to_json(F.map_from_entries(entries))
    return F.struct(F.lit(category).alias("category"), content.alias("content"))
