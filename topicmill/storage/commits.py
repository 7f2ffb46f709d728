"""Atomic commits of numbered directories.

Output is written to a hidden staging directory and renamed on completion, as Spark does for its
own streaming checkpoints. Readers never see partial writes, an interrupted job leaves the previous
state intact, and a replayed batch is detected because its id is already committed.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Container, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicmill.cluster.files import FileSystem, ManagedFolder, read_parquet


class CommitLog:
    """A log of commits, each stored as a directory ``<root>/<label>=<commit_id>``."""

    grace_seconds: float = 5 * 60

    def __init__(self, spark: SparkSession, root: str, label: str):
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self._prefix = f"{label}="
        self._made: dict[int, ManagedFolder] = {}
        self._retired: deque[tuple[float, ManagedFolder]] = deque()

    def __contains__(self, commit_id: int) -> bool:
        return self.files.exists(self.path(commit_id))

    def path(self, commit_id: int) -> str:
        return f"{self.root}/{self._prefix}{commit_id}"

    def numbers(self, before: int | None = None) -> list[int]:
        """List commit ids in ascending order, optionally only those below ``before``."""
        names = [
            name
            for name in self.files.names(self.root)
            if name.startswith(self._prefix)
        ]
        commit_ids = sorted(int(name.removeprefix(self._prefix)) for name in names)
        return [
            commit_id
            for commit_id in commit_ids
            if before is None or commit_id < before
        ]

    def latest(self, before: int | None = None) -> int | None:
        return max(self.numbers(before), default=None)

    def next_number(self) -> int:
        return (self.latest() or 0) + 1

    @contextmanager
    def commit(self, commit_id: int) -> Iterator[str]:
        """Yield an empty staging directory and commit it as ``commit_id`` if the block succeeds."""
        staging = ManagedFolder(self.files, self.root, "_staging")
        try:
            yield staging.path
            staging.rename(self.path(commit_id))
        except BaseException:
            staging.remove()
            raise
        self._made[commit_id] = staging

    def retire(self, keep: Container[int]) -> None:
        """Mark commits not in ``keep`` for deletion. Only this instance's own commits are affected.

        A later call deletes them once ``grace_seconds`` have passed, so active readers can finish.
        """
        now = time.monotonic()
        for commit_id in [
            commit_id for commit_id in self._made if commit_id not in keep
        ]:
            self._retired.append((now + self.grace_seconds, self._made.pop(commit_id)))
        while self._retired and self._retired[0][0] <= now:
            self._retired.popleft()[1].remove()


class BatchTable:
    """A Parquet table partitioned by ``batch_id``, in which each batch is written at most once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.commits = CommitLog(spark, path, "batch_id")

    def __contains__(self, batch_id: int) -> bool:
        return batch_id in self.commits

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` using the table's schema, unless ``batch_id`` is already committed."""
        if batch_id not in self:
            with self.commits.commit(batch_id) as staging_dir:
                df.to(StructType.fromDDL(self.schema)).write.parquet(
                    staging_dir, mode="append"
                )

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return read_parquet(self.spark, self.schema, [self.commits.path(batch_id)])

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or return an empty DataFrame if there is none."""
        paths = [
            self.commits.path(batch_id)
            for batch_id in self.commits.numbers(before)[-1:]
        ]
        return read_parquet(self.spark, self.schema, paths)

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` partition column."""
        paths = (
            [self.commits.root] if self.commits.files.exists(self.commits.root) else []
        )
        return read_parquet(self.spark, f"{self.schema}, batch_id bigint", paths)

    def follow(self) -> DataFrame:
        """Read all batches as a stream, picking up each one as soon as it is committed."""
        self.commits.files.make_folder(self.commits.root)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.commits.root)
