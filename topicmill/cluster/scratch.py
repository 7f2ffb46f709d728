"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
optimizer accurate size statistics. Each application uses its own subfolder, deleted on exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from topicmill.cluster.files import FileSystem, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_current_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame backed by it."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints an iterative job, retaining only the latest checkpoint.

    All checkpoints are written to the scratch scope that was active for the first one.
    """

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._parent: str | None = None
        self._latest: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint."""
        spark = rows.sparkSession
        self._parent = self._parent or _get_current_folder(spark)
        folder = _create_managed_folder(spark, self._parent, self._purpose)
        checkpoint_df = write_table(rows, f"{folder.path}/rows")
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpoint_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for long-running jobs."""
    folder = _create_managed_folder(spark, _get_current_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp folder."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(spark)


@lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession) -> str:
    folder = _create_managed_folder(spark, get_checkpoint_folder(spark), "topicmill")
    folder.remove_at_exit()
    return folder.path


def _create_managed_folder(
    spark: SparkSession, parent: str, prefix: str
) -> ManagedFolder:
    return ManagedFolder(FileSystem(spark, parent), parent, prefix)
