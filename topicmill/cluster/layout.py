"""Helpers for partitioning, parallelism and data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_DIRECT_REPLICAS = 32


def cores(spark: SparkSession) -> int:
    """Return the cluster's default parallelism (the number of concurrent tasks)."""
    return spark.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, such as a small or gzipped input.

    Inputs with enough partitions are not shuffled. Pass only a plain scan: getting the
    partition count of a plan with shuffles would execute them.
    """
    min_partitions = cores(df.sparkSession)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def compute_task_count(
    spark: SparkSession, total_work: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count that keeps each task's workload within ``max_per_task``.

    Uses as many cores as can each be given at least ``min_per_task``.
    """
    return max(
        1,
        min(cores(spark), total_work // min_per_task),
        math.ceil(total_work / max_per_task),
    )


def repartition_by_index(rows: DataFrame, index_col: str, n_values: int) -> DataFrame:
    """Use ``index_col`` as the partition ID, since hashing a low-cardinality key causes skew."""
    return rows.repartitionById(
        min(n_values, _get_max_tasks(rows.sparkSession)), index_col
    )


def lookup(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``fact_df``, which may be skewed on the join key, to a lookup table of any size.

    Adaptive query execution broadcasts a small lookup table and otherwise splits the skewed
    partitions of ``fact_df``. Splitting requires both join inputs to come directly from a shuffle.
    A table just aggregated by the join key does not, so the rebalance hint adds that shuffle.
    """
    return fact_df.join(lookup_df.hint("rebalance"), on, how)


def fan_out(
    rows: DataFrame, demands: DataFrame, on: str, number: str, n_numbers: int
) -> DataFrame:
    """Join ``rows`` to ``demands``, whose rows for each join key differ only in column ``number``.

    In a plain join, one task produces every replica of a row, however small its input is. For
    large ``n_numbers``, each row is first replicated once for each of about sqrt(``n_numbers``)
    groups. These replicas are then shuffled and exploded by downstream tasks.
    """
    if n_numbers <= _MAX_DIRECT_REPLICAS:
        return rows.join(demands, on)
    n_groups = math.isqrt(n_numbers)
    grouped = demands.groupBy(on, (F.col(number) % n_groups).alias("_group"))
    replicas_df = rows.join(grouped.agg(F.collect_list(number).alias(number)), on)
    replicas_df = replicas_df.repartition(
        min(n_numbers, _get_max_tasks(rows.sparkSession)), on, "_group"
    )
    return replicas_df.withColumn(number, F.explode(number)).drop("_group")


def replicate(rows: DataFrame, number: str, n_numbers: int) -> DataFrame:
    """Replicate each row ``n_numbers`` times, with a zero-based index in column ``number``.

    Large replication factors are handled in two stages, as in ``fan_out``.
    """
    if n_numbers <= _MAX_DIRECT_REPLICAS:
        return rows.withColumn(number, F.expr(f"explode(sequence(0, {n_numbers - 1}))"))
    n_groups = math.isqrt(n_numbers)
    replicas_df = repartition_by_index(
        replicate(rows, number, n_groups), number, n_groups
    )
    replica_indices = F.sequence(number, F.lit(n_numbers - 1), F.lit(n_groups))
    return replicas_df.withColumn(number, F.explode(replica_indices))


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _get_max_tasks(spark: SparkSession) -> int:
    return max(4 * cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
