"""Row numbering and top-N helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.cluster.scratch import materialize

Order = Sequence[Column | str]

SINGLE_TASK_SORT_ROWS = 1_000_000


def with_group_rank(
    df: DataFrame, group_by: Order, order_by: Order, rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number per group. Use for bounded groups, such as one row per topic."""
    row_num = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_num.cast("bigint"))


def top_n_per_group(
    df: DataFrame, group_by: Order, order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank. Safe for groups of any size.

    Filtering on the row number before casting it lets Spark limit each group to ``n`` rows before
    the shuffle.
    """
    row_num = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_num).filter(F.col(rank_col) <= n)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def top_n(
    df: DataFrame, order_by: Order, n: int, rank_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows with their rank."""
    return with_group_rank(df.orderBy(*order_by).limit(n), [], order_by, rank_col)


def with_global_row_number(
    df: DataFrame,
    n_rows: int,
    order_by: Order,
    rank_col: str = "position",
    one_task_rows: int = SINGLE_TASK_SORT_ROWS,
) -> DataFrame:
    """Add a global 1-based row number to a DataFrame of ``n_rows`` rows.

    Inputs larger than ``one_task_rows`` are range-partitioned, and each partition's row numbers are
    offset by the total row count of the preceding partitions.
    """
    if n_rows <= one_task_rows:
        return top_n(df, order_by, n_rows, rank_col)

    n_partitions = n_rows // one_task_rows + 1
    partitioned = materialize(df, "unsorted").repartitionByRange(
        n_partitions, *order_by
    )
    ranges = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    partition_offsets = (
        ranges.groupBy("_range").count().select("_range", offset.alias("_start"))
    )
    return (
        with_group_rank(ranges, ["_range"], order_by, rank_col)
        .join(partition_offsets, "_range")
        .withColumn(rank_col, F.col(rank_col) + F.col("_start"))
        .drop("_range", "_start")
    )


def argmax_by_count(value_col: str, count_col: str) -> Column:
    """Aggregate to the ``value_col`` with the largest ``count_col``; ties use the lowest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))
