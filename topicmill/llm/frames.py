"""Shared DataFrame helpers for document keys, passthrough columns and materialization."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.cluster.scratch import new_scratch_path, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be several megabytes, so the writer must check its buffer size from the first row.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # Splitting on a single character avoids a regex split and is twice as fast.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Convert documents to ``key``, ``text`` (empty if null) and a struct of the ``other`` columns.

    The key sorts by ``doc_id``, is never null, and distinguishes different texts with the same id.
    """
    text = text_or_empty()
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.hash(text).alias("text_hash")
    )
    passthrough = F.struct(*(quoted_col(name) for name in docs.drop("text").columns))
    return docs.select(
        key.alias("key"),
        text,
        passthrough.alias("other"),
        F.isnull("text").alias("null"),
    )


def from_keyed_documents(
    rows: DataFrame, original: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Restore the columns of ``original`` and append ``extra_cols``, replacing any of the same name."""
    text = F.when(~F.col("null"), F.col("text"))
    names = (
        original.drop(*rows.select(*extra_cols).columns).columns
        if extra_cols
        else original.columns
    )
    restored_cols = (
        (text if name.lower() == "text" else F.col("other")[name]).alias(name)
        for name in names
    )
    return rows.select(*restored_cols, *extra_cols)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def write_and_clean_shuffle(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a table and delete its upstream shuffle files to keep peak disk usage low."""
    spark = rows.sparkSession
    with configured(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.options(**_TABLE_OPTIONS | options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory so they survive executor loss."""
    return write_and_clean_shuffle(
        rows, new_scratch_path(rows.sparkSession, purpose), **options
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, purpose)
    with scratch_scope(spark):
        return write_and_clean_shuffle(compute(), path)


def sample_labels(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Hash-sample up to ``max_labels`` labels for documents in ``docs``, with a broadcast hint."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return F.broadcast(
        materialize(
            matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels), "sample"
        )
    )
