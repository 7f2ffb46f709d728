"""Apply vectorized functions to documents in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

Columns = Mapping[str, pa.Array | np.ndarray | list]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of ``text``."""
    for batch in filter(len, batches):
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def make_batch_builder(schema: str | StructType) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts named columns to an Arrow batch matching a Spark schema."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            _to_arrow_array(columns[field.name], field.type) for field in arrow_schema
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and return the resulting rows."""
    build_batch = make_batch_builder(schema)
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        renamed = (batch.rename_columns(column_names) for batch in batches)
        return (
            build_batch(func(chunk)) for chunk in iter_text_chunks(renamed, chunk_bytes)
        )

    # Use positional names because mapInArrow does not support dots in column names.
    return df.toDF(*(f"_{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def with_computed_columns(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], computed_ddl: str
) -> DataFrame:
    """Add the columns computed by ``func`` to ``df``, replacing any with the same name."""
    computed_schema = StructType.fromDDL(computed_ddl)
    passthrough_schema = df.drop(*computed_schema.names).schema
    passthrough_columns = passthrough_schema.names

    def add_columns(chunk: pa.RecordBatch) -> Columns:
        return {**{name: chunk[name] for name in passthrough_columns}, **func(chunk)}

    return map_text_chunks(
        df, add_columns, StructType([*passthrough_schema, *computed_schema])
    )


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
