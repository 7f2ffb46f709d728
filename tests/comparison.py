"""Helpers for building small DataFrames and comparing results with DuckDB or expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.sources.tables import SCHEMAS

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows given as tuples or dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and in-memory rows."""
    return spark.createDataFrame(arrow_table(schema, rows))


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], within: float = 1e-12
):
    """Assert that the rows match in any order, within a floating-point tolerance."""
    actual = rows_of(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, within)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str):
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = run_duckdb_query(sql, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result, rows_of(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that Spark will run, or has run, for a DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame):
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = get_physical_plan(df)
    violations = [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not violations, f"the plan has {violations}"


def assert_scalable_writes() -> AbstractContextManager:
    """Check the plan of every DataFrame written within the context, including intermediate ones."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame):
        assert_scalable_plan(df)
        original_init(writer, df)

    return patch.object(DataFrameWriter, "__init__", init_with_plan_check)


@contextmanager
def written_tables() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written within the context, including intermediate ones."""
    original_init = DataFrameWriter.__init__
    written_dfs = []

    def init_with_capture(writer: DataFrameWriter, df: DataFrame):
        written_dfs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", init_with_capture):
        yield written_dfs


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for every selected test that uses the requesting fixture.

    Job scheduling dominates query time on small tables, so concurrency gives a large speedup.
    Yields a dict of futures keyed by test name, from which each test reads its own result.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            item.name: pool.submit(check, **item.callspec.params)
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        }
        pool.shutdown(cancel_futures=True)


def _values_match(a: object, b: object, within: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=within)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]
