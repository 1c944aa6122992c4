"""Helpers for normalizing and comparing results, and for querying the same tables in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txgate.sources.tables import SCHEMAS
from txgate.specification import with_shared_relations


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the shared relations and return its sorted rows."""
    return collect_sorted_rows(run_sql(data_dir, with_shared_relations(statement)))


def collect_sorted_rows(table: pa.Table | DataFrame, *column_names: str) -> list[tuple]:
    """Return sorted rows with naive UTC timestamps, optionally selecting DataFrame columns."""
    if isinstance(table, DataFrame):
        table = (table.select(*column_names) if column_names else table).toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def collect_sorted_values(df: DataFrame, column_name: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column_name)]


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the file scan, before filters. The plan must have no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
