"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.sources.tables import SCHEMAS


def get_data_folder(name: str) -> str:
    """Return the path of the named Parquet export folder under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the exports in `folder`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` and the SQL result have the same columns, types and rows, in any order.

    Floats are compared with a small tolerance.
    """
    actual = _normalize_table(df.toArrow())
    expected = _normalize_table(run_sql(folder, sql))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, (left, right) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(left, right), [
                    table.slice(index, 1).to_pylist() for table in (actual, expected)
                ]


def _normalize_table(table: pa.Table) -> pa.Table:
    names = sorted(
        table.column_names,
        key=lambda name: (pa.types.is_floating(table[name].type), name),
    )
    columns = {
        name: (
            table[name].cast(pa.timestamp("us"))
            if pa.types.is_timestamp(table[name].type)
            else table[name]
        )
        for name in names
    }
    return pa.table(columns).sort_by([(name, "ascending") for name in names])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
