"""Test helpers for inspecting query results and plans, and comparing results against reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def sort_rows(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return arrow_to_sorted_rows(df.toArrow())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `df` matches the SQL result's columns, types and rows, comparing floats with a tolerance."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        arrow_to_sorted_rows(actual), arrow_to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _approx_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found == expected
