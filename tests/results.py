"""Helpers for running reference SQL in DuckDB and comparing results as multisets."""

import math
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.definitions import build_definition_sql
from tests.builders import TABLE_SCHEMAS


def run_reference_query(
    data_dir: str, name: str, select: str = "*", clauses: str = ""
) -> pa.Table:
    """Run the named SQL definition on `data_dir`, with an optional select list and clauses."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(
            f"SELECT {select} FROM ({build_definition_sql(name)}) {clauses}"
        ).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in a deterministic order, with timestamps as microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so rounding error has little effect on the order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=1e-12
            )
        return left == right

    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"{left} instead of {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_reference(
    actual: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    """Assert that column names, types and rows match those of the named reference query."""

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_reference_query(data_dir, name)
    assert get_schema(result) == get_schema(
        expected
    ), f"{get_schema(result)} instead of {get_schema(expected)}"
    assert_rows_equal(result, collect_sorted_rows(expected))
