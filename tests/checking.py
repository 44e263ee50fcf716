"""Helpers for comparing query results in tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.plans.dataset import TABLES, table_path
from millwatch.plans.statements import build_statement


def run_reference_sql(
    query_name: str, data_dir: str, **overrides: pa.Table
) -> pa.Table:
    """Run a query's reference SQL in DuckDB, optionally overriding input tables."""
    with duckdb.connect() as conn:
        for table in TABLES:
            if table in overrides:
                conn.register(table, overrides[table])
            else:
                conn.read_parquet(table_path(data_dir, table)).create_view(table)
        return conn.sql(build_statement(query_name)).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    table = actual.toArrow()
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_tuples(table), to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-8."""
    actual_rows = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, (int, float)):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-8, abs_tol=1e-8)
    return ours == theirs


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
