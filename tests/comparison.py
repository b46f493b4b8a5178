"""Run queries and their reference SQL, and compare the results as multisets of rows."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}


def run_concurrently(run_case: Callable, cases: Iterable) -> dict[object, Future]:
    """Run slow cases concurrently, since they mostly wait on small data. Failures are raised by ``Future.result()``."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(query)


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    expected_schema = list(zip(expected.columns, map(str, expected.types), strict=True))
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in actual_df.dtypes
    ] == expected_schema
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order. The floating-point tolerance is far smaller than any rounding step."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def index_by_key(df: DataFrame, *key_columns: str) -> dict:
    rows = df.collect()
    rows_by_key = {
        (
            tuple(row[name] for name in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not a key"
    return rows_by_key


def _to_tuples(rows) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_values, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-8) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
