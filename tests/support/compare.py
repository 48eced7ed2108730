"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from subtide.catalog import load_sql_files
from tests.support.tables import ALL_TABLES

SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the export's tables registered as views."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def run_reference_sql(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL file against the export in DuckDB."""
    return connect(data_dir).sql(load_sql_files()[name])


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order.

    Floats may differ by `tolerance`, absolute or relative. Rows must be distinguishable by their non-float columns.
    """
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_indices = {
        index
        for row in actual + expected
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for index, value in enumerate(row)
            if index not in float_indices
        ]

    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row}, expected {expected_row}"


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    """Assert that `result_df` has the same schema and rows as the job's reference SQL result."""
    expected = run_reference_sql(name, data_dir)
    types = [str(dtype).lower() for dtype in expected.types]
    assert result_df.dtypes == [
        (column, SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, types)
    ]
    try:
        assert_same_rows(result_df.collect(), expected.fetchall())
    except AssertionError as error:
        error.add_note(f"for {name} on {data_dir}")
        raise


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict keyed by one column's value, or by a tuple for a composite key."""
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in df.collect()
    }


def index_by_customer(df: DataFrame) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id", verify_integrity=True).sort_index()
