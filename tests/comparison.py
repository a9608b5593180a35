"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet input in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as tuples."""
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_results_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only doubles use a tolerance."""
    actual = actual_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_column = actual[field.name]
        expected_column = expected[field.name]
        if field.type == pa.float64():
            assert actual_column.to_pylist() == pytest.approx(
                expected_column.to_pylist(), rel=1e-8, abs=1e-8
            ), field.name
        elif not actual_column.equals(expected_column):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            pytest.fail(
                "got {}\nexpected {}".format(
                    *next(pair for pair in row_pairs if pair[0] != pair[1])
                )
            )
