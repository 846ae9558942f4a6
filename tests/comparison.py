"""Compare a DataFrame with the result of a DuckDB query over the same exports."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def connect_duckdb(exports_dir: str | Path):
    """Return a DuckDB connection with a view for each Parquet export in ``exports_dir``."""
    connection = duckdb.connect()
    for export in Path(exports_dir).glob("*.parquet"):
        files = export / "*.parquet" if export.is_dir() else export
        connection.execute(
            f"CREATE VIEW {export.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    result_df: DataFrame, exports_dir: str | Path, query: str
) -> None:
    """Assert that schema and rows match, ignoring row order. Only floats use a tolerance."""
    connection = connect_duckdb(exports_dir)
    expected_schema = connection.sql(f"DESCRIBE {query}").fetchall()
    assert result_df.dtypes == [
        (row[0], DUCKDB_TYPES.get(row[1], row[1].lower())) for row in expected_schema
    ]

    actual = sorted(map(tuple, result_df.collect()), key=_row_sort_key)
    expected = sorted(connection.sql(query).fetchall(), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _row_sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.3e}" if isinstance(value, float) else value for value in row]
    )


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
