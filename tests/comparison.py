"""Assertions that compare rows in any order, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starsift.sources.tables import SCHEMAS

# Maps DuckDB type names to Spark type names for the types that the queries return.
_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string"}


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=True)
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        is_close = math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that ``actual`` and ``expected`` contain the same rows, ignoring order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, but {len(expected_rows)} were expected"
    for a, e in zip(actual_rows, expected_rows, strict=True):
        assert a == e or _values_match(a, e, tolerance), f"{a!r:.500} is not {e!r:.500}"


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return _TYPE_NAMES.get(duckdb_type, duckdb_type.lower())


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same schema and rows as the result of ``query`` in DuckDB."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        result = conn.sql(query)
        types = [_spark_type(str(dtype)) for dtype in result.types]
        assert actual.dtypes == list(zip(result.columns, types, strict=True))
        assert_rows(actual, result.fetchall())
