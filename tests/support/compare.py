"""Compare tables regardless of row order, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from mailsift.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for found, wanted in zip(actual_rows, expected_rows):
        assert len(found) == len(wanted) and all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(found: object, wanted: object) -> bool:
    if not (isinstance(found, float) and isinstance(wanted, float)):
        return found == wanted
    # Products of floats can be tiny, in which case only a relative tolerance is meaningful.
    both_near_zero = 0 <= min(found, wanted) and max(found, wanted) < 1e-6
    return math.isclose(
        found, wanted, rel_tol=1e-10, abs_tol=0 if both_near_zero else 1e-10
    )
