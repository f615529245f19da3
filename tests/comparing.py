"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable
from datetime import datetime
from importlib import import_module
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlake.plans.catalog import Plan


def collect_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    table = df if isinstance(df, pa.Table) else df.select(*columns or "*").toArrow()
    return in_order(zip(*[map(_plain, column.to_pylist()) for column in table.columns]))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by a null-safe key that ignores small floating-point differences."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(rows, key=sort_key)


def query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def expected_sql(plan: Plan) -> str | None:
    """Return a plan's reference SQL from its sibling ``_sql`` module, if there is any."""
    try:
        return getattr(
            import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
        )
    except ModuleNotFoundError:
        return None


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = df.toArrow()
    assert _columns(actual) == _columns(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order."""
    for actual_row, expected_row in zip(in_order(actual), in_order(expected)):
        assert all(
            map(_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _plain(value: Any) -> Any:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
