"""Compare Spark and DuckDB results, ignoring row order and allowing a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstrata.expected_sql import expected_sql

EXPORT_TABLES = (
    "click_topic",
    "order_topic",
    "bronze_clickstream",
    "bronze_order_events",
    "order_snapshots",
    "consumer_offsets",
)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXPORT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that `result` matches the named reference query, and return the row count."""
    expected = run_duckdb_query(expected_sql(query_name), data_dir)
    assert_same_rows(result.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for found, wanted in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_is_close, found, wanted)), f"{found} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_double = [pa.types.is_floating(field.type) for field in table.schema]
    indices_doubles_last = sorted(range(len(is_double)), key=is_double.__getitem__)
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        tuples,
        key=lambda row: [_sort_key(row[index]) for index in indices_doubles_last],
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return ()
    if isinstance(value, dict):
        value = list(value.values())
    return ([_sort_key(item) for item in value] if isinstance(value, list) else value,)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
