"""Helpers for comparing results with each other and with DuckDB reference queries."""

import math
from collections import Counter
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.collect()))


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalise_types(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and `large_string` columns to `string`."""

    def normalise_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return pa.string() if pa.types.is_large_string(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, normalise_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        rounded_floats = [f"{value:.6g}" for value in row if isinstance(value, float)]
        return [
            repr(value) for value in row if not isinstance(value, float)
        ], rounded_floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def find_first_difference(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first schema or row mismatch, or return None if the tables match."""
    actual = _normalise_types(actual)
    expected = _normalise_types(expected)
    if actual.schema != expected.schema:
        return f"columns\n{actual.schema}\ninstead of\n{expected.schema}"
    for actual_row, expected_row in zip_longest(
        _sorted_rows(actual), _sorted_rows(expected)
    ):
        if (
            actual_row is None
            or expected_row is None
            or not all(map(_same, actual_row, expected_row))
        ):
            return f"{actual_row} instead of {expected_row}; {actual.num_rows} rows for {expected.num_rows}"
    return None
