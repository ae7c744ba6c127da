"""Helpers for comparing a job's output with its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from crmflow.schemas import INPUT_SCHEMAS


def query_inputs(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet archives in a directory."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and with a tolerance for floats."""
    actual_table = _strip_timezones(actual.toArrow())
    expected_table = _strip_timezones(expected)
    assert _schema_signature(actual_table) == _schema_signature(expected_table)
    actual_rows = _sorted_rows(actual_table)
    expected_rows = _sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _strip_timezones(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
