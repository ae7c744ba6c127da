"""Builders for small test inputs. All names, addresses and numbers in the tests are synthetic."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crmflow.schemas import INPUT_SCHEMAS
from crmflow.sinks.tables import VersionedTable


def day(number: float | None) -> datetime | None:
    """Return the UTC timestamp for the given day of March 2024; out-of-range days roll over."""
    if number is None:
        return None
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=number - 1)


def record(
    key: str | None,
    version: float | None = 1,
    archived: bool | None = False,
    **properties: str,
) -> dict:
    """Build a record with ``updated_at`` set to ``day(version)``."""
    updated_at = None if version is None else day(version).isoformat()
    return {
        "id": key,
        "archived": archived,
        "updated_at": updated_at,
        "properties": properties,
    }


def make_page(
    number: int,
    records: Sequence[dict] = (),
    is_last: bool = False,
    account_id: int = 1,
    extract_id: str = "e1",
    **overrides: object,
) -> dict:
    """Build an API page whose pagination cursors link to the adjacent pages."""
    paging = None if is_last else {"next": {"after": f"c{number + 1}"}}
    return {
        "account_id": account_id,
        "extract_id": extract_id,
        "page_no": number,
        "after_cursor": f"c{number}" if number else None,
        "landed_at": day(1) + timedelta(minutes=number),
        "body": json.dumps({"results": list(records), "paging": paging}),
        **overrides,
    }


def make_extract(*pages: Sequence[dict], **overrides: object) -> list[dict]:
    """Build a complete extract with one page per list of records."""
    return [
        make_page(n, records, n == len(pages) - 1, **overrides)
        for n, records in enumerate(pages)
    ]


def deliveries(*records: dict, first_no: int = 1, received: float = 1) -> list[dict]:
    """Wrap the records as sequentially numbered deliveries for account 1."""
    return [
        {
            "delivery_no": delivery_no,
            "account_id": 1,
            "received_at": day(received),
            **payload,
        }
        for delivery_no, payload in enumerate(records, first_no)
    ]


def make_deal_row(
    key: str | None, version: float | None = 1, **overrides: object
) -> dict:
    """Build a staging or final table deal row with ``updated_at`` set to ``day(version)``."""
    return {"id": key, "updated_at": day(version), **overrides}


def staged(*rows: dict) -> list[dict]:
    """Add staging metadata to the rows: a sequential ``staged_no`` and a fixed ``loaded_at``."""
    return [
        {"staged_no": n, "loaded_at": day(31), **row} for n, row in enumerate(rows, 1)
    ]


def make_property_response(
    *entries: dict, object_type: str = "deals", number: int = 1, account: int = 1
) -> dict:
    """Build an API response containing the given property definitions."""
    return {
        "response_id": number,
        "account_id": account,
        "object_type": object_type,
        "fetched_at": day(1),
        "results": list(entries),
    }


def write_archives(input_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as a Parquet archive; omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def write_landing_file(input_dir: Path, input_name: str, rows: Iterable[dict]) -> str:
    """Write one JSON Lines file to an input's landing directory."""
    (input_dir / input_name).mkdir(parents=True, exist_ok=True)
    lines = [json.dumps(row, default=_as_text) + "\n" for row in rows]
    # Write then rename, so a running stream never sees a partially written file.
    temp_file = input_dir / f"{uuid.uuid4().hex}.json"
    temp_file.write_text("".join(lines))
    temp_file.rename(input_dir / input_name / temp_file.name)
    return str(input_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type))
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column's values as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def apply_to_texts(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each string and return a mapping from input to result."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_rows(df.withColumn("value", column_fn(df["text"]))))


def make_failing_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame whose last partition raises an error after the others are computed."""
    return spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('on purpose'), id) AS id"
    )


def list_published_files(spark: SparkSession, path: str) -> list[Path]:
    """List the data files visible to readers of a published table."""
    data_dirs = VersionedTable(spark, path).folders()
    return sorted(
        file for data_dir in data_dirs for file in Path(data_dir).rglob("part-*")
    )


def _as_text(value: object) -> str:
    return value.isoformat() if isinstance(value, datetime) else str(value)
