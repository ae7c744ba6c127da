"""Conform DataFrames to a target schema without dropping rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructType,
)

from crmflow.functions.coerce import coerce_boolean, coerce_number, coerce_timestamp
from crmflow.functions.dates import to_day
from crmflow.functions.json_text import nested_to_json
from crmflow.operators.records import promote_properties
from crmflow.schemas import BOOLEAN, LINEAGE_SCHEMA, RECORD_SCHEMA, STRING, TIMESTAMP


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field of ``schema`` that is missing from ``df``."""
    existing_cols = set(df.columns)
    missing = [field for field in schema if field.name not in existing_cols]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def conform(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns unchanged, then the ``schema`` columns cast to their types.

    Unparseable strings become null. Nested values cast to string are serialised as JSON.
    """
    df = add_missing_columns(df, schema)
    typed_cols = [
        (
            field.name
            if df.schema[field.name].dataType == field.dataType
            else convert(df[field.name], df.schema[field.name].dataType, field.dataType)
        )
        for field in schema
    ]
    return df.select(*keep, *typed_cols).toDF(*keep, *schema.names)


def conform_records(
    records: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract the schema's business columns from ``properties``, then apply ``conform``."""
    if "properties" in records.columns:
        reserved = {*records.columns, *RECORD_SCHEMA.names, *LINEAGE_SCHEMA.names}
        records = promote_properties(
            records, [name for name in schema.names if name not in reserved]
        )
    return conform(records, schema, keep)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column to ``target_type`` using the coercion rules of ``conform``."""
    if source_type == STRING:
        if isinstance(target_type, NumericType):
            return coerce_number(value, target_type)
        if isinstance(target_type, DateType):
            return to_day(coerce_timestamp(value))
        if target_type == TIMESTAMP:
            return coerce_timestamp(value)
        if target_type == BOOLEAN:
            return coerce_boolean(value)
    if target_type == STRING and isinstance(
        source_type, ArrayType | MapType | StructType
    ):
        return nested_to_json(value)
    return value.try_cast(target_type)
