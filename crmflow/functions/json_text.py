"""Convert between JSON strings and nested values."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from crmflow.functions.evaluation import with_column_no_pushdown
from crmflow.schemas import STRING, build_schema

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Use a random field name so that input data cannot spoof the envelope.
_SENTINEL_KEY = f"k{uuid.uuid4().hex}"


def try_parse_json(
    text: Column,
    schema: DataType,
    strict_types: bool = False,
    then: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Parse ``text``, returning null unless the entire string is valid JSON.

    The schema must be a struct, or a map of strings or arrays. A type mismatch nulls the field, or
    the whole value with ``strict_types``. The ``then`` callback transforms the parsed value and
    can reference it repeatedly without reparsing.

    Spark's parser stops after the first value and may return partial results for malformed JSON.
    The input is therefore wrapped in an array and followed by a sentinel, which is the second
    element only if the input is exactly one value.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":[]}}]}}')
    )
    is_struct = isinstance(schema, StructType)
    element_schema = (
        build_schema(schema, **{_SENTINEL_KEY: STRING}) if is_struct else schema
    )
    envelope_schema = build_schema(
        **{_SENTINEL_KEY: ArrayType(element_schema)}, misfit=STRING
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["misfit"].isNull()
        if not strict_types:
            is_valid = is_valid | isnotnull(F.try_parse_json(wrapped))
        value = get(parsed[_SENTINEL_KEY], 0)
        sentinel = get(parsed[_SENTINEL_KEY], 1)
        result = then(value.dropFields(_SENTINEL_KEY) if is_struct else value)
        return when(sentinel[_SENTINEL_KEY].isNotNull() & is_valid, result)

    return transform(
        array(from_json(wrapped, envelope_schema, _STANDARD_JSON)), unwrap
    )[0]


def with_parsed_json(
    df: DataFrame,
    name: str,
    json_column: str,
    schema: DataType,
    strict_types: bool = False,
) -> DataFrame:
    """Add column ``name`` by applying ``try_parse_json`` to ``json_column`` once per row."""
    return with_column_no_pushdown(
        df, name, try_parse_json(col(json_column), schema, strict_types)
    )


def array_entries(text: Column, name: str) -> Column:
    """Return the elements of a JSON object's array field ``name`` as JSON strings."""
    strings = from_json(text, f"{name} array<string>")[name]
    variants = from_json(text, f"{name} array<variant>")[name]

    # Parsing as array<string> preserves each element's raw JSON, but strings lose their quotes.
    def to_json_string(entry: Column, variant: Column) -> Column:
        quoted = when(schema_of_variant(variant) == "STRING", to_json(variant))
        return coalesce(quoted, entry, lit("null"))

    return zip_with(strings, coalesce(variants, array()), to_json_string)


def nested_to_json(value: Column | str, indent: bool = False) -> Column:
    """Serialize a map, struct or array to JSON, including null fields."""
    return to_json(
        value, {"ignoreNullFields": "false", "pretty": indent, "timeZone": "UTC"}
    )


def embedded_json(json_column: str) -> Column:
    """Parse JSON to a variant so writers nest it unquoted. Invalid JSON remains a string."""
    return coalesce(F.try_parse_json(json_column), col(json_column).cast("variant"))
