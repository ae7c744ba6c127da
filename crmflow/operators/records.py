"""Filters and projections of CRM records."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode, isnotnull, lit, map_filter

from crmflow.functions.coerce import coerce_timestamp
from crmflow.functions.evaluation import with_column_no_pushdown
from crmflow.functions.json_text import embedded_json
from crmflow.schemas import RECORD_SCHEMA, RECORD_JSON_FIELDS, RECORD_TIMESTAMP_FIELDS

SNAPSHOT_FIELDS = tuple(
    name for name in RECORD_SCHEMA.names if name not in ("created_at", "updated_at")
)


def is_active(archived: Column | str = "archived") -> Column:
    """Return whether a record is active. A null ``archived`` flag counts as active."""
    return ~coalesce(archived, lit(False))


def filter_active(records: DataFrame) -> DataFrame:
    """Filter out archived records."""
    return records.filter(is_active())


def filter_keyed(records: DataFrame) -> DataFrame:
    """Filter out records with a null ``id``."""
    return records.filter(isnotnull("id"))


def filter_versioned(records: DataFrame) -> DataFrame:
    """Filter out records with a null ``id`` or ``updated_at``."""
    return filter_keyed(records).filter(isnotnull("updated_at"))


def tag_object_type(df: DataFrame, object_type: str) -> DataFrame:
    """Add a constant ``object_type`` column, such as contacts or deals."""
    return df.withColumn("object_type", lit(object_type))


def parse_timestamps(
    records: DataFrame, columns: Sequence[str] = RECORD_TIMESTAMP_FIELDS
) -> DataFrame:
    """Parse the given string columns as timestamps."""
    return records.withColumns(
        {name: coerce_timestamp(records[name]) for name in columns}
    )


def parse_versioned_records(records: DataFrame) -> DataFrame:
    """Parse ``updated_at`` and keep the records that have an ``id`` and a valid timestamp."""
    version = coerce_timestamp(records["updated_at"])
    return filter_versioned(with_column_no_pushdown(records, "updated_at", version))


def select_properties(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep only the named keys in the ``properties`` map."""
    selected = map_filter("properties", lambda key, _: key.isin(*names))
    return records.withColumn("properties", selected)


def promote_properties(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract the named properties into top-level string columns, null where missing."""
    properties = records["properties"]
    return records.withColumns({name: properties[name] for name in names})


def explode_properties(records: DataFrame, *keep: str) -> DataFrame:
    """Explode ``properties`` into ``property_name`` and ``value`` rows with the ``keep`` columns."""
    return records.select(*keep, explode("properties").alias("property_name", "value"))


def project_envelope(records: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, followed by the ``RECORD_SCHEMA`` fields."""
    return records.select(*keep, *RECORD_SCHEMA.names)


def nest_json_fields(records: DataFrame) -> DataFrame:
    """Prepare JSON string fields to be written as nested JSON objects."""
    return records.withColumns(
        {name: embedded_json(name) for name in RECORD_JSON_FIELDS}
    )


def project_snapshot(records: DataFrame, *keep: str) -> DataFrame:
    """Select ``keep``, then all record fields except ``created_at`` and ``updated_at``."""
    return nest_json_fields(records).select(*keep, *SNAPSHOT_FIELDS)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
