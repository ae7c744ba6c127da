"""Schemas for the input, staging and final tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
# Amounts are decimals so that sums are deterministic regardless of partitioning.
DECIMAL = DecimalType(38, 6)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# An API deal or contact. Timestamps stay strings so a malformed one cannot break page parsing.
RECORD_SCHEMA = build_schema(
    archived=BOOLEAN,
    archived_at=STRING,
    associations=STRING,
    created_at=STRING,
    id=STRING,
    object_write_trace_id=STRING,
    properties=MapType(STRING, STRING),
    properties_with_history=STRING,
    updated_at=STRING,
)
RECORD_TIMESTAMP_FIELDS = ("archived_at", "created_at", "updated_at")
RECORD_JSON_FIELDS = ("associations", "properties_with_history")


def prune_record_schema(*fields: str, properties: Sequence[str] = ()) -> StructType:
    """Return a record schema with only ``archived`` and the given fields and properties.

    The JSON parser skips fields that are not in the schema, so jobs request only what they need.
    """
    pruned_schema = StructType([RECORD_SCHEMA[name] for name in ("archived", *fields)])
    if not properties:
        return pruned_schema
    return build_schema(
        pruned_schema, properties=build_schema(**dict.fromkeys(properties, STRING))
    )


# CRM names of the properties that are flattened into top-level columns.
CONTACT_PROPERTIES = (
    "firstname",
    "lastname",
    "email",
    "phone",
    "company",
    "hs_marketable_status",
)
DEAL_PROPERTIES = (
    "amount",
    "closedate",
    "createdate",
    "days_to_close",
    "dealname",
    "dealstage",
    "dealtype",
    "description",
    "hs_lastmodifieddate",
    "hs_object_id",
    "pipeline",
)

# Types of the non-string staging columns.
_STAGED_TYPES = {
    "archived": BOOLEAN,
    "archived_at": TIMESTAMP,
    "created_at": TIMESTAMP,
    "updated_at": TIMESTAMP,
    "amount": DECIMAL,
    "createdate": TIMESTAMP,
}


def _build_staged_schema(*column_names: str) -> StructType:
    return build_schema(
        **{name: _STAGED_TYPES.get(name, STRING) for name in column_names}
    )


STAGED_DEAL_SCHEMA = _build_staged_schema(*RECORD_SCHEMA.names, *DEAL_PROPERTIES)
STAGED_CONTACT_SCHEMA = _build_staged_schema(*RECORD_SCHEMA.names, *CONTACT_PROPERTIES)
FINAL_DEAL_SCHEMA = _build_staged_schema(
    "id", "dealname", "amount", "pipeline", "updated_at"
)
FINAL_CONTACT_SCHEMA = build_schema(
    build_schema(id=STRING, account_id=LONG),
    _build_staged_schema(*CONTACT_PROPERTIES, "updated_at"),
)

# Source lineage of a staged row; each load populates the columns that apply to its source.
# Sorting by these columns, in this order, gives the arrival order within a load.
LINEAGE_SCHEMA = build_schema(
    delivery_no=LONG,
    document_id=LONG,
    extract_id=STRING,
    account_id=LONG,
    page_no=LONG,
    pos=INT,
)

_LOAD_METADATA_SCHEMA = build_schema(staged_no=LONG, loaded_at=TIMESTAMP)
DEAL_STAGING_TABLE_SCHEMA = build_schema(
    _LOAD_METADATA_SCHEMA, LINEAGE_SCHEMA, STAGED_DEAL_SCHEMA
)
CONTACT_STAGING_TABLE_SCHEMA = build_schema(
    _LOAD_METADATA_SCHEMA, LINEAGE_SCHEMA, STAGED_CONTACT_SCHEMA
)

PAGE_SCHEMA = build_schema(
    account_id=LONG,
    extract_id=STRING,
    page_no=LONG,
    after_cursor=STRING,
    landed_at=TIMESTAMP,
    body=STRING,
)
DELIVERY_SCHEMA = build_schema(
    build_schema(delivery_no=LONG, account_id=LONG, received_at=TIMESTAMP),
    RECORD_SCHEMA,
)
DOCUMENT_SCHEMA = build_schema(document_id=LONG, saved_at=TIMESTAMP, content=STRING)

# A property definition as returned by the API.
PROPERTY_DEFINITION_SCHEMA = build_schema(
    referenced_object_type=STRING,
    name=STRING,
    label=STRING,
    type=STRING,
    display_order=INT,
    field_type=STRING,
    group_name=STRING,
    description=STRING,
    hidden=BOOLEAN,
    form_field=BOOLEAN,
    calculated=BOOLEAN,
    calculation_formula=STRING,
    has_unique_value=BOOLEAN,
    created_at=STRING,
    created_user_id=STRING,
    updated_at=STRING,
    updated_user_id=STRING,
    options=ArrayType(
        build_schema(label=STRING, value=STRING, display_order=INT, hidden=BOOLEAN)
    ),
    external_options=BOOLEAN,
    vendor_defined=BOOLEAN,
    modification_metadata=build_schema(archivable=BOOLEAN, read_only_value=BOOLEAN),
    archived=BOOLEAN,
    archived_at=STRING,
    show_currency_symbol=BOOLEAN,
)
PROPERTY_RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    account_id=LONG,
    object_type=STRING,
    fetched_at=TIMESTAMP,
    results=ArrayType(PROPERTY_DEFINITION_SCHEMA),
)
CUSTOM_OBJECT_SCHEMA = build_schema(object_type_id=STRING, account_id=LONG, name=STRING)

INPUT_SCHEMAS = {
    "contact_pages": PAGE_SCHEMA,
    "deal_pages": PAGE_SCHEMA,
    "contact_updates": DELIVERY_SCHEMA,
    "deal_updates": DELIVERY_SCHEMA,
    "deal_documents": DOCUMENT_SCHEMA,
    "deals_staging": build_schema(_LOAD_METADATA_SCHEMA, STAGED_DEAL_SCHEMA),
    "deals_final": FINAL_DEAL_SCHEMA,
    "property_responses": PROPERTY_RESPONSE_SCHEMA,
    "custom_schemas": CUSTOM_OBJECT_SCHEMA,
}
