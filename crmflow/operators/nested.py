"""Parse the nested JSON fields of deal records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, posexplode
from pyspark.sql.types import ArrayType, MapType

from crmflow.functions.json_text import with_parsed_json
from crmflow.schemas import STRING, build_schema

_ASSOCIATIONS_SCHEMA = build_schema(
    contacts=build_schema(results=ArrayType(build_schema(id=STRING, type=STRING)))
)
_HISTORY_SCHEMA = MapType(
    STRING, ArrayType(build_schema(value=STRING, timestamp=STRING, source_type=STRING))
)


def with_contact_links(deals: DataFrame) -> DataFrame:
    """Add ``links``: each linked contact's ``id`` and ``type``, or null without valid JSON."""
    parsed = with_parsed_json(deals, "links", "associations", _ASSOCIATIONS_SCHEMA)
    return parsed.withColumn("links", col("links.contacts.results"))


def explode_history(records: DataFrame, *keep: str) -> DataFrame:
    """Explode property history into one row per value, with its index ``pos`` (newest first)."""
    with_history = records.filter(isnotnull("properties_with_history"))
    return (
        with_parsed_json(
            with_history,
            "history",
            "properties_with_history",
            _HISTORY_SCHEMA,
            strict_types=True,
        )
        .select(*keep, explode("history").alias("property_name", "entries"))
        .select(*keep, "property_name", posexplode("entries").alias("pos", "entry"))
        .select(*keep, "property_name", "pos", "entry.*")
    )
