"""Validate current records against their account's property catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from crmflow.functions.coerce import coerce_boolean, coerce_number, coerce_timestamp
from crmflow.functions.text import is_blank
from crmflow.operators.joins import lookup_join
from crmflow.operators.records import explode_properties, union_by_name
from crmflow.scratch import materialize, resolve_output_dir
from crmflow.sinks.tables import publish
from crmflow.sources.definitions import (
    OBJECT_KEY,
    deduplicate_definitions,
    read_latest_responses,
    scan_property_definitions,
)
from crmflow.sources.feeds import FEED_INPUTS, read_current_records
from crmflow.sources.inputs import Inputs

_PROPERTY_KEY = (*OBJECT_KEY, "property_name")
_MIN_READABLE_SHARE = 0.95


def property_usage(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Report the fill rate of each property, including unused and undefined properties."""
    exploded_property = posexplode_outer("properties").alias(
        "pos", "property_name", "value"
    )
    # Count each record on its first property to get record and value counts in a single pass.
    property_values = (
        _read_current_contacts_and_deals(spark, input_dir)
        .select(*OBJECT_KEY, exploded_property)
        .withColumn("starts_record", zeroifnull("pos") == 0)
    )
    definitions = read_latest_responses(
        spark, input_dir, *FEED_INPUTS, attributes=["name"]
    ).select(
        *OBJECT_KEY,
        explode("results.name").alias("property_name"),
        lit(True).alias("defines"),
    )
    usage = materialize(
        union_by_name([property_values, definitions])
        .groupBy(*_PROPERTY_KEY)
        .agg(
            (count("defines") > 0).alias("is_defined"),
            count_if(~is_blank("value")).alias("filled"),
            count_if("starts_record").alias("records_started"),
        )
    )
    record_counts = usage.groupBy(*OBJECT_KEY).agg(
        F.sum("records_started").alias("record_count")
    )
    return lookup_join(
        usage.filter(isnotnull("property_name")), record_counts, OBJECT_KEY
    ).select(
        *_PROPERTY_KEY,
        "is_defined",
        zeroifnull("record_count").alias("record_count"),
        "filled",
        try_divide("filled", "record_count").alias("fill_rate"),
    )


def type_values_by_catalog(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Cast each non-empty property of the current deals to its declared type and validate it.

    Writes ``typed_deal_values`` in long format, one row per deal and property, so custom properties
    need no dedicated columns. ``valid`` is null for a property without a declared type.
    """
    deals = read_current_records(spark, input_dir, "deals")
    values = explode_properties(deals, "account_id", "id").filter("value != ''")
    responses = read_latest_responses(
        spark, input_dir, "deals", attributes=["name", "type", "options"]
    )
    definitions = scan_property_definitions(
        deduplicate_definitions(responses)
    ).selectExpr(
        "account_id",
        "name AS property_name",
        "type AS declared_type",
        "options.value AS choices",
    )

    value = col("value")
    declared_type = col("declared_type")
    parsers = {
        "number_value": (("number",), coerce_number),
        "time_value": (("date", "datetime"), coerce_timestamp),
        "bool_value": (("bool",), coerce_boolean),
    }
    typed = lookup_join(
        values, definitions, ["account_id", "property_name"]
    ).withColumns(
        {
            name: when(declared_type.isin(*types), parse(value))
            for name, (types, parse) in parsers.items()
        }
    )
    has_choices = (declared_type == "enumeration") & (array_size("choices") > 0)
    is_valid = coalesce(
        *[
            when(declared_type.isin(*types), isnotnull(name))
            for name, (types, _) in parsers.items()
        ],
        when(has_choices, array_position("choices", value) > 0),
        when(isnotnull(declared_type), True),
    )
    validated = typed.select(
        "id",
        "property_name",
        value.alias("raw_value"),
        declared_type,
        *parsers,
        is_valid.alias("valid"),
    )
    return publish(
        validated, f"{resolve_output_dir(spark, output_dir)}/typed_deal_values"
    )


def unique_value_violations(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Find duplicate values in current records for properties that are declared unique."""
    responses = read_latest_responses(
        spark, input_dir, *FEED_INPUTS, attributes=["name", "has_unique_value"]
    )
    unique_properties = responses.selectExpr(
        *OBJECT_KEY,
        "array_distinct(filter(results, entry -> entry.has_unique_value).name) AS unique_names",
    )
    records = _read_current_contacts_and_deals(spark, input_dir)
    return (
        lookup_join(records, unique_properties, OBJECT_KEY, "inner")
        .withColumn("property_name", explode("unique_names"))
        .withColumn("shared_value", try_element_at("properties", "property_name"))
        .filter("shared_value != ''")
        .groupBy(*_PROPERTY_KEY, "shared_value")
        .agg(
            count("*").alias("record_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("record_count > 1")
    )


def suggest_property_types(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Infer a type for each populated property that is missing from the catalog.

    Suggests ``bool``, ``number`` or ``datetime`` if at least 95% of the non-blank values parse as
    that type, and ``string`` otherwise. ``misfits`` counts the values that would fail to parse.
    """
    records = _read_current_contacts_and_deals(spark, input_dir)
    parsers = {
        "bool": coerce_boolean,
        "number": coerce_number,
        "datetime": coerce_timestamp,
    }
    parsed_counts = [
        count(parse(col("value"))).alias(dtype) for dtype, parse in parsers.items()
    ]
    defined_names = read_latest_responses(
        spark, input_dir, *FEED_INPUTS, attributes=["name"]
    ).select(*OBJECT_KEY, col("results.name").alias("defined"))
    counts = (
        explode_properties(
            lookup_join(records, defined_names, OBJECT_KEY), *OBJECT_KEY, "defined"
        )
        .filter(
            expr("array_contains(defined, property_name) IS NOT TRUE")
            & ~is_blank("value")
        )
        .groupBy(*_PROPERTY_KEY)
        .agg(count("*").alias("filled"), *parsed_counts)
    )
    meets_threshold = {
        dtype: expr(f"`{dtype}` >= {_MIN_READABLE_SHARE} * filled") for dtype in parsers
    }
    candidate_types = [when(meets_threshold[dtype], dtype) for dtype in parsers]
    failure_counts = [
        when(meets_threshold[dtype], col("filled") - col(dtype)) for dtype in parsers
    ]
    return counts.select(
        *_PROPERTY_KEY,
        "filled",
        coalesce(*candidate_types, lit("string")).alias("suggested_type"),
        zeroifnull(coalesce(*failure_counts)).alias("misfits"),
    )


def _read_current_contacts_and_deals(
    spark: SparkSession, input_dir: Inputs
) -> DataFrame:
    return union_by_name(
        read_current_records(spark, input_dir, object_type)
        for object_type in FEED_INPUTS
    )
