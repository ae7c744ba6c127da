"""Detect schema drift in property definitions and custom object types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    isnotnull,
    isnull,
    size,
    struct,
    when,
    zeroifnull,
)

from crmflow.operators.changes import diff_listings, label_changes, with_neighbours
from crmflow.operators.timeline import Timeline
from crmflow.operators.versions import drop_identical_duplicates
from crmflow.sources.definitions import (
    ALL_STANDARD_TYPES,
    OBJECT_KEY,
    read_latest_responses,
    scan_custom_schemas,
    scan_property_definitions,
    select_attributes,
)
from crmflow.sources.inputs import Inputs, read_input

# Changes to these attributes can break downstream reports.
WATCHED_ATTRIBUTES = ("archived", "calculation_formula", "field_type", "label", "type")


def catalog_changes(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """List the definitions that were added, removed or changed between consecutive responses."""
    responses = read_input(spark, input_dir, "property_responses")
    snapshots = drop_identical_duplicates(
        select_attributes(responses, "name", *WATCHED_ATTRIBUTES), ["response_id"]
    )
    timeline = Timeline(responses, OBJECT_KEY, "response_id")
    definitions = scan_property_definitions(with_neighbours(snapshots, timeline))
    diff = diff_listings(
        definitions.filter(isnotnull("name")).withColumn(
            "content", struct(*WATCHED_ATTRIBUTES)
        ),
        series=OBJECT_KEY,
        listing="response_id",
        item="name",
        arrival=["entry_pos"],
    )
    changed_fields = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in WATCHED_ATTRIBUTES
    ]
    changes = label_changes(
        diff, array_compact(array(*changed_fields)), "changed_fields"
    )
    return changes.selectExpr(
        "response_id",
        "name AS property_name",
        *OBJECT_KEY,
        "change",
        "changed_fields",
        "old.type AS old_type",
        "new.type AS new_type",
    )


def audit_custom_objects(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """List every custom object type and flag those that the catalog silently omits.

    ``status`` is ``cataloged``, ``no_definitions`` for a schema without properties, or
    ``no_schema`` for orphaned definitions whose schema no longer exists.
    """
    definitions = (
        read_latest_responses(spark, input_dir, attributes=["name"])
        .filter(~col("object_type").isin(*ALL_STANDARD_TYPES))
        .select(*OBJECT_KEY, size("results").alias("entries"))
    )
    status = (
        when(isnull("schema_name"), "no_schema")
        .when(col("entries") > 0, "cataloged")
        .otherwise("no_definitions")
    )
    return definitions.join(
        scan_custom_schemas(spark, input_dir), list(OBJECT_KEY), "full"
    ).select(
        *OBJECT_KEY,
        col("schema_name").alias("custom_object_name"),
        zeroifnull("entries").alias("definitions"),
        status.alias("status"),
    )
