"""An audit log of contact property changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, struct

from crmflow.operators.changes import changed_keys
from crmflow.operators.records import parse_versioned_records
from crmflow.operators.timeline import Timeline, previous_value
from crmflow.operators.versions import latest_per_key
from crmflow.sources.feeds import FEED_ARRIVAL_ORDER, read_feed
from crmflow.sources.inputs import Inputs

# Excluded from the audit log because it changes with every version.
_LAST_MODIFIED_PROPERTY = "lastmodifieddate"


def contact_property_changes(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return one row per contact property change, with its timestamp and old and new values."""
    deliveries = parse_versioned_records(read_feed(spark, input_dir, "contacts"))
    versions = latest_per_key(
        deliveries, ["id", "updated_at"], FEED_ARRIVAL_ORDER
    ).select("id", "updated_at", struct("properties").alias("after"))
    version_pairs = Timeline(deliveries, ["id"], "updated_at").annotate(
        versions, before=previous_value("after")
    )
    old_props = col("before.properties")
    new_props = col("after.properties")
    name = col("property_name")
    return (
        version_pairs.filter(isnotnull("before"))
        .withColumn("property_name", explode(changed_keys(old_props, new_props)))
        .filter(name != _LAST_MODIFIED_PROPERTY)
        .select(
            "id",
            "updated_at",
            name,
            old_props[name].alias("old_value"),
            new_props[name].alias("new_value"),
        )
    )
