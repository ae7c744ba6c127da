"""Change data capture (CDC) from successive full extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from crmflow.operators.changes import (
    NEIGHBOURS,
    changed_keys,
    diff_listings,
    label_changes,
    with_neighbours,
)
from crmflow.operators.records import filter_keyed
from crmflow.operators.timeline import Timeline
from crmflow.sources.extracts import read_extracts
from crmflow.sources.inputs import Inputs


def diff_deal_extracts(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return deals added, removed or changed between an account's consecutive complete extracts.

    This is the only way to detect deletions, since the API does not report them.
    """
    extracts = read_extracts(spark, input_dir, "deals")
    complete_extracts = extracts.complete()
    chains = with_neighbours(
        complete_extracts, Timeline(complete_extracts, ["account_id"], "extract_id")
    )
    deals = extracts.whole_records(extracts.reached(chains, *NEIGHBOURS), *NEIGHBOURS)
    diff_df = diff_listings(
        filter_keyed(deals).withColumn("content", struct("properties")),
        series=["account_id"],
        listing="extract_id",
        item="id",
        arrival=["page_no", "pos"],
    )
    changed_properties = changed_keys(col("old.properties"), col("new.properties"))
    return label_changes(diff_df, changed_properties, "changed_properties").select(
        "account_id",
        "extract_id",
        "id",
        col("previous_listing").alias("previous_extract_id"),
        "change",
        "changed_properties",
    )
