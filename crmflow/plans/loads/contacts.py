"""Load contacts from both full extracts and the change feed."""

from pyspark.sql import DataFrame, SparkSession

from crmflow.operators.records import filter_active, union_by_name
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.extracts import read_extracts
from crmflow.sources.feeds import FEED_ARRIVAL_ORDER, deduplicate_deliveries, read_feed
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import PAGE_ARRIVAL_ORDER


def load_contacts(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Stage active contacts from both sources, merge them, and return ``contacts_final``."""
    extracts = read_extracts(spark, input_dir, "contacts")
    extract_df = extracts.all_records()
    feed_df = deduplicate_deliveries(
        filter_active(read_feed(spark, input_dir, "contacts"))
    )
    warehouse = Warehouse(spark, input_dir, output_dir, "contacts")
    staged_df = warehouse.append_staging(union_by_name([extract_df, feed_df]))
    # Extract rows have no delivery number, so feed rows take precedence on version ties.
    return warehouse.merge(staged_df, [*FEED_ARRIVAL_ORDER, *PAGE_ARRIVAL_ORDER])
