"""Preview the changes a merge would make, without modifying any table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from crmflow.operators.conform import conform_records
from crmflow.operators.merge import (
    select_inserts,
    select_updates,
    deduplicate_by_version,
    plan_merge,
)
from crmflow.operators.records import filter_active
from crmflow.schemas import FINAL_DEAL_SCHEMA
from crmflow.sources.feeds import FEED_ARRIVAL_ORDER, read_feed
from crmflow.sources.inputs import Inputs, read_input
from crmflow.sources.staging import get_current_deals, read_staging


def plan_merge_changes(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Report whether a merge would insert, update or ignore each deal in the feed, and why."""
    deliveries = filter_active(read_feed(spark, input_dir, "deals"))
    latest_df = deduplicate_by_version(
        conform_records(deliveries, FINAL_DEAL_SCHEMA, FEED_ARRIVAL_ORDER),
        FEED_ARRIVAL_ORDER,
    )
    merge_plan = plan_merge(read_input(spark, input_dir, "deals_final"), latest_df)
    value_columns = [name for name in FINAL_DEAL_SCHEMA.names if name != "id"]
    return merge_plan.filter(isnotnull("new")).selectExpr(
        "id",
        "action",
        *[f"new.{name}" for name in value_columns],
        *[f"old.{name} AS old_{name}" for name in value_columns],
    )


def pending_deal_updates(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return staged deals that are newer than their matching row in the final table."""
    return select_updates(*_read_final_and_staged(spark, input_dir))


def pending_deal_inserts(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return staged deals that are not yet in the final table."""
    return select_inserts(*_read_final_and_staged(spark, input_dir))


def _read_final_and_staged(
    spark: SparkSession, input_dir: Inputs
) -> tuple[DataFrame, DataFrame]:
    staged_df = get_current_deals(read_staging(spark, input_dir)).select(
        *FINAL_DEAL_SCHEMA.names
    )
    return read_input(spark, input_dir, "deals_final"), staged_df
