"""Measure duplicate and late-arriving deliveries in the change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull

from crmflow.functions.dates import to_day, whole_seconds_between
from crmflow.operators.records import parse_timestamps, union_by_name
from crmflow.operators.timeline import Timeline, greatest_before
from crmflow.sources.feeds import FEED_INPUTS, read_feed
from crmflow.sources.inputs import Inputs


def measure_feed_lateness(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Count duplicate, unversioned and out-of-order deliveries per feed and day.

    ``max_lag_seconds`` gives the lookback window that an incremental load needs.
    """
    feeds = union_by_name(
        read_feed(spark, input_dir, object_type) for object_type in FEED_INPUTS
    )
    deliveries = (
        parse_timestamps(feeds, ["updated_at"])
        .groupBy("object_type", "delivery_no", "received_at", "id", "updated_at")
        .agg((count("*") - 1).alias("copies"))
    )
    annotated = Timeline(feeds, ["object_type", "id"], "delivery_no").annotate(
        deliveries, newest_before=greatest_before("updated_at")
    )
    return annotated.groupBy(
        "object_type", to_day("received_at").alias("received_day")
    ).agg(
        count("*").alias("deliveries"),
        F.sum("copies").alias("copies"),
        count_if(isnull("updated_at")).alias("unversioned"),
        expr("count_if(id IS NOT NULL AND updated_at < newest_before) AS out_of_order"),
        F.max(whole_seconds_between("updated_at", "received_at")).alias(
            "max_lag_seconds"
        ),
    )
