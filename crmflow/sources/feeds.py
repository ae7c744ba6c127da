"""Change feed readers. Each delivery is one changed contact or deal, numbered in arrival order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from crmflow.functions.dates import start_of_next_month, start_of_day, to_month
from crmflow.operators.merge import deduplicate_by_version
from crmflow.operators.records import (
    filter_active,
    is_active,
    promote_properties,
    tag_object_type,
    parse_timestamps,
)
from crmflow.operators.versions import drop_identical_duplicates
from crmflow.schemas import CONTACT_PROPERTIES
from crmflow.sources.inputs import Inputs, read_input

FEED_INPUTS = {"contacts": "contact_updates", "deals": "deal_updates"}
FEED_ARRIVAL_ORDER = ("delivery_no",)
MIN_DELIVERY_NO = -(2**63)


def read_feed(spark: SparkSession, inputs: Inputs, object_type: str) -> DataFrame:
    """Read all rows of a feed, including duplicates, and add an ``object_type`` column."""
    return tag_object_type(
        read_input(spark, inputs, FEED_INPUTS[object_type]), object_type
    )


def deduplicate_deliveries(feed_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``delivery_no``."""
    return drop_identical_duplicates(feed_df, FEED_ARRIVAL_ORDER)


def get_latest_records(feed_df: DataFrame, properties: Sequence[str] = ()) -> DataFrame:
    """Return the latest delivery per id, even if archived, with ``updated_at`` as a timestamp.

    The given properties are promoted to columns first, so the map does not need to be shuffled.
    """
    versions_df = parse_timestamps(
        promote_properties(feed_df, properties), ["updated_at"]
    )
    return deduplicate_by_version(versions_df, FEED_ARRIVAL_ORDER)


def read_current_records(
    spark: SparkSession,
    inputs: Inputs,
    object_type: str,
    properties: Sequence[str] = (),
) -> DataFrame:
    """Read the latest delivery per id, excluding ids whose latest delivery is archived."""
    return filter_active(
        get_latest_records(read_feed(spark, inputs, object_type), properties)
    )


def read_current_contacts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the currently active contacts, with a column for each standard property."""
    return read_current_records(spark, inputs, "contacts", CONTACT_PROPERTIES)


@dataclass(frozen=True)
class MonthlyBatch:
    """A UTC month's active deliveries, numbered from ``after`` (exclusive, if set) to ``last``."""

    month: date
    after: int | None
    last: int | None

    @property
    def name(self) -> str:
        """The batch name, based on its start offset so it is stable as more deliveries arrive."""
        return f"{self.month:%Y-%m}" + (
            "" if self.after is None else f".after{self.after}"
        )

    def deliveries(self, feed_df: DataFrame) -> DataFrame:
        """Return the deduplicated feed rows for this batch."""
        received_at = col("received_at")
        in_batch = (received_at >= start_of_day(self.month)) & (
            received_at < start_of_day(start_of_next_month(self.month))
        )
        if self.after is not None:
            in_batch &= col("delivery_no") > self.after
        return deduplicate_deliveries(filter_active(feed_df.filter(in_batch)))


def get_pending_batches(
    feed_df: DataFrame, watermarks: Mapping[date, int | None]
) -> list[MonthlyBatch]:
    """Return the monthly batches that have not been loaded yet, in chronological order.

    ``watermarks`` maps each loaded month to its last loaded delivery number, or to ``None`` if
    the month had no active deliveries when it was loaded.
    """
    max_active_delivery_no = F.max(when(is_active(), col("delivery_no")))
    batches = []
    for month, last_delivery_no in sorted(
        feed_df.groupBy(to_month("received_at")).agg(max_active_delivery_no).collect()
    ):
        watermark = (
            MIN_DELIVERY_NO if watermarks.get(month) is None else watermarks[month]
        )
        if month not in watermarks:
            batches.append(MonthlyBatch(month, None, last_delivery_no))
        elif last_delivery_no is not None and last_delivery_no > watermark:
            batches.append(MonthlyBatch(month, watermark, last_delivery_no))
    return batches
