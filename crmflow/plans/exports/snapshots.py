"""JSON snapshots of individual deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    isnull,
    map_values,
    struct,
    zeroifnull,
)

from crmflow.functions.coerce import coerce_timestamp
from crmflow.functions.dates import to_day
from crmflow.functions.json_text import nested_to_json, with_parsed_json
from crmflow.operators.records import (
    SNAPSHOT_FIELDS,
    filter_active,
    nest_json_fields,
    project_envelope,
    project_snapshot,
    promote_properties,
)
from crmflow.operators.versions import latest_per_key
from crmflow.schemas import prune_record_schema
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.exports import write_json
from crmflow.sinks.tables import publish
from crmflow.sources.extracts import read_extracts
from crmflow.sources.feeds import deduplicate_deliveries, read_feed
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import EXTRACT_KEY, PAGE_KEY, active_record_count


def last_deal_snapshots(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Save the last active deal fetched by each extract as a pretty-printed JSON document.

    Overwrites the ``last_deal_snapshots`` table, storing one document per row rather than per file.
    """
    extracts = read_extracts(spark, input_dir, "deals")
    pages = extracts.reached().filter(active_record_count() > 0)
    last_pages = latest_per_key(pages, EXTRACT_KEY, ["page_no"])
    last_deals = latest_per_key(extracts.whole_records(last_pages), PAGE_KEY, ["pos"])

    key_columns = ("account_id", "extract_id")
    snapshot_json = nested_to_json(struct(*SNAPSHOT_FIELDS), indent=True)
    snapshots = project_snapshot(last_deals, *key_columns).select(
        *key_columns, snapshot_json.alias("snapshot")
    )
    written_df = publish(
        snapshots, f"{resolve_output_dir(spark, output_dir)}/last_deal_snapshots"
    )
    parsed_df = with_parsed_json(
        written_df,
        "deal",
        "snapshot",
        prune_record_schema("id", properties=["dealname"]),
    )
    return parsed_df.select(
        *key_columns, "deal.id", "deal.properties.dealname", "snapshot"
    )


def export_dated_snapshots(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export each active deal delivery as JSON, truncating its creation and update times to dates.

    Overwrites ``dated_snapshots_json``, reads it back and returns a summary of each snapshot.
    """
    deliveries = deduplicate_deliveries(
        filter_active(read_feed(spark, input_dir, "deals"))
    )
    date_columns = {
        name: to_day(coerce_timestamp(col(name)))
        for name in ("created_at", "updated_at")
    }
    snapshots = project_envelope(
        nest_json_fields(deliveries.withColumns(date_columns)), "delivery_no"
    )
    written_df = write_json(
        snapshots, f"{resolve_output_dir(spark, output_dir)}/dated_snapshots_json"
    )

    summary_properties = ("dealname", "description")
    null_count = zeroifnull(array_size(F.filter(map_values("properties"), isnull)))
    return promote_properties(written_df, summary_properties).select(
        "delivery_no",
        "id",
        "archived",
        *date_columns,
        *summary_properties,
        null_count.alias("null_properties"),
    )
