"""Detect deals deleted at the source, which remain in the final table as merges never delete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from crmflow.functions.coerce import coerce_timestamp
from crmflow.operators.joins import lookup_join
from crmflow.operators.records import filter_keyed, is_active, union_by_name
from crmflow.schemas import prune_record_schema
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.extracts import read_extracts
from crmflow.sources.feeds import read_feed
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import scan_records


def mark_deleted_deals(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Mark each deal in the final table as live, archived, vanished or unseen; return the table.

    A deal is ``archived`` if its latest record across the extracts and the feed is archived. It is
    ``vanished`` if it appeared in a complete extract (most recently ``last_listed``) but is missing
    from every account's latest complete extract. Incomplete and empty extracts are not treated as
    evidence of deletion. No rows are removed.
    """
    extracts = read_extracts(
        spark, input_dir, "deals", outline=prune_record_schema("id", "updated_at")
    )
    pages = extracts.reached(extracts.chains, "complete")
    latest_extracts = (
        pages.filter("complete AND size(results) > 0")
        .groupBy("account_id")
        .agg(F.max("extract_id").alias("newest_listing"))
    )
    pages = lookup_join(pages, latest_extracts, ["account_id"])
    records = union_by_name(
        [
            scan_records(pages, "complete", "newest_listing"),
            read_feed(spark, input_dir, "deals"),
        ]
    )
    version = struct(
        coerce_timestamp(col("updated_at")), (~is_active()).alias("archived")
    )
    deal_summary = (
        filter_keyed(records)
        .groupBy("id")
        .agg(
            F.max(version)["archived"].alias("archived"),
            F.max(when(col("complete"), col("extract_id"))).alias("last_listed"),
            expr("any(extract_id = newest_listing) IS TRUE AS still_listed"),
        )
    )
    state = (
        when(col("archived"), "archived")
        .when(expr("last_listed IS NOT NULL AND NOT still_listed"), "vanished")
        .otherwise("live")
    )
    deal_states = deal_summary.select("id", state.alias("state"), "last_listed")
    return Warehouse(spark, input_dir, output_dir).widen_final(
        deal_states, ["id"], state="unseen"
    )
