"""Erase the personal data of archived contacts from the stored feed and pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    from_json,
    isnull,
    lit,
    to_json,
    when,
    zeroifnull,
)

from crmflow.functions.json_text import array_entries
from crmflow.operators.joins import lookup_join
from crmflow.operators.records import union_by_name
from crmflow.operators.versions import drop_identical_duplicates
from crmflow.schemas import DELIVERY_SCHEMA, PAGE_SCHEMA, prune_record_schema
from crmflow.scratch import materialize, resolve_output_dir
from crmflow.sinks.tables import VersionedTable
from crmflow.sources.feeds import deduplicate_deliveries, get_latest_records, read_feed
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import (
    PAGE_KEY,
    parse_bodies,
    parse_pages,
    require_single_field_mapping,
    scan_records,
    get_field_mappings,
    union_pages,
)

_FEED, _PAGES = "contact_updates", "contact_pages"


def erase_archived_contacts(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the contact feed and pages without archived contacts, and return erasure counts.

    Both tables and the ``erased_ids`` audit table are published atomically to ``cleaned_contacts``,
    which other jobs can use as their input directory. Pages keep their other entries and cursors.
    Unparseable pages cannot be redacted, so their body is set to null. Deleting the original input
    is its owner's responsibility.
    """
    require_single_field_mapping(input_dir)
    feed = read_feed(spark, input_dir, "contacts")
    raw_pages = union_pages(spark, input_dir, "contacts")
    erased_ids = materialize(get_latest_records(feed).filter("archived").select("id"))
    parsed_pages = parse_pages(
        raw_pages, prune_record_schema("id"), get_field_mappings(input_dir)
    )
    parsed_pages = materialize(
        parsed_pages.selectExpr(*PAGE_KEY, "results", "body IS NOT NULL AS cleared")
    )
    records_to_erase = scan_records(parsed_pages).select(*PAGE_KEY, "pos", "id")
    records_to_erase = materialize(
        lookup_join(records_to_erase, erased_ids, ["id"], "left_semi")
    )

    deliveries = deduplicate_deliveries(feed)
    table = VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/cleaned_contacts"
    )
    retained_deliveries = lookup_join(
        deliveries, erased_ids, ["id"], "left_anti"
    ).select(*DELIVERY_SCHEMA.names)
    table.replace_together(
        {
            f"{_FEED}.parquet": retained_deliveries,
            f"{_PAGES}.parquet": _redact_pages(
                raw_pages, parsed_pages, records_to_erase
            ),
            "erased_ids.parquet": erased_ids,
        }
    )

    redacted_pages = parse_bodies(
        table.read(PAGE_SCHEMA, member=f"{_PAGES}.parquet"), prune_record_schema()
    )
    measure_dfs = [
        _select_measure(
            table.read(DELIVERY_SCHEMA, member=f"{_FEED}.parquet"), _FEED, "1 AS kept"
        ),
        _select_measure(
            lookup_join(deliveries, erased_ids, ["id"], "left_semi"),
            _FEED,
            "id AS removed",
        ),
        _select_measure(redacted_pages, _PAGES, "array_size(results) AS kept"),
        _select_measure(records_to_erase, _PAGES, "id AS removed"),
        _select_measure(parsed_pages, _PAGES, "cleared"),
    ]
    return (
        union_by_name(measure_dfs)
        .groupBy("source_table", "account_id")
        .agg(
            zeroifnull(F.sum("kept")).alias("records_kept"),
            count("removed").alias("records_removed"),
            count_distinct("removed").alias("contacts_removed"),
            count_if("cleared").alias("bodies_cleared"),
        )
    )


def _redact_pages(
    raw_pages: DataFrame, parsed_pages: DataFrame, records_to_erase: DataFrame
) -> DataFrame:
    positions_by_page = records_to_erase.groupBy(*PAGE_KEY).agg(
        collect_list("pos").alias("places")
    )
    redactions = parsed_pages.drop("results").join(
        positions_by_page, list(PAGE_KEY), "left"
    )
    body = (
        when(col("cleared"), None)
        .when(isnull("places"), col("body"))
        .otherwise(_remove_entries(col("body"), col("places")))
    )
    pages = drop_identical_duplicates(raw_pages, PAGE_KEY).join(
        redactions.hint("merge"), list(PAGE_KEY)
    )
    return pages.withColumn("body", body).select(*PAGE_SCHEMA.names)


def _remove_entries(body: Column, positions: Column) -> Column:
    """Rebuild a valid JSON body from only its paging and the unmodified entries not at ``positions``."""
    retained_entries = F.filter(
        array_entries(body, "results"), lambda _, pos: ~array_contains(positions, pos)
    )
    paging = to_json(from_json(body, "paging variant")["paging"])
    return format_string(
        '{"results":[%s],"paging":%s}', array_join(retained_entries, ","), paging
    )


def _select_measure(df: DataFrame, source_table: str, measure_expr: str) -> DataFrame:
    return df.select(
        lit(source_table).alias("source_table"), "account_id", expr(measure_expr)
    )
