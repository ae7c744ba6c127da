"""Parse the landed pages once into a columnar table of records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, map_keys

from crmflow.concurrency import run_concurrently
from crmflow.operators.records import project_envelope, parse_timestamps
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.tables import publish
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import (
    PAGE_INPUTS,
    PAGE_KEY,
    parse_pages,
    scan_records,
    scan_unreadable_pages,
    get_field_mappings,
    union_pages,
)


def unpack_record_pages(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Unpack all contact and deal pages into one table so downstream jobs can skip JSON parsing.

    Writes ``records``, partitioned by object type, and ``quarantined_pages`` with the raw body of
    each unreadable page. Page chains are not validated and no records are filtered out. Returns an
    index of the written records.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    pages = union_pages(spark, input_dir, *PAGE_INPUTS)
    parsed_pages = parse_pages(pages, spellings=get_field_mappings(input_dir))
    records = project_envelope(
        parse_timestamps(scan_records(parsed_pages)), *PAGE_KEY, "pos"
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: publish(records, f"{base_dir}/records", partition_by=["object_type"]),
        lambda: publish(scan_unreadable_pages(pages), f"{base_dir}/quarantined_pages"),
    )
    property_count = array_size(map_keys("properties")).alias("property_count")
    return written_df.select(
        *PAGE_KEY, "pos", "id", "archived", "created_at", "updated_at", property_count
    )
