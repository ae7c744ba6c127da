"""Derive incremental loads from successive full extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from crmflow.functions.coerce import coerce_timestamp
from crmflow.operators.joins import BatchKeys, lookup_join
from crmflow.operators.records import union_by_name
from crmflow.operators.timeline import Timeline, greatest_before
from crmflow.schemas import LONG, STRING, TIMESTAMP, prune_record_schema, build_schema
from crmflow.scratch import materialize
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.extracts import Extracts
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import PAGE_KEY, get_field_mappings, union_pages

# One row per staged extract, with its latest version. An account's watermark is the max of these.
WATERMARK_SCHEMA = build_schema(account_id=LONG, extract_id=STRING, newest=TIMESTAMP)

_EXTRACT_KEY = ["account_id", "extract_id"]


def stage_incremental_deals(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Stage and return only the deals updated after their account's high watermark.

    An extract's watermark (``mark``) is the latest version in the account's earlier complete
    extracts. An incomplete extract may have missed older changes, so it never advances the
    watermark. Deals without a version are always staged.

    Subsequent runs parse only the extracts missing from the ``deal_marks`` table. This includes
    extracts completed by a late-arriving page, even if newer extracts have already been staged.
    """
    raw_pages = union_pages(spark, input_dir, "deals")
    warehouse = Warehouse(spark, input_dir, output_dir)
    watermark_table = warehouse.table("deal_marks")
    saved_watermarks = watermark_table.read(WATERMARK_SCHEMA)
    if watermark_table.exists():
        unstaged_keys = (
            raw_pages.select(*_EXTRACT_KEY)
            .distinct()
            .join(saved_watermarks, _EXTRACT_KEY, "left_anti")
        )
        raw_pages = BatchKeys(materialize(unstaged_keys), _EXTRACT_KEY).touched(
            raw_pages
        )
    extracts = Extracts(
        raw_pages, prune_record_schema("updated_at"), get_field_mappings(input_dir)
    )
    pending_extracts = extracts.complete().join(
        saved_watermarks, _EXTRACT_KEY, "left_anti"
    )

    page_versions = materialize(_get_latest_page_versions(extracts, pending_extracts))
    watermarks = materialize(
        _compute_watermarks(pending_extracts, page_versions, saved_watermarks)
    )
    pages_with_watermark = lookup_join(
        page_versions, watermarks.drop("newest"), _EXTRACT_KEY, "inner"
    )
    # Fully parse only the pages that contain a deal to stage.
    pages_to_parse = pages_with_watermark.filter(
        "has_unversioned OR mark IS NULL OR newest > mark"
    )
    should_stage = coalesce(_parse_updated_at() > col("mark"), lit(True))

    # Stage before saving watermarks: a failure in between causes duplicates, which the merge
    # ignores, rather than data loss.
    staged_df = warehouse.append_staging(
        extracts.whole_records(pages_to_parse, "mark").filter(should_stage)
    )
    watermark_table.append(watermarks.select(*WATERMARK_SCHEMA.names))
    return lookup_join(staged_df, watermarks, _EXTRACT_KEY, "inner").select(
        *_EXTRACT_KEY, "page_no", "pos", "id", "updated_at", "mark"
    )


def _parse_updated_at() -> Column:
    return coerce_timestamp(col("updated_at"))


def _get_latest_page_versions(extracts: Extracts, chains: DataFrame) -> DataFrame:
    """Return the latest version (``newest``) for each page in ``chains`` that has active deals."""
    return (
        extracts.outlined_records(chains)
        .withColumn("version", _parse_updated_at())
        .groupBy(*PAGE_KEY)
        .agg(
            F.max("version").alias("newest"),
            expr("any(version IS NULL) AS has_unversioned"),
        )
    )


def _compute_watermarks(
    pending_extracts: DataFrame, page_versions: DataFrame, saved_watermarks: DataFrame
) -> DataFrame:
    """Return each pending extract's latest version (``newest``) and prior watermark (``mark``)."""
    grouped_versions = union_by_name(
        [pending_extracts.select(*_EXTRACT_KEY), page_versions]
    ).groupBy(*_EXTRACT_KEY)
    pending_versions = grouped_versions.agg(
        F.max("newest").alias("newest"), lit(True).alias("is_due")
    )
    extract_versions = union_by_name([saved_watermarks, pending_versions])
    timeline = Timeline(extract_versions, ["account_id"], "extract_id")
    watermarks = timeline.annotate(extract_versions, mark=greatest_before("newest"))
    return watermarks.filter("is_due").drop("is_due")
