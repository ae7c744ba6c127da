"""Load deals from API pages, through staging, into the final table."""

from pyspark.sql import DataFrame, SparkSession

from crmflow.concurrency import run_concurrently
from crmflow.operators.conform import conform_records
from crmflow.operators.merge import deduplicate_by_version, upsert
from crmflow.operators.summaries import pipeline_summary
from crmflow.plans.report import JobReport, report_incomplete_extracts
from crmflow.schemas import FINAL_DEAL_SCHEMA, prune_record_schema
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.extracts import Extracts, read_extracts
from crmflow.sources.inputs import Inputs, read_input
from crmflow.sources.pages import PAGE_ARRIVAL_ORDER
from crmflow.sources.replay import landed


def load_extracts_to_warehouse(
    extracts: Extracts, warehouse: Warehouse, tag: str | None = None
) -> JobReport:
    """Stage the active records from all extracts as one batch and merge them.

    The merge never deletes rows, so the reachable pages of incomplete extracts are also safe to
    load. Passing a ``tag`` makes staging idempotent.
    """
    records = extracts.all_records()
    staged_df, incomplete_extracts = run_concurrently(
        records.sparkSession,
        lambda: warehouse.append_staging(records, tag),
        lambda: report_incomplete_extracts(
            extracts, f"{warehouse.folder}/deals_incomplete_extracts"
        ),
    )
    final_df = warehouse.merge(staged_df, PAGE_ARRIVAL_ORDER, tag=tag)
    return JobReport(
        warehouse.final.path,
        final_df,
        staged_df.count(),
        incomplete_extracts=incomplete_extracts,
        staged=staged_df,
    ).logged()


def load_deals(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean, stage and merge deals from the landed pages and return the final table."""
    extracts = read_extracts(spark, input_dir, "deals", strict=strict)
    return load_extracts_to_warehouse(
        extracts, Warehouse(spark, input_dir, output_dir)
    ).result


def replay_deal_load(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Test ``load_deals`` by replaying archived pages as JSON files, as in a live run."""
    with landed(spark, archive_dir, "deal_pages") as landing_dir:
        extracts = read_extracts(spark, landing_dir, "deals")
        return load_extracts_to_warehouse(
            extracts, Warehouse(spark, archive_dir)
        ).result


def get_latest_extract_deals(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return deduplicated deals from the latest complete extracts, in the final table's schema."""
    pruned_schema = prune_record_schema(
        "id", "updated_at", properties=["dealname", "amount", "pipeline"]
    )
    extracts = read_extracts(spark, input_dir, "deals", outline=pruned_schema)
    records = extracts.outlined_records(extracts.current())
    return deduplicate_by_version(
        conform_records(records, FINAL_DEAL_SCHEMA, PAGE_ARRIVAL_ORDER),
        PAGE_ARRIVAL_ORDER,
    )


def deal_totals_after_load(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return deal counts and amounts per sales pipeline after merging the latest complete extracts.

    No tables are modified.
    """
    final_df = read_input(spark, input_dir, "deals_final")
    return pipeline_summary(
        upsert(final_df, get_latest_extract_deals(spark, input_dir))
    )
