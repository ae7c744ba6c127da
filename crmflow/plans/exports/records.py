"""Flattened exports of each account's active contacts and deals.

To avoid exporting partial data, each account's latest *complete* extract is used and incomplete
extracts are reported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crmflow.concurrency import run_concurrently
from crmflow.operators.flatten import flatten
from crmflow.operators.records import (
    project_envelope,
    project_snapshot,
    parse_timestamps,
)
from crmflow.operators.summaries import get_last_arrived_record, preview
from crmflow.plans.report import JobReport, report_incomplete_extracts
from crmflow.schemas import CONTACT_PROPERTIES, DEAL_PROPERTIES, RECORD_JSON_FIELDS
from crmflow.scratch import materialize, resolve_output_dir
from crmflow.sinks.exports import (
    get_current_export_dir,
    write_if_not_empty,
    write_csv,
    write_json,
)
from crmflow.sources.extracts import Extracts, read_extracts, scan_contacts, scan_deals
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import PAGE_ARRIVAL_ORDER
from crmflow.sources.replay import landed


def write_contact_export(extracts: Extracts, output_dir: str) -> JobReport:
    """Overwrite ``contacts_csv``, skipping the write if there are no contacts."""
    contacts = materialize(parse_timestamps(scan_contacts(extracts)))
    path_prefix = f"{output_dir}/contacts"
    return _write_flat_export(
        extracts, contacts, contacts.count(), CONTACT_PROPERTIES, path_prefix
    )


def write_deal_export(
    extracts: Extracts, output_dir: str, last_only: bool = False
) -> JobReport:
    """Overwrite ``deals_csv`` and the ``deals_json`` snapshot, unless there are no deals.

    If ``last_only`` is set, the snapshot is a sample containing only the last deal to arrive.
    """
    deals = materialize(parse_timestamps(scan_deals(extracts)))
    row_count = deals.count()
    snapshot = project_snapshot(
        get_last_arrived_record(deals, PAGE_ARRIVAL_ORDER) if last_only else deals
    )
    report, _ = run_concurrently(
        deals.sparkSession,
        lambda: _write_flat_export(
            extracts, deals, row_count, DEAL_PROPERTIES, f"{output_dir}/deals"
        ),
        lambda: write_if_not_empty(
            write_json, snapshot, f"{output_dir}/deals_json", row_count
        ),
    )
    return report


def export_contacts(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export active contacts from the landed pages to a flat CSV and return the exported rows."""
    extracts = read_extracts(spark, input_dir, "contacts", strict=strict)
    report = write_contact_export(extracts, resolve_output_dir(spark, output_dir))
    return _strip_properties_prefix(report.result)


def export_deals(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    strict: bool = False,
    last_only: bool = False,
) -> DataFrame:
    """Export active deals from the landed pages to CSV and JSON and return the CSV rows."""
    extracts = read_extracts(spark, input_dir, "deals", strict=strict)
    report = write_deal_export(
        extracts, resolve_output_dir(spark, output_dir), last_only
    )
    return _strip_properties_prefix(report.result)


def replay_contact_export(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Test ``export_contacts`` by replaying archived pages as JSON files, as in a live run."""
    with landed(spark, archive_dir, "contact_pages") as landing_dir:
        return export_contacts(spark, landing_dir)


def replay_deal_export(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Test ``export_deals`` by replaying archived pages as JSON files, as in a live run."""
    with landed(spark, archive_dir, "deal_pages") as landing_dir:
        return export_deals(spark, landing_dir)


def _write_flat_export(
    extracts: Extracts,
    records: DataFrame,
    row_count: int,
    properties: Sequence[str],
    path_prefix: str,
) -> JobReport:
    """Write ``<path_prefix>_csv`` and ``<path_prefix>_incomplete_extracts`` if records exist."""
    flat_df = flatten(
        project_envelope(records, *PAGE_ARRIVAL_ORDER), {"properties": properties}
    )
    spark = records.sparkSession
    path = f"{path_prefix}_csv"
    written_df, preview_rows, incomplete_extracts = run_concurrently(
        spark,
        lambda: write_if_not_empty(
            write_csv, flat_df.drop("extract_id", "page_no", "pos"), path, row_count
        ),
        lambda: preview(flat_df, PAGE_ARRIVAL_ORDER),
        lambda: report_incomplete_extracts(
            extracts, f"{path_prefix}_incomplete_extracts" if row_count else None
        ),
    )
    return JobReport(
        get_current_export_dir(spark, path),
        written_df,
        row_count,
        preview_rows,
        incomplete_extracts,
    ).logged()


def _strip_properties_prefix(df: DataFrame) -> DataFrame:
    scalar_df = df.drop(*RECORD_JSON_FIELDS)
    return scalar_df.toDF(
        *[name.removeprefix("properties.") for name in scalar_df.columns]
    )
