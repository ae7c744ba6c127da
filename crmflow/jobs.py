"""Job registry, keyed by name. Each job takes a session and input folder and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from crmflow.plans.catalog.conformance import (
    property_usage,
    suggest_property_types,
    type_values_by_catalog,
    unique_value_violations,
)
from crmflow.plans.catalog.drift import audit_custom_objects, catalog_changes
from crmflow.plans.catalog.export import (
    build_property_catalog,
    export_catalog_by_object,
    export_property_options,
)
from crmflow.plans.catalog.formulas import (
    evaluate_calculated_properties,
    formula_lineage,
)
from crmflow.plans.contacts.cohorts import contact_conversion_cohorts
from crmflow.plans.contacts.duplicates import (
    cluster_duplicate_contacts,
    merge_contacts_by_email,
    similar_company_names,
)
from crmflow.plans.contacts.links import deal_contact_links, won_amount_by_company
from crmflow.plans.contacts.marketing import marketable_contacts_by_domain
from crmflow.plans.exports.records import export_contacts, export_deals
from crmflow.plans.exports.refresh import refresh_current_exports
from crmflow.plans.exports.reporting import build_reporting_tables
from crmflow.plans.exports.snapshots import export_dated_snapshots, last_deal_snapshots
from crmflow.plans.exports.wide import flatten_all_properties
from crmflow.plans.extracts.audit import (
    check_page_chains,
    extract_freshness,
    preview_extracts,
)
from crmflow.plans.extracts.diff import diff_deal_extracts
from crmflow.plans.extracts.salvage import salvage_broken_extracts
from crmflow.plans.extracts.unpack import unpack_record_pages
from crmflow.plans.history.contacts import contact_property_changes
from crmflow.plans.history.deals import deal_version_history, unpack_property_history
from crmflow.plans.loads.contacts import load_contacts
from crmflow.plans.loads.database import load_deals_to_database, stage_deals_in_database
from crmflow.plans.loads.deals import deal_totals_after_load, load_deals
from crmflow.plans.loads.dry_run import (
    pending_deal_inserts,
    pending_deal_updates,
    plan_merge_changes,
)
from crmflow.plans.loads.incremental import stage_incremental_deals
from crmflow.plans.loads.landing_folders import stage_landing_folders
from crmflow.plans.loads.monthly import load_deals_monthly, resume_stopped_load
from crmflow.plans.loads.rebuild import replay_staged_loads
from crmflow.plans.loads.snapshots import (
    load_deal_snapshots,
    load_deals_from_json,
    load_exported_deals,
)
from crmflow.plans.loads.staging import (
    compact_staging,
    merge_staging_to_final,
    stage_deal_updates,
)
from crmflow.plans.nightly import run_all_jobs
from crmflow.plans.quality.lateness import measure_feed_lateness
from crmflow.plans.quality.profiles import (
    approx_frequent_values,
    approx_property_cardinality,
)
from crmflow.plans.quality.quarantine import quarantine_bad_values
from crmflow.plans.quality.reconcile import reconcile_final_with_source
from crmflow.plans.sales.funnel import stage_funnel, stage_moves
from crmflow.plans.sales.monthly import (
    month_end_open_deals,
    monthly_won_lost,
    open_amount_bridge,
)
from crmflow.plans.sales.open_deals import (
    close_date_slippage,
    idle_open_deals,
    top_open_deals,
    weighted_open_forecast,
)
from crmflow.plans.sales.predictions import predict_days_to_close, predict_deal_wins
from crmflow.plans.sales.totals import (
    approx_amount_quantiles,
    final_deal_totals,
    stage_totals_rollup,
)
from crmflow.plans.upkeep.backfill import backfill_new_properties
from crmflow.plans.upkeep.deletions import mark_deleted_deals
from crmflow.plans.upkeep.erasure import erase_archived_contacts
from crmflow.plans.upkeep.retention import expire_old_extracts
from crmflow.streaming.activity import stream_daily_activity, stream_edit_bursts
from crmflow.streaming.events import stream_extract_completion, stream_stage_changes
from crmflow.streaming.loads import stream_load_deals, stream_stage_once
from crmflow.streaming.totals import stream_deal_totals

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        check_page_chains,
        extract_freshness,
        preview_extracts,
        diff_deal_extracts,
        salvage_broken_extracts,
        unpack_record_pages,
        export_contacts,
        export_deals,
        build_reporting_tables,
        export_dated_snapshots,
        last_deal_snapshots,
        flatten_all_properties,
        refresh_current_exports,
        property_usage,
        suggest_property_types,
        type_values_by_catalog,
        unique_value_violations,
        audit_custom_objects,
        catalog_changes,
        build_property_catalog,
        export_catalog_by_object,
        export_property_options,
        evaluate_calculated_properties,
        formula_lineage,
        load_contacts,
        load_deals_to_database,
        deal_totals_after_load,
        load_deals,
        load_deals_from_json,
        pending_deal_inserts,
        pending_deal_updates,
        plan_merge_changes,
        stage_incremental_deals,
        load_deals_monthly,
        resume_stopped_load,
        replay_staged_loads,
        compact_staging,
        merge_staging_to_final,
        stage_deal_updates,
        load_deal_snapshots,
        load_exported_deals,
        stage_landing_folders,
        stage_deals_in_database,
        backfill_new_properties,
        mark_deleted_deals,
        erase_archived_contacts,
        expire_old_extracts,
        run_all_jobs,
        measure_feed_lateness,
        approx_frequent_values,
        approx_property_cardinality,
        quarantine_bad_values,
        reconcile_final_with_source,
        contact_property_changes,
        deal_version_history,
        unpack_property_history,
        stage_funnel,
        stage_moves,
        month_end_open_deals,
        monthly_won_lost,
        open_amount_bridge,
        close_date_slippage,
        idle_open_deals,
        top_open_deals,
        weighted_open_forecast,
        predict_days_to_close,
        predict_deal_wins,
        approx_amount_quantiles,
        final_deal_totals,
        stage_totals_rollup,
        cluster_duplicate_contacts,
        merge_contacts_by_email,
        similar_company_names,
        deal_contact_links,
        won_amount_by_company,
        marketable_contacts_by_domain,
        contact_conversion_cohorts,
        stream_daily_activity,
        stream_edit_bursts,
        stream_extract_completion,
        stream_stage_changes,
        stream_load_deals,
        stream_stage_once,
        stream_deal_totals,
    )
}
