"""Recover the records that incomplete extracts fetched before failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from crmflow.operators.conform import conform_records
from crmflow.operators.joins import lookup_join
from crmflow.operators.records import parse_versioned_records
from crmflow.schemas import STAGED_DEAL_SCHEMA, prune_record_schema
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.tables import publish
from crmflow.sources.extracts import read_extracts
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import scan_records

_POSITION_COLUMNS = ("account_id", "extract_id", "page_no", "pos")
_VERSION_KEY = ("account_id", "id", "updated_at")


def salvage_broken_extracts(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Recover active deals from the reachable pages of incomplete extracts.

    Writes ``deals_partial``, with rows flagged ``is_partial`` so they are not mistaken for a full
    extract. ``only_here`` is true if none of the account's complete extracts contains the version.
    """
    extracts = read_extracts(
        spark, input_dir, "deals", outline=prune_record_schema("id", "updated_at")
    )
    incomplete_extracts = extracts.incomplete()
    records = extracts.whole_records(extracts.reached(incomplete_extracts))
    recovered_df = conform_records(records, STAGED_DEAL_SCHEMA, keep=_POSITION_COLUMNS)

    affected_accounts = incomplete_extracts.select("account_id").distinct()
    complete_extracts = lookup_join(
        extracts.complete(), affected_accounts, ["account_id"], "left_semi"
    )
    known_versions = parse_versioned_records(
        scan_records(extracts.reached(complete_extracts))
    )
    known_versions = (
        known_versions.select(*_VERSION_KEY)
        .distinct()
        .withColumn("is_known", lit(True))
    )

    flagged_df = lookup_join(recovered_df, known_versions, _VERSION_KEY).select(
        *recovered_df.columns,
        isnull("is_known").alias("only_here"),
        lit(True).alias("is_partial"),
    )
    written_df = publish(
        flagged_df, f"{resolve_output_dir(spark, output_dir)}/deals_partial"
    )
    return written_df.select(
        *_POSITION_COLUMNS, "id", "dealname", "amount", "updated_at", "only_here"
    )
