"""Deal history built from staged versions and embedded property history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct

from crmflow.functions.coerce import coerce_timestamp
from crmflow.functions.evaluation import with_column_no_pushdown
from crmflow.operators.nested import explode_history
from crmflow.operators.records import filter_keyed
from crmflow.operators.timeline import (
    Timeline,
    next_value,
    previous_value,
    running_total,
)
from crmflow.operators.versions import latest_per_key
from crmflow.scratch import materialize, resolve_output_dir
from crmflow.sinks.tables import publish
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import (
    STAGING_ARRIVAL_ORDER,
    build_deal_timeline,
    get_deal_versions,
    read_staging,
)

# A change in any of these columns starts a new validity period.
TRACKED_COLUMNS = ("dealname", "amount", "pipeline", "dealstage")


def deal_version_history(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write ``deal_history``, an SCD Type 2 table with one row per deal and validity period.

    ``valid_to`` is exclusive, and null for the current period.
    """
    staged_df = read_staging(spark, input_dir)
    timeline = build_deal_timeline(staged_df)
    states = get_deal_versions(staged_df).select(
        "id", "updated_at", struct(*TRACKED_COLUMNS).alias("state")
    )
    period_starts = timeline.annotate(states, before=previous_value("state")).filter(
        "NOT state <=> before"
    )
    periods = timeline.annotate(
        period_starts,
        period_no=running_total(lit(1)),
        valid_to=next_value("updated_at"),
    ).selectExpr(
        "id",
        "period_no",
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "state.*",
    )
    return publish(periods, f"{resolve_output_dir(spark, output_dir)}/deal_history")


def unpack_property_history(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return the deduplicated history of deal property values, with the time each was replaced.

    Every version of a deal repeats its full history, so the most recently staged copy is kept.
    """
    entries = explode_history(
        filter_keyed(read_staging(spark, input_dir)), "id", *STAGING_ARRIVAL_ORDER
    )
    timestamped_df = with_column_no_pushdown(
        entries, "changed_at", coerce_timestamp(col("timestamp"))
    )
    timestamped_df = timestamped_df.filter(isnotnull("changed_at")).withColumn(
        "precedence", -col("pos")
    )
    key_columns = ["id", "property_name"]
    changes = materialize(
        latest_per_key(
            timestamped_df,
            [*key_columns, "changed_at"],
            [*STAGING_ARRIVAL_ORDER, "precedence"],
        ).selectExpr(*key_columns, "changed_at", "value AS new_value", "source_type")
    )
    timeline = Timeline(changes, key_columns, "changed_at")
    return timeline.annotate(changes, replaced_at=next_value("changed_at"))
