"""Readers for the staging table, which holds the full version history of every loaded deal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from crmflow.operators.conform import add_missing_columns
from crmflow.operators.merge import deduplicate_by_version
from crmflow.operators.records import filter_versioned, union_by_name
from crmflow.operators.timeline import Timeline
from crmflow.operators.versions import latest_per_key
from crmflow.schemas import DEAL_STAGING_TABLE_SCHEMA, LINEAGE_SCHEMA
from crmflow.sinks.tables import VersionedTable
from crmflow.sources.inputs import (
    Inputs,
    get_input_folders,
    get_input_path,
    read_parts,
    require_input,
)

STAGING_ARRIVAL_ORDER = ("arrival",)


def read_staging(
    spark: SparkSession, inputs: Inputs, schema: StructType = DEAL_STAGING_TABLE_SCHEMA
) -> DataFrame:
    """Read all staged rows, adding an ``arrival`` sort key for the order they were staged in.

    Published tables are read with ``schema``.

    Tables migrated from a database have a ``staged_no`` sequence number. Assigning one during a
    load would require a global sort, so rows added by these jobs sort after the migrated rows, by
    load time and lineage columns.
    """
    require_input(spark, inputs, "deals_staging")
    dfs, has_published = [], False
    for folder in get_input_folders(inputs):
        dfs += read_parts(spark, folder, "deals_staging", schema)
        has_published |= VersionedTable(
            spark, get_input_path(spark, folder, "deals_staging")
        ).exists()
    if not has_published:
        return union_by_name(dfs).withColumn("arrival", col("staged_no"))
    arrival_key = struct(
        isnull("staged_no"), "staged_no", "loaded_at", *LINEAGE_SCHEMA.names
    )
    return add_missing_columns(union_by_name(dfs), LINEAGE_SCHEMA).withColumn(
        "arrival", arrival_key
    )


def get_current_deals(staged_df: DataFrame) -> DataFrame:
    """Return the latest staged version of each deal."""
    return deduplicate_by_version(staged_df, STAGING_ARRIVAL_ORDER)


def get_deal_versions(staged_df: DataFrame) -> DataFrame:
    """Return the most recently staged row for each deal and ``updated_at``."""
    return latest_per_key(
        filter_versioned(staged_df), ["id", "updated_at"], STAGING_ARRIVAL_ORDER
    )


def build_deal_timeline(staged_df: DataFrame) -> Timeline:
    """Build a timeline of each deal's versions, ordered by ``updated_at``."""
    return Timeline(filter_versioned(staged_df), ["id"], "updated_at")
