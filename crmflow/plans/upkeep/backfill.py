"""Backfill typed columns for new properties from the raw properties stored in staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crmflow.functions.json_text import with_parsed_json
from crmflow.operators.conform import convert
from crmflow.operators.flatten import quoted
from crmflow.schemas import DEAL_STAGING_TABLE_SCHEMA, STRING, build_schema
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import STAGING_ARRIVAL_ORDER, get_deal_versions

NEW_PROPERTIES = (
    "lead_source string, region string, seats decimal(38,6), renewal_date timestamp"
)


def backfill_new_properties(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    properties: str = NEW_PROPERTIES,
) -> DataFrame:
    """Add properties as typed columns to the staging and final tables; return the final table.

    Staging values are parsed from each row's ``properties`` column, so nothing is re-extracted.
    Each final row is filled from the latest staged row with the same ``id`` and ``updated_at``,
    whose ``staged_no`` is recorded in ``filled_from``. Regular loads populate only the standard
    columns, so rerun this job to backfill rows loaded since the last run.
    """
    property_schema = StructType.fromDDL(properties)
    reserved_columns = {
        *DEAL_STAGING_TABLE_SCHEMA.names,
        *STAGING_ARRIVAL_ORDER,
        "filled_from",
    }
    if conflicts := reserved_columns.intersection(
        name.lower() for name in property_schema.names
    ):
        raise ValueError(f"The tables have the columns {sorted(conflicts)} already")
    warehouse = Warehouse(spark, input_dir, output_dir)
    staged_df = warehouse.staging_copy().drop(*STAGING_ARRIVAL_ORDER)
    string_schema = build_schema(**dict.fromkeys(property_schema.names, STRING))
    parsed_df = with_parsed_json(staged_df, "_texts", "properties", string_schema)
    typed_columns = {
        f.name: convert(col("_texts")[f.name], STRING, f.dataType)
        for f in property_schema
    }
    warehouse.staging.replace(parsed_df.withColumns(typed_columns).drop("_texts"))

    backfill_df = get_deal_versions(warehouse.staging_copy()).select(
        "id",
        "updated_at",
        *map(quoted, property_schema.names),
        col("staged_no").alias("filled_from"),
    )
    return warehouse.widen_final(backfill_df, ["id", "updated_at"])
