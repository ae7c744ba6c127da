"""A typed deal table and a date dimension for BI tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from crmflow.functions import stages
from crmflow.functions.coerce import coerce_number, coerce_timestamp
from crmflow.functions.dates import to_day
from crmflow.operators.conform import conform_records
from crmflow.operators.merge import deduplicate_by_version
from crmflow.operators.records import filter_active, union_by_name
from crmflow.schemas import STAGED_DEAL_SCHEMA
from crmflow.scratch import materialize, resolve_output_dir
from crmflow.sinks.tables import VersionedTable
from crmflow.sources.feeds import FEED_ARRIVAL_ORDER, read_feed
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import STAGING_ARRIVAL_ORDER, read_staging


def build_reporting_tables(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Publish ``reporting/deals`` and ``reporting/calendar`` together and return the deals.

    Unlike the final table, the reporting table has deal stages and dates, includes deliveries
    that are not yet staged, and excludes archived deals.
    """
    staged_df = read_staging(spark, input_dir).select(
        *STAGED_DEAL_SCHEMA.names, *STAGING_ARRIVAL_ORDER
    )
    feed_df = conform_records(
        read_feed(spark, input_dir, "deals"), STAGED_DEAL_SCHEMA, FEED_ARRIVAL_ORDER
    )
    # Staged rows have no delivery number here, so feed rows take precedence on version ties.
    latest_df = deduplicate_by_version(
        union_by_name([staged_df, feed_df]),
        [*FEED_ARRIVAL_ORDER, *STAGING_ARRIVAL_ORDER],
    )
    deals = materialize(
        filter_active(latest_df).select(
            "id",
            "dealname",
            "pipeline",
            "dealstage",
            "dealtype",
            stages.deal_status().alias("status"),
            "amount",
            to_day("createdate").alias("created_day"),
            to_day(coerce_timestamp(col("closedate"))).alias("close_day"),
            coerce_number(col("days_to_close")).alias("days_to_close"),
            "updated_at",
        )
    )
    tables = VersionedTable(spark, f"{resolve_output_dir(spark, output_dir)}/reporting")
    tables.replace_together(
        {
            "deals": deals,
            "calendar": build_date_dimension(deals, "created_day", "close_day"),
        }
    )
    return tables.read(deals.schema, member="deals")


def build_date_dimension(df: DataFrame, *date_columns: str) -> DataFrame:
    """Return one row per day for the full calendar years spanned by ``date_columns``."""
    return (
        df.select(explode(array(*date_columns)).alias("day"))
        .selectExpr("sequence(year(min(day)), year(max(day))) AS years")
        .selectExpr("explode(years) AS year")
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
        )
        .selectExpr(
            "day",
            "year(day) AS year",
            "quarter(day) AS quarter",
            "month(day) AS month",
            "trunc(day, 'month') AS month_start",
            "weekofyear(day) AS iso_week",
            "weekday(day) + 1 AS iso_weekday",
            "weekday(day) >= 5 AS is_weekend",
        )
    )
