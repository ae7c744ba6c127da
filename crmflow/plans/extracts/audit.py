"""Audit the completeness, contents and freshness of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, size, zeroifnull

from crmflow.functions.dates import to_day
from crmflow.operators.joins import lookup_join
from crmflow.operators.records import parse_timestamps
from crmflow.operators.summaries import PREVIEW_ROWS, count_records
from crmflow.operators.versions import top_per_key
from crmflow.schemas import prune_record_schema
from crmflow.sources.extracts import read_extracts
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import EXTRACT_KEY, PAGE_INPUTS


def check_page_chains(
    spark: SparkSession, input_dir: Inputs, strict: bool = False
) -> DataFrame:
    """Report whether each extract's pagination completed and which cursor to resume from.

    If ``strict`` is set, raises ``IncompleteExtractError`` when any extract is incomplete.
    """
    extracts = read_extracts(spark, input_dir, *PAGE_INPUTS, strict=strict)
    join_keys = list(EXTRACT_KEY)
    page_counts = extracts.pages.groupBy(*join_keys).agg(
        count("*").alias("landed_pages"),
        expr("count_if(NOT readable) AS unreadable_pages"),
    )
    record_counts = (
        extracts.reached()
        .groupBy(*join_keys)
        .agg(F.sum(size("results")).alias("entries"))
    )
    return (
        extracts.chains.join(page_counts, join_keys)
        .join(record_counts, join_keys, "left")
        .select(
            *page_counts.columns,
            "reached_pages",
            zeroifnull("entries").alias("reached_records"),
            "complete",
            "resume_cursor",
        )
    )


def preview_extracts(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Return each extract's active record count and first five active records by arrival order."""
    pruned_schema = prune_record_schema("id", "updated_at")
    records = read_extracts(
        spark, input_dir, *PAGE_INPUTS, outline=pruned_schema
    ).outlined_records()
    preview_df = top_per_key(
        records, EXTRACT_KEY, ["page_no", "pos"], PREVIEW_ROWS, "row_no"
    )
    return (
        parse_timestamps(preview_df, ["updated_at"])
        .join(count_records(records, *EXTRACT_KEY), list(EXTRACT_KEY))
        .select(*EXTRACT_KEY, "row_no", "id", "updated_at", "record_count")
    )


def extract_freshness(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Report the age of each account's latest complete extract and the number of failures since.

    Exports silently fall back to the latest complete extract, so repeated failures can leave an
    account's data stale without notice. ``age_days`` is relative to the most recently landed page.
    """
    extracts = read_extracts(spark, input_dir, *PAGE_INPUTS)
    account_keys = ["object_type", "account_id"]
    current_extracts = (
        extracts.reached(extracts.current())
        .groupBy(*account_keys)
        .agg(
            F.max("extract_id").alias("current_extract_id"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    report_date = extracts.pages.agg(to_day(F.max("landed_at"))).scalar()
    is_after_current = expr(
        "current_extract_id IS NULL OR extract_id > current_extract_id"
    )
    return (
        lookup_join(extracts.chains, current_extracts, account_keys)
        .groupBy(
            *account_keys, "current_extract_id", col("landed_at").alias("completed_at")
        )
        .agg(count_if(is_after_current).alias("failed_since"))
        .withColumn("age_days", datediff(report_date, to_day("completed_at")))
    )
