"""Counts, previews and totals that jobs report about their output."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, struct

from crmflow.functions.json_text import nested_to_json

PREVIEW_ROWS = 5


def count_records(df: DataFrame, *keys: str, name: str = "record_count") -> DataFrame:
    """Count records, overall or per key."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and column count."""
    return df.count(), len(df.columns)


def preview(
    df: DataFrame, arrival_cols: Sequence[str], limit: int = PREVIEW_ROWS
) -> list[dict]:
    """Return the first rows in arrival order, using a per-partition top-N instead of a full sort."""
    # Collect as JSON because Python's datetime cannot represent every timestamp a CRM sends.
    preview_df = (
        df.orderBy(*arrival_cols).limit(limit).select(nested_to_json(struct("*")))
    )
    return [json.loads(row_json) for (row_json,) in preview_df.collect()]


def get_last_arrived_record(df: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Return the last record in arrival order, which may not be the most recently updated."""
    return df.orderBy(*[desc(name) for name in arrival_cols]).limit(1)


def deal_totals() -> list[Column]:
    """Return aggregates for the deal count, the count with an amount, and the total amount."""
    return [
        count("id").alias("deals"),
        count("amount").alias("priced_deals"),
        F.sum("amount").alias("total_amount"),
    ]


def pipeline_summary(deals: DataFrame) -> DataFrame:
    """Aggregate deal counts and total amount per sales pipeline."""
    return deals.groupBy("pipeline").agg(*deal_totals())
