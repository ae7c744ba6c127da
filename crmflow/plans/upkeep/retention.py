"""Apply a retention policy to stored pages to prevent unbounded growth."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when, zeroifnull

from crmflow.concurrency import run_concurrently
from crmflow.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, micros_between
from crmflow.operators.joins import lookup_join
from crmflow.operators.records import union_by_name
from crmflow.operators.versions import drop_identical_duplicates
from crmflow.schemas import PAGE_SCHEMA
from crmflow.scratch import materialize, resolve_output_dir
from crmflow.sinks.tables import publish
from crmflow.sources.extracts import Extracts, read_extracts
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import (
    EXTRACT_KEY,
    PAGE_INPUTS,
    PAGE_KEY,
    prefilter_pages,
    require_single_field_mapping,
)


def expire_old_extracts(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    keep_days: int = 30,
) -> DataFrame:
    """Publish the stored pages without expired extracts, and return each extract's status.

    Each account's ``current`` extract is retained, as are newer ones, which are ``pending`` because
    late-arriving pages may complete them. Export results are therefore unchanged. Other extracts
    are retained as ``recent`` if any of their pages landed within ``keep_days`` of the latest page
    of that object type; the rest are ``expired``.
    """
    require_single_field_mapping(input_dir)
    expire = partial(
        _apply_retention,
        spark,
        input_dir,
        resolve_output_dir(spark, output_dir),
        keep_days,
    )
    return union_by_name(
        run_concurrently(
            spark, *[partial(expire, object_type) for object_type in PAGE_INPUTS]
        )
    )


def _apply_retention(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str,
    keep_days: int,
    object_type: str,
) -> DataFrame:
    extracts = read_extracts(spark, input_dir, object_type)
    status_df = materialize(_classify_retention_status(extracts, keep_days))
    retained_extracts = status_df.filter("status != 'expired'").select(*EXTRACT_KEY)
    retained_page_keys = materialize(
        lookup_join(
            extracts.pages.select(*PAGE_KEY),
            retained_extracts,
            EXTRACT_KEY,
            "left_semi",
        )
    )
    pages = drop_identical_duplicates(
        prefilter_pages(extracts.raw_pages, retained_page_keys), PAGE_KEY
    )
    pages = pages.join(retained_page_keys.hint("merge"), list(PAGE_KEY), "left_semi")
    published_df = publish(
        pages.select(*PAGE_SCHEMA.names), f"{output_dir}/{PAGE_INPUTS[object_type]}"
    )
    page_counts = published_df.groupBy("account_id", "extract_id").count()
    return status_df.join(page_counts, ["account_id", "extract_id"], "left").select(
        *status_df.columns, zeroifnull("count").alias("kept_pages")
    )


def _classify_retention_status(extracts: Extracts, keep_days: int) -> DataFrame:
    extract_stats = extracts.raw_pages.groupBy(*EXTRACT_KEY).agg(
        F.max("landed_at").alias("last_landed_at"), count("*").alias("landed_rows")
    )
    current_extracts = extracts.current().selectExpr(
        "account_id", "extract_id AS current_id"
    )
    age_micros = micros_between(
        "last_landed_at", extract_stats.agg(F.max("last_landed_at")).scalar()
    )
    status = (
        when(expr("extract_id = current_id"), "current")
        .when(expr("current_id IS NULL OR extract_id > current_id"), "pending")
        .when(age_micros <= keep_days * SECONDS_PER_DAY * MICROS_PER_SECOND, "recent")
        .otherwise("expired")
    )
    return lookup_join(extract_stats, current_extracts, ["account_id"]).select(
        *EXTRACT_KEY, status.alias("status"), "last_landed_at", "landed_rows"
    )
