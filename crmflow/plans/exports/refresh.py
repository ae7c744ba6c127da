"""Refresh exports month by month, verifying each by reading it back as a consumer would."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import DateType

from crmflow.concurrency import run_concurrently
from crmflow.functions.coerce import coerce_timestamp
from crmflow.functions.dates import start_of_next_month, start_of_day, to_month
from crmflow.operators.records import union_by_name
from crmflow.plans.exports.records import write_contact_export, write_deal_export
from crmflow.schemas import LONG, STRING, TIMESTAMP, build_schema
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.formats import CSV
from crmflow.sinks.keyed import KeyedTable
from crmflow.sources.extracts import read_extracts
from crmflow.sources.inputs import Inputs

logger = logging.getLogger(__name__)

_EXPORT_WRITERS = {"contacts": write_contact_export, "deals": write_deal_export}
_RUN_SCHEMA = build_schema(
    object_type=STRING,
    run_month=DateType(),
    account_id=LONG,
    record_count=LONG,
    distinct_ids=LONG,
    newest_version=TIMESTAMP,
)


def refresh_current_exports(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export contacts and deals as of each month end and return statistics for each run's export.

    Each run uses only the pages that had landed by month end. Rows are counted by following the
    export's ``CURRENT`` file, as a BI tool would. The next call starts by rerunning the last
    processed month.
    """
    refresh = partial(
        _refresh_export, spark, input_dir, resolve_output_dir(spark, output_dir)
    )
    return union_by_name(
        run_concurrently(
            spark, *[partial(refresh, object_type) for object_type in _EXPORT_WRITERS]
        )
    )


def _refresh_export(
    spark: SparkSession, input_dir: Inputs, output_dir: str, object_type: str
) -> DataFrame:
    extracts = read_extracts(spark, input_dir, object_type)
    runs_table = KeyedTable(
        spark, f"{output_dir}/{object_type}_export_runs", ["run_month"], _RUN_SCHEMA
    )
    (last_run_month,) = runs_table.read(_RUN_SCHEMA).agg(F.max("run_month")).first()
    for (month,) in sorted(
        extracts.pages.select(to_month("landed_at")).distinct().collect()
    ):
        if month >= (last_run_month or date.min):
            month_end_extracts = extracts.landed_before(
                start_of_day(start_of_next_month(month))
            )
            if export_dir := _EXPORT_WRITERS[object_type](
                month_end_extracts, output_dir
            ).path:
                logger.info(
                    "After the run for %s the current folder is %s", month, export_dir
                )
                runs_table.update(
                    _compute_export_stats(spark, export_dir, object_type, month),
                    count=0,
                )
    return runs_table.read(_RUN_SCHEMA)


def _compute_export_stats(
    spark: SparkSession, export_dir: str, object_type: str, month: date
) -> DataFrame:
    raw_df = spark.read.options(**CSV.read_options, recursiveFileLookup=True).csv(
        export_dir
    )
    return (
        raw_df.groupBy(lit(object_type), lit(month), col("account_id").cast(LONG))
        .agg(
            count("*"), count_distinct("id"), F.max(coerce_timestamp(col("updated_at")))
        )
        .toDF(*_RUN_SCHEMA.names)
    )
