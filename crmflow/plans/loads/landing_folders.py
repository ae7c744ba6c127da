"""Stage deals from multiple landing folders with overlapping data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, sort_array

from crmflow.concurrency import run_concurrently
from crmflow.plans.report import report_incomplete_extracts
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.extracts import read_extracts
from crmflow.sources.inputs import Inputs, get_input_folders


def stage_landing_folders(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Stage active deals from multiple landing folders as one input and return the new rows.

    Page chains can span folders, and each folder may use its own record field names. Pages are
    deduplicated, and ``found_in`` lists the folders that contain each page.
    """
    paths = lit([folder.path for folder in get_input_folders(input_dir)])
    source_folders = sort_array(collect_set(paths[col("folder_no")])).alias("found_in")
    extracts = read_extracts(spark, input_dir, "deals", over_copies=[source_folders])
    records = extracts.whole_records(extracts.reached(), "found_in")
    warehouse = Warehouse(spark, input_dir, output_dir)
    staged_df, _ = run_concurrently(
        spark,
        lambda: warehouse.append_staging(records, keep=["found_in"]),
        lambda: report_incomplete_extracts(
            extracts, f"{warehouse.folder}/deals_incomplete_extracts"
        ),
    )
    return staged_df
