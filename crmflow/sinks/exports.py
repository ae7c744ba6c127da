"""CSV and JSON exports. Each replaces the previous export and returns the data read back from it.

External tools locate an export through the ``CURRENT`` pointer file in its directory. The file has
a single line naming the current version's subdirectory, and is updated only after a complete write.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from crmflow import files
from crmflow.settings import batched_listing
from crmflow.sinks.formats import CSV, JSON, FileFormat
from crmflow.sinks.tables import VersionedTable

logger = logging.getLogger(__name__)

POINTER_FILE = "CURRENT"


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header. Empty strings read back as null; other strings round-trip."""
    return _write_export(rows, path, CSV)


def write_partitioned_csv(
    rows: DataFrame, path: str, key: str, folder_key: str
) -> DataFrame:
    """Write one CSV partition directory ``<folder_key>=<value>`` per value of ``key``.

    Spark omits partition columns from the data files, so this partitions by a copy of ``key``.
    """
    export_df = rows.withColumn(folder_key, rows[key])
    # Each file gets a new parser, which by default allocates a million characters and 20,480 columns.
    parser_options = {
        "inputBufferSize": "16384",
        "maxColumns": str(len(export_df.columns)),
    }
    file_format = replace(CSV, read_options={**CSV.read_options, **parser_options})
    with batched_listing(rows.sparkSession):
        return _write_export(export_df, path, file_format, [folder_key])


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines files, including null fields."""
    return _write_export(rows, path, JSON)


def write_if_not_empty(
    write_fn: Callable[[DataFrame, str], DataFrame],
    rows: DataFrame,
    path: str,
    row_count: int | None = None,
) -> DataFrame:
    """Call ``write_fn`` unless ``rows`` is empty, so an empty run preserves the previous export.

    Pass ``row_count``, if known, to avoid the ``isEmpty`` action.
    """
    if rows.isEmpty() if row_count is None else row_count == 0:
        logger.warning("No rows to write to %s", path)
        return rows
    return write_fn(rows, path)


def get_current_export_dir(spark: SparkSession, path: str) -> str | None:
    """Return the current directory of the export at ``path``, or ``None`` before its first run."""
    pointer_path = f"{path}/{POINTER_FILE}"
    return (
        f"{path}/{files.read_line(spark, pointer_path)}"
        if files.exists(spark, pointer_path)
        else None
    )


def _write_export(
    rows: DataFrame,
    path: str,
    file_format: FileFormat,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    table = VersionedTable(rows.sparkSession, path, file_format)
    published_df = table.replace(rows, partition_by=partition_by)
    (version_dir,) = table.folders()
    files.write_line(
        table.spark, f"{path}/{POINTER_FILE}", version_dir.rpartition("/")[2]
    )
    logger.info("The current export is %s", version_dir)
    return published_df
