"""Readers for deal snapshots (one record per document) in indented JSON files or export output."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from crmflow import files
from crmflow.functions.json_text import with_parsed_json
from crmflow.operators.records import union_by_name
from crmflow.operators.versions import drop_identical_duplicates
from crmflow.schemas import DOCUMENT_SCHEMA, RECORD_SCHEMA
from crmflow.sinks.tables import VersionedTable
from crmflow.sources.inputs import (
    Inputs,
    get_input_folders,
    get_input_path,
    read_archive,
    require_input,
)

DOCUMENT_ARRIVAL_ORDER = ("document_id",)

# Spark reports file names URL-encoded.
_FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS name"


def read_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read raw document text from archives and from ``deal_documents/<document_id>.json``.

    Prefer archives for large numbers of documents: opening a file costs more than parsing it.
    """
    require_input(spark, inputs, "deal_documents")
    dfs = []
    for folder in get_input_folders(inputs):
        dfs += read_archive(spark, folder, "deal_documents")
        if files.exists(spark, path := get_input_path(spark, folder, "deal_documents")):
            dfs.append(_read_files(spark, path))
    documents_df = union_by_name(dfs)
    return (
        drop_identical_duplicates(documents_df, ["document_id", "content"])
        if len(dfs) > 1
        else documents_df
    )


def read_records_json(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read documents with a parsed ``record``, null unless the entire text is a JSON object.

    Raises ``FileNotFoundError`` if there is no documents input.
    """
    return with_parsed_json(
        read_documents(spark, inputs), "record", "content", RECORD_SCHEMA
    )


def read_exported_records(
    spark: SparkSession, inputs: Inputs, with_samples: bool = True
) -> DataFrame | None:
    """Read and parse the current exported snapshots, or return ``None`` if there are none.

    Each document is a line of ``deals_json`` or a sample row from ``last_deal_snapshots``.
    """
    dfs = []
    for folder in get_input_folders(inputs):
        if jsonl_paths := VersionedTable(spark, f"{folder.path}/deals_json").folders():
            dfs.append(spark.read.text(jsonl_paths).toDF("content"))
        samples_table = VersionedTable(spark, f"{folder.path}/last_deal_snapshots")
        if with_samples and samples_table.exists():
            dfs.append(samples_table.read().selectExpr("snapshot AS content"))
    return (
        with_parsed_json(union_by_name(dfs), "record", "content", RECORD_SCHEMA)
        if dfs
        else None
    )


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    contents_df = spark.read.text(folder, wholetext=True).selectExpr(
        _FILE_NAME_SQL, "_metadata.file_modification_time AS saved_at", "value"
    )
    # Spark skips empty files, so detect them from the directory listing without opening any file.
    file_names = [
        name
        for name in files.list_names(spark, folder)
        if not name.startswith(("_", "."))
    ]
    non_empty_files_df = (
        spark.read.format("binaryFile").load(folder).selectExpr(_FILE_NAME_SQL)
    )
    all_files_df = spark.createDataFrame(
        pa.table({"name": pa.array(file_names, pa.string())})
    )
    document_id = regexp_extract("name", r"(\d+)\D*$", 1).try_cast("bigint")
    documents_df = union_by_name(
        [contents_df, all_files_df.join(non_empty_files_df, "name", "left_anti")]
    )
    return documents_df.select(document_id, "saved_at", "value").toDF(
        *DOCUMENT_SCHEMA.names
    )
