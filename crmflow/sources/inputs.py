"""Locate a named input in one or more folders and read it with its declared schema.

An input named ``deal_pages`` combines whichever of these sources exist, across all folders:

- ``deal_pages.parquet``, an archive;
- ``deal_pages/``, a landing folder of newline-delimited ``*.json`` files, read recursively;
- ``deal_pages/``, a table published by one of the jobs.

A folder in which a job published several inputs together resolves to its current version.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crmflow import files
from crmflow.operators.records import union_by_name
from crmflow.operators.versions import overlay_layers
from crmflow.schemas import INPUT_SCHEMAS
from crmflow.sinks.formats import JSON
from crmflow.sinks.tables import VersionedTable

# Maps multi-word record fields to their camelCase names in the raw API.
RAW_FIELD_NAMES = {
    "archived_at": "archivedAt",
    "created_at": "createdAt",
    "object_write_trace_id": "objectWriteTraceId",
    "properties_with_history": "propertiesWithHistory",
    "updated_at": "updatedAt",
}

# These inputs have one row per key. If a key is in several sources, the last takes precedence.
_PRIMARY_KEYS = {"deals_final": ["id"], "custom_schemas": ["object_type_id"]}
# An overwrite of these tables starts from all of the folder's data, so it supersedes that data.
_MIGRATED_TABLES = ("deals_final", "deals_staging")
_LANDING_OPTIONS = {
    **JSON.read_options,
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json*",
}


@dataclass(frozen=True)
class InputFolder:
    """An input folder and the mapping for record fields that its pages name differently."""

    path: str
    field_names: Mapping[str, str] = field(default_factory=dict)


# The input argument of every job: one or more folders, each a path or an ``InputFolder``.
Inputs = str | InputFolder | Sequence[str | InputFolder]


def get_input_folders(inputs: Inputs) -> list[InputFolder]:
    """Normalize ``inputs`` to a list of ``InputFolder`` objects, preserving order."""
    folders = [inputs] if isinstance(inputs, str | InputFolder) else inputs
    return [
        InputFolder(folder) if isinstance(folder, str) else folder for folder in folders
    ]


def has_input(spark: SparkSession, inputs: Inputs, name: str) -> bool:
    """Return whether any folder contains the input, in any format."""
    paths = [
        get_input_path(spark, folder, name) for folder in get_input_folders(inputs)
    ]
    return any(
        files.exists(spark, path + suffix)
        for path in paths
        for suffix in (".parquet", "")
    )


def require_input(spark: SparkSession, inputs: Inputs, name: str) -> None:
    """Raise ``FileNotFoundError`` if any folder is missing or none contains the input."""
    paths = [folder.path for folder in get_input_folders(inputs)]
    if not (
        has_input(spark, inputs, name)
        and all(files.exists(spark, path) for path in paths)
    ):
        raise FileNotFoundError(f"The input {name} is missing from {', '.join(paths)}")


def get_input_path(spark: SparkSession, folder: InputFolder, name: str) -> str:
    """Return the input's directory path, whether or not it exists."""
    *_, root = folder.path, *VersionedTable(spark, folder.path).folders()
    return f"{root}/{name}"


def read_archive(
    spark: SparkSession, folder: InputFolder, name: str
) -> list[DataFrame]:
    """Return the input's Parquet archive as a single-item list, or an empty list if missing."""
    path = f"{get_input_path(spark, folder, name)}.parquet"
    return (
        [spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)]
        if files.exists(spark, path)
        else []
    )


def read_parts(
    spark: SparkSession,
    folder: InputFolder,
    name: str,
    published_schema: StructType | None = None,
) -> list[DataFrame]:
    """Read whichever of the input's archive, landing files and published table the folder has."""
    dfs = read_archive(spark, folder, name)
    path = get_input_path(spark, folder, name)
    if not files.exists(spark, path):
        return dfs
    published_table = VersionedTable(spark, path)
    if name in _MIGRATED_TABLES and published_table.was_replaced():
        dfs = []
    elif not published_table.exists() or published_table.has_other_entries():
        dfs.append(
            spark.read.schema(INPUT_SCHEMAS[name])
            .options(**_LANDING_OPTIONS)
            .json(path)
        )
    if published_table.exists():
        dfs.append(published_table.read(published_schema or INPUT_SCHEMAS[name]))
    return dfs


def read_input(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read the full input. A missing input fails fast; a malformed line fails at scan time."""
    require_input(spark, inputs, name)
    dfs = [
        df
        for folder in get_input_folders(inputs)
        for df in read_parts(spark, folder, name)
    ]
    return (
        overlay_layers(dfs, _PRIMARY_KEYS[name])
        if name in _PRIMARY_KEYS
        else union_by_name(dfs)
    )


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream new files from a landing folder, oldest first. The folder need not exist yet."""
    reader = spark.readStream.schema(schema).options(**_LANDING_OPTIONS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Use a glob pattern because, unlike a literal path, it is allowed to match nothing.
    parent, _, name = path.rpartition("/")
    return reader.json(f"{parent}/{{{name}}}")
