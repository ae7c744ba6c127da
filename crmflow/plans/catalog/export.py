"""Export the property catalog and the allowed values of enumeration properties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, posexplode, when

from crmflow.concurrency import run_concurrently
from crmflow.operators.records import parse_timestamps
from crmflow.operators.summaries import preview, shape
from crmflow.plans.report import JobReport
from crmflow.schemas import PROPERTY_DEFINITION_SCHEMA
from crmflow.scratch import materialize, resolve_output_dir
from crmflow.settings import get_shuffle_partitions
from crmflow.sinks.exports import (
    get_current_export_dir,
    write_csv,
    write_partitioned_csv,
)
from crmflow.sinks.tables import publish
from crmflow.sources.definitions import (
    ALL_STANDARD_TYPES,
    OBJECT_KEY,
    read_latest_responses,
    scan_custom_schemas,
    scan_property_definitions,
)
from crmflow.sources.inputs import Inputs

CATALOG_CSV = "catalog_csv"
DEFAULT_STANDARD_TYPES = ("contacts", "deals")

# Scalar definition attributes only, because CSV does not support nested types.
_ATTRIBUTES = [
    name
    for name in PROPERTY_DEFINITION_SCHEMA.names
    if name not in ("options", "modification_metadata")
]


def join_custom_properties(
    responses: DataFrame, schemas: DataFrame, standard_types: Sequence[str]
) -> DataFrame:
    """Filter responses to standard and existing custom types, and add ``custom_object_name``.

    The number of custom types grows with the number of accounts, so ``schemas`` has no broadcast
    hint. Both sides have one row per join key.
    """
    is_standard = col("object_type").isin(*standard_types)
    return (
        responses.join(schemas, list(OBJECT_KEY), "left")
        .filter(is_standard | isnotnull("schema_name"))
        .withColumn("custom_object_name", when(~is_standard, col("schema_name")))
        .drop("schema_name")
    )


def flag_custom(definitions: DataFrame) -> DataFrame:
    """Add ``is_custom``. Only user-created properties have a creation timestamp."""
    return definitions.withColumn("is_custom", isnotnull("created_at"))


def project_property_definition(definitions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the catalog columns, followed by ``extra_cols``."""
    return (
        parse_timestamps(flag_custom(definitions))
        .select(
            *OBJECT_KEY, *_ATTRIBUTES, "is_custom", "custom_object_name", *extra_cols
        )
        .withColumnRenamed("name", "property_name")
    )


def property_catalog(
    spark: SparkSession, input_dir: Inputs, standard_types: Sequence[str]
) -> DataFrame:
    """Build the catalog, with each definition's position in its response as ``entry_pos``."""
    responses = read_latest_responses(spark, input_dir, attributes=_ATTRIBUTES)
    catalog_responses = join_custom_properties(
        responses, scan_custom_schemas(spark, input_dir), standard_types
    )
    return project_property_definition(
        scan_property_definitions(catalog_responses), "entry_pos"
    )


def write_catalog(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str,
    standard_types: Sequence[str] = DEFAULT_STANDARD_TYPES,
) -> JobReport:
    """Overwrite ``catalog_csv``. Both inputs are read in full before anything is written."""
    catalog_with_pos = materialize(property_catalog(spark, input_dir, standard_types))
    catalog = catalog_with_pos.drop("entry_pos")
    path = f"{output_dir}/{CATALOG_CSV}"
    written, (row_count, _), preview_rows = run_concurrently(
        spark,
        lambda: write_csv(catalog, path),
        lambda: shape(catalog),
        lambda: preview(catalog_with_pos, [*OBJECT_KEY, "entry_pos"]),
    )
    return JobReport(
        get_current_export_dir(spark, path), written, row_count, preview_rows
    ).logged()


def build_property_catalog(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    standard_types: Sequence[str] = DEFAULT_STANDARD_TYPES,
) -> DataFrame:
    """Write one CSV of the current definitions of standard and custom object types."""
    return write_catalog(
        spark, input_dir, resolve_output_dir(spark, output_dir), standard_types
    ).result


def export_catalog_by_object(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    standard_types: Sequence[str] = ALL_STANDARD_TYPES,
) -> DataFrame:
    """Write the catalog as one CSV folder per object type, under ``catalog_by_object_csv``."""
    catalog = property_catalog(spark, input_dir, standard_types).drop("entry_pos")
    # Each custom type writes one file and each standard type many. Directory creation dominates
    # the cost, not data volume, so fix the partition count to stop AQE from coalescing by size.
    num_partitions = get_shuffle_partitions(spark)
    catalog = catalog.repartition(num_partitions, *OBJECT_KEY)
    path = f"{resolve_output_dir(spark, output_dir)}/catalog_by_object_csv"
    written = write_partitioned_csv(
        catalog, path, key="object_type", folder_key="export_of"
    )
    # Spark would start a task for every few small files of the custom types. Coalesce only those,
    # because the large files of the standard types would all end up in the same partition.
    is_standard = col("export_of").isin(*standard_types).eqNullSafe(True)
    standard = written.filter(is_standard)
    custom = written.filter(~is_standard)
    return standard.union(custom.coalesce(num_partitions)).select(
        "export_of",
        *OBJECT_KEY,
        "property_name",
        "label",
        "type",
        "display_order",
        "is_custom",
        "custom_object_name",
    )


def export_property_options(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``property_options``, the lookup table of each property's allowed values."""
    responses = read_latest_responses(spark, input_dir, attributes=["name", "options"])
    exploded_options = scan_property_definitions(responses).select(
        *OBJECT_KEY,
        "entry_pos",
        "name",
        posexplode("options").alias("option_pos", "choice"),
    )
    options = exploded_options.selectExpr(
        *OBJECT_KEY,
        "entry_pos",
        "option_pos",
        "name AS property_name",
        "choice.value AS option_value",
        "choice.label AS option_label",
        "choice.display_order",
        "choice.hidden",
    )
    return publish(options, f"{resolve_output_dir(spark, output_dir)}/property_options")
