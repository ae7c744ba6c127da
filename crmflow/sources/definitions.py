"""Readers for property definitions and custom object types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    posexplode,
    reverse,
    size,
    when,
)

from crmflow.operators.versions import latest_per_key
from crmflow.sources.inputs import Inputs, read_input

OBJECT_KEY = ("account_id", "object_type")
ALL_STANDARD_TYPES = ("contacts", "deals", "companies", "tickets")


def select_attributes(responses_df: DataFrame, *attributes: str) -> DataFrame:
    """Select attributes of the ``results`` entries in a way that allows Parquet column pruning."""
    columns = [col(f"results.{name}").alias(name) for name in attributes]
    return responses_df.withColumn("results", arrays_zip(*columns))


def read_latest_responses(
    spark: SparkSession,
    inputs: Inputs,
    *object_types: str,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Read the latest list of definitions for each account and object type.

    Reads all types if ``object_types`` is empty, and all attributes if ``attributes`` is empty.
    """
    responses_df = read_input(spark, inputs, "property_responses")
    if object_types:
        responses_df = responses_df.filter(col("object_type").isin(*object_types))
    if attributes:
        responses_df = select_attributes(responses_df, *attributes)
    return latest_per_key(responses_df, OBJECT_KEY, ["response_id"])


def scan_property_definitions(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per entry, with its index ``entry_pos`` and all its fields."""
    entries_df = responses_df.select(
        "*", posexplode("results").alias("entry_pos", "_entry")
    )
    return entries_df.select("*", "_entry.*").drop("_entry", "results")


def deduplicate_definitions(responses_df: DataFrame) -> DataFrame:
    """Deduplicate ``results`` by name, keeping the last occurrence and dropping unnamed entries."""
    names = col("results.name")

    def is_last_occurrence(entry: Column, pos: Column) -> Column:
        return array_position(reverse(names), entry["name"]) == size("results") - pos

    has_duplicates_or_nulls = size(array_distinct(array_compact(names))) < size(
        "results"
    )
    deduplicated = when(
        has_duplicates_or_nulls, F.filter("results", is_last_occurrence)
    ).otherwise(col("results"))
    return responses_df.withColumn("results", deduplicated)


def scan_custom_schemas(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the current custom object types, each with its ``schema_name``."""
    schemas_df = read_input(spark, inputs, "custom_schemas")
    return schemas_df.selectExpr(
        "account_id", "object_type_id AS object_type", "name AS schema_name"
    )
