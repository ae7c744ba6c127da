"""A wide table of deal deliveries with a column for every property found in the data."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, from_json, to_json

from crmflow.operators.flatten import discover_keys, flatten
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.tables import publish
from crmflow.sources.feeds import deduplicate_deliveries
from crmflow.sources.inputs import Inputs, read_input


def flatten_all_properties(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Flatten all deal deliveries into ``deals_wide`` and return a profile of its property columns.

    The table has one row per delivery: the top-level fields, followed by one column per property
    key, with no limit on the number of keys.
    """
    feed_df = read_input(spark, input_dir, "deal_updates")
    property_keys = discover_keys(feed_df, "properties")
    flat_df = flatten(deduplicate_deliveries(feed_df), {"properties": property_keys})
    wide_df = publish(flat_df, f"{resolve_output_dir(spark, output_dir)}/deals_wide")

    column_indices = range(
        len(wide_df.columns) - len(property_keys), len(wide_df.columns)
    )
    metadata = {
        "place": [f"c{i}" for i in column_indices],
        "path": [f"properties.{key}" for key in property_keys],
        "column_name": wide_df.columns[column_indices.start :],
    }
    return (
        spark.createDataFrame(
            pa.table(metadata, pa.schema(dict.fromkeys(metadata, pa.string())))
        )
        .join(_profile_columns(wide_df, column_indices), "place", "left")
        .selectExpr("path", "column_name", "zeroifnull(filled) AS filled", "longest")
        .withColumn("table_rows", wide_df.agg(count("*")).scalar())
    )


def _profile_columns(df: DataFrame, column_indices: range) -> DataFrame:
    """Return the non-null count (``filled``) and max length (``longest``) of the given columns."""
    # Rename columns by index to keep their names, which may contain any character, out of the SQL.
    renamed_df = df.toDF(*[f"c{i}" for i in range(column_indices.stop)])
    lengths_sql = ", ".join(f"length(c{i}) AS c{i}" for i in column_indices)
    # The JSON omits nulls, so each row explodes to one entry per non-null value, not per column.
    lengths_json = to_json(expr(f"struct({lengths_sql})"), {"ignoreNullFields": "true"})
    return (
        renamed_df.select(
            explode(from_json(lengths_json, "map<string, int>")).alias(
                "place", "length"
            )
        )
        .groupBy("place")
        .agg(count("*").alias("filled"), F.max("length").alias("longest"))
    )
