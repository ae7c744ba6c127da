"""Profile property values with mergeable sketches to avoid shuffling the raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
)

from crmflow.operators.records import explode_properties, union_by_name
from crmflow.sources.feeds import FEED_INPUTS, deduplicate_deliveries, read_feed
from crmflow.sources.inputs import Inputs

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_CARDINALITY_PRECISION = 14
# With this many counters, a frequent-items sketch overcounts by at most 0.2% of the values.
_MAX_TRACKED_VALUES = 1500
# A 0.75% threshold therefore reports every value with a frequency of 1% or more, none below 0.5%.
_FREQUENCY_THRESHOLD = 0.0075
_MAX_FREQUENT_VALUES = 200


def approx_property_cardinality(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Estimate each property's cardinality to distinguish categorical values from free text."""
    values = union_by_name(
        _read_non_empty_values(spark, input_dir, object_type)
        for object_type in FEED_INPUTS
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("value", _CARDINALITY_PRECISION))
    return values.groupBy("object_type", "property_name").agg(
        count("*").alias("filled"), least(estimate, count("*")).alias("distinct_values")
    )


def approx_frequent_values(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Find values with a frequency of at least 1% per contact property, such as placeholders."""
    top_k = expr(f"approx_top_k(value, {_MAX_FREQUENT_VALUES}, {_MAX_TRACKED_VALUES})")
    return (
        _read_non_empty_values(spark, input_dir, "contacts")
        .groupBy("property_name")
        .agg(top_k.alias("top"), count("*").alias("filled"))
        .selectExpr(
            "property_name", "inline(top) AS (frequent_value, occurrences)", "filled"
        )
        .filter(f"occurrences > 1 AND occurrences >= {_FREQUENCY_THRESHOLD} * filled")
    )


def _read_non_empty_values(
    spark: SparkSession, input_dir: Inputs, object_type: str
) -> DataFrame:
    deliveries = deduplicate_deliveries(read_feed(spark, input_dir, object_type))
    return explode_properties(deliveries, "object_type").filter("value != ''")
