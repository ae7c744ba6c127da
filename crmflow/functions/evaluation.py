"""Evaluate an expensive expression once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for filters that use it.

    Spark pushes a filter below a projection by inlining the expression, which re-evaluates it
    for every reference. It cannot do that with the output of a generator such as ``explode``.
    """
    return df.withColumn(name, explode(array(value)))
