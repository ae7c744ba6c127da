"""Compute per-group quantiles without loading a whole group into memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnotnull,
    percentile_approx,
    struct,
    when,
)

from crmflow.operators.joins import group_join
from crmflow.operators.timeline import Timeline, running_total
from crmflow.scratch import materialize

# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``count`` and an observed value approximating each named quantile.

    Spark's sketch uses doubles, which are less precise than decimals. A second pass over the
    data maps each estimate back to its exact source value.
    """
    values = materialize(df.select(*keys, value_col))
    as_double = col(value_col).cast("double")
    sketch = percentile_approx(
        as_double, list(probabilities.values()), _SKETCH_ACCURACY
    )
    # The sketch depends on row order, so materialize it to stop task retries from recomputing it.
    estimates = materialize(values.groupBy(*keys).agg(sketch.alias("_estimates")))
    quantile_cols = [
        F.min(when(as_double == get("_estimates", index), col(value_col))).alias(name)
        for index, name in enumerate(probabilities)
    ]
    joined = group_join(values, estimates, keys)
    return joined.groupBy(*keys).agg(count("*").alias("count"), *quantile_cols)


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` as a double from the counts of its distinct values.

    If the total count is even, the median is the mean of the two middle values.
    """
    counts = counts.filter(isnotnull(value_col)).select(
        *keys, struct(*keys).alias("_key"), value_col, col(count_col).alias("_count")
    )
    cumulative_counts = Timeline(counts, ["_key"], value_col).annotate(
        counts, _upto=running_total(col("_count"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("_count").alias("_total"))
    as_double = col(value_col).cast("double")
    lower = F.min(when(expr("2 * _upto >= _total"), as_double))
    upper = F.min(when(expr("2 * _upto > _total"), as_double))
    median = ((lower + upper) / 2).alias("median")
    return group_join(cumulative_counts, totals, keys).groupBy(*keys).agg(median)
