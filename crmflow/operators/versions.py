"""Deduplicate rows and select record versions by key.

Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle. Each
task therefore shuffles only its top rows per key, and a hot key with a third of all rows costs no
more than any other. Unlike an aggregate over a struct, this also allows column pruning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    min_by,
    monotonically_increasing_id,
    rank,
)

from crmflow.operators.records import union_by_name


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_cols``, ranked from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_cols`` descending with nulls last."""
    descending = [desc_nulls_last(name) for name in order_cols]
    return top_per_key(df, keys, descending, 1, "_place").drop("_place")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, sorting by ``order_cols`` ascending with nulls last."""
    ascending = [asc_nulls_last(name) for name in order_cols]
    return top_per_key(df, keys, ascending, 1, "_place").drop("_place")


def drop_identical_duplicates(
    df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by key, assuming all rows with the same key are identical.

    ``extra_aggs`` are computed over the duplicates in the same shuffle, e.g. to record their source.
    """
    if not extra_aggs:
        return top_per_key(df, keys, keys, 1, "_place").drop("_place")
    numbered = df.withColumn("_place", monotonically_increasing_id())
    first_values = [
        min_by(name, "_place").alias(name) for name in df.drop(*keys).columns
    ]
    return numbered.groupBy(*keys).agg(*first_values, *extra_aggs)


def merge_layers(
    layers: Sequence[DataFrame],
    keys: Sequence[str],
    key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return all rows for each key from the last layer that contains it.

    ``key_filter`` can exclude keys before the merge.
    """
    if len(layers) == 1:
        return key_filter(layers[0])
    combined = union_by_name(
        df.withColumn("_layer", lit(i)) for i, df in enumerate(layers)
    )
    layer_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("_layer")))
    return (
        key_filter(combined)
        .withColumn("_layer", layer_rank)
        .filter("_layer = 1")
        .drop("_layer")
    )


def overlay_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Upsert later layers into the first, like ``merge_layers`` but for non-null keys only.

    The base layer is not shuffled if the others are small.
    """
    base, *updates = layers
    if not updates:
        return base
    updated_keys = union_by_name(df.select(*keys) for df in updates)
    unchanged = base.join(
        updated_keys, [base[key] == updated_keys[key] for key in keys], "left_anti"
    )
    return union_by_name([unchanged, merge_layers(updates, keys)])
