"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target amount divided by its available amount. Each document's copy
count is sampled from a Poisson distribution with that mean. The count is derived from a hash of
the document, so it needs no ranking within a source and is deterministic across task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from crmflow.llm.frames import join_materialized, private_name, uniform_hash
from crmflow.scratch import materialize
from crmflow.settings import get_shuffle_partitions

# Above this sampling rate, a document's copies are generated across multiple tasks.
_COPIES_PER_RUN = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    total: float | None = None,
    size: Column | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Return the available ``amount``, target ``share`` and sampling ``rate`` per ``source``.

    The amount is the document count, or the sum of ``size`` with null and negative values treated
    as 0. ``total`` is the target amount of the mixture and defaults to that of the input. Shares
    are ``weights`` normalized over the non-empty sources; a source without a weight gets 0. If
    ``weights`` is omitted, shares are proportional to ``amount ** (1 / temperature)``, which
    flattens the distribution. Null is treated as its own source.
    """
    if temperature <= 0 or (total or 0) < 0:
        raise ValueError("The temperature must be positive and the total not negative")
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("Weights must be finite and not negative")

    doc_size = lit(1) if size is None else greatest(size, lit(0))
    sources = docs.select(col(source_column).alias("source"), doc_size.alias("amount"))
    sources = sources.groupBy("source").agg(
        F.sum("amount").cast("double").alias("amount")
    )
    weight = (
        F.pow("amount", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = materialize(
        sources.withColumn("weight", when(col("amount") > 0, weight).otherwise(0.0))
    )
    total_amount, total_weight = sources.agg(F.sum("amount"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    target_amount = share * float((total_amount or 0) if total is None else total)
    rate = zeroifnull(try_divide(target_amount, col("amount")))
    return sources.select("source", "amount", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    total: float | None = None,
    size: Column | None = None,
    source_column: str = "source",
    key_columns: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Resample documents at the rates from ``compute_sampling_rates`` and randomize their order.

    Adds a zero-based ``copy_no`` and a ``shuffle_key`` by which the result is globally sorted,
    overwriting existing columns with those names. Both depend only on the seed and key columns.
    Rows with duplicate keys are sampled independently; only the assignment of samples among those
    rows is nondeterministic. Null, empty and long texts get no special handling. Empty input gives
    an empty result.
    """
    source_key_col, rate_col, hash_col, num_copies_col, start_col, copy_no_col = map(
        private_name, ("origin", "rate", "draw", "copies", "first", "number")
    )
    rates = compute_sampling_rates(
        docs, weights, temperature, total, size, source_column
    )
    # Wrap the join key in a struct to make the join null-safe.
    rates = rates.select(
        struct("source").alias(source_key_col), col("rate").alias(rate_col)
    )
    hashed_df = _rehash_duplicates(
        docs.withColumn(hash_col, xxhash64(lit(seed), *key_columns)), hash_col
    )
    keyed_df = hashed_df.withColumn(
        source_key_col, struct(col(source_column).alias("source"))
    )
    copy_batches = (
        join_materialized(keyed_df, rates, [source_key_col])
        .withColumn(
            num_copies_col, poisson_quantile(uniform_hash(hash_col), col(rate_col))
        )
        .withColumn(
            start_col,
            explode(_range_or_null(lit(0), col(num_copies_col), _COPIES_PER_RUN)),
        )
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    if not rates.filter(col(rate_col) > _COPIES_PER_RUN).isEmpty():
        copy_batches = copy_batches.repartition(num_partitions, hash_col, start_col)

    stop = least(col(start_col) + _COPIES_PER_RUN, col(num_copies_col))
    mixed_df = (
        copy_batches.withColumn(
            copy_no_col, explode(_range_or_null(col(start_col), stop))
        )
        .withColumns(
            {
                "copy_no": col(copy_no_col),
                "shuffle_key": uniform_hash(hash_col, copy_no_col),
            }
        )
        .drop(
            source_key_col, rate_col, hash_col, num_copies_col, start_col, copy_no_col
        )
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partitioned_df = mixed_df.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF for ``mean`` exceeds ``probability``.

    The PMF is computed in log space because P(X = 0) underflows for means above 745.
    """

    def make_state(log_pmf: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_pmf.alias("log_mass"), cdf.alias("below"), count.alias("count")
        )

    def update_state(acc: Column, next_count: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_mass"])
        count = when(cdf <= probability, next_count).otherwise(acc["count"])
        return make_state(acc["log_mass"] + log(mean / next_count), cdf, count)

    # The tail probability beyond this bound is less than 1e-17.
    max_count = ceil(mean + 9 * sqrt(mean) + 12).cast("int")
    initial_state = make_state(-mean, lit(0.0), lit(0))
    return aggregate(
        sequence(lit(1), max_count),
        initial_state,
        update_state,
        lambda acc: acc["count"],
    )


def _rehash_duplicates(df: DataFrame, hash_col: str) -> DataFrame:
    """Rehash duplicate ``hash_col`` values, salting each with its row number within the group.

    Otherwise a large group would be dropped or replicated as a unit and sorted by a single task.
    Rows are numbered within each materialized partition, offset by the group's row count in the
    preceding partitions.
    """
    duplicate_hashes = materialize(
        df.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    if duplicate_hashes.isEmpty():
        return df
    partition_col = private_name("part")
    offset_col = private_name("before")
    duplicates_df = join_materialized(df, duplicate_hashes, [hash_col], "left_semi")
    duplicates_df = materialize(
        duplicates_df.withColumn(partition_col, spark_partition_id())
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(hash_col).orderBy(partition_col)
    ) - col("count")
    offsets = (
        duplicates_df.groupBy(hash_col, partition_col)
        .count()
        .select(hash_col, partition_col, preceding_count.alias(offset_col))
    )
    row_number = col(offset_col) + F.row_number().over(
        Window.partitionBy(hash_col, partition_col).orderBy(partition_col)
    )
    rehashed_df = duplicates_df.join(offsets, [hash_col, partition_col]).withColumn(
        hash_col, xxhash64(hash_col, row_number)
    )
    return join_materialized(df, duplicate_hashes, [hash_col], "left_anti").unionByName(
        rehashed_df.drop(partition_col, offset_col)
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    source_weight = zeroifnull(try_element_at(weight_map, col("source").cast("string")))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _range_or_null(start: Column, stop: Column, step: int = 1) -> Column:
    """Return ``range(start, stop, step)`` as an array column, or null if the range is empty."""
    return when(start < stop, sequence(start, stop - 1, lit(step)))
