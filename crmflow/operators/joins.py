"""Joins that tolerate skewed keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from crmflow.settings import get_max_broadcast_keys

# Temporary column names, with a UUID suffix to avoid collisions with the caller's columns.
_KEY_HASH, _GROUP, _BATCH_KEY, _MATCH = (
    f"{prefix}_{uuid.uuid4().hex}"
    for prefix in ("key_hash", "group", "batch_key", "match")
)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split hot keys.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions of ``df`` across tasks. Skew handling only applies if both sides are
    shuffled for this join and nothing downstream relies on that partitioning, which is not the
    case when the lookup was just grouped by ``keys``. Adding a hash of the keys as an extra join
    key satisfies both conditions.
    """
    if how == "inner":
        return _inner_join_via_left_join(df, lookup, keys)
    key_hash = xxhash64(*keys)
    left, right = (side.withColumn(_KEY_HASH, key_hash) for side in (df, lookup))
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def group_join(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe ``lookup_join`` to the result of a ``groupBy``."""
    left = df.withColumn(_GROUP, struct(*keys))
    right = aggregates.withColumn(_GROUP, struct(*keys)).drop(*keys)
    return lookup_join(left, right, [_GROUP], how).drop(_GROUP)


class BatchKeys:
    """The key hashes of a batch, used to find matching rows in a much larger table.

    The batch is counted unless ``count`` is given. If it is small enough, its key hashes are
    broadcast and the table is only scanned; otherwise both sides are shuffled. Hash collisions
    can produce false positives.
    """

    def __init__(
        self, batch: DataFrame, keys: Sequence[str], count: int | None = None
    ) -> None:
        self._hash = xxhash64(*keys).alias(_BATCH_KEY)
        self._hashes = batch.select(self._hash)
        self._remainders: dict[int, set[int]] = {}
        self.count = batch.count() if count is None else count
        self.is_small = self.count <= get_max_broadcast_keys(batch.sparkSession)

    def touched(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key hash appears in the batch."""
        hashed = df.select("*", self._hash)
        if self.is_small:
            matched = hashed.join(broadcast(self._hashes), _BATCH_KEY, "left_semi")
        else:
            matched = lookup_join(
                hashed, self._hashes.distinct(), [_BATCH_KEY], "left_semi"
            )
        return matched.drop(_BATCH_KEY)

    def remainders(self, num_buckets: int) -> set[int]:
        """Return the batch's bucket IDs: the distinct key hashes modulo ``num_buckets``."""
        if num_buckets not in self._remainders:
            buckets = self._hashes.select(pmod(_BATCH_KEY, lit(num_buckets))).distinct()
            self._remainders[num_buckets] = {bucket for (bucket,) in buckets.collect()}
        return self._remainders[num_buckets]


def _inner_join_via_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emulate an inner join with a left join and a generator that drops unmatched rows.

    Spark may broadcast either side of an inner join, based on a size estimate that does not
    account for exploded arrays. With a left join it can only broadcast the lookup.
    """
    packed = lookup.select(*keys, struct(*lookup.drop(*keys).columns).alias(_MATCH))
    matched_cols = inline(when(isnotnull(_MATCH), array(_MATCH)))
    return lookup_join(df, packed, keys).select("*", matched_cols).drop(_MATCH)
