"""Session settings that control task size and parallelism."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS_SETTING = "spark.crmflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
BROADCAST_KEYS_SETTING = "spark.crmflow.maxBroadcastKeys"
DEFAULT_BROADCAST_KEYS = 2_000_000
BUCKET_ROWS_SETTING = "spark.crmflow.bucketRows"
DEFAULT_BUCKET_ROWS = 100_000
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key may be split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of batch keys to broadcast, at eight bytes per key."""
    return int(spark.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS)))


def get_bucket_rows(spark: SparkSession) -> int:
    """Return a keyed table's target rows per bucket, roughly what one key lookup scans per version."""
    return int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Cap listing tasks (normally one per directory) at the shuffle partition count, if not set."""
    if spark.conf.get(LISTING_TASKS_SETTING, None):
        yield
        return
    spark.conf.set(LISTING_TASKS_SETTING, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_SETTING)
