"""Sessionize events by key and inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, floor, unix_seconds

from crmflow.functions.dates import MICROS_PER_SECOND, micros_between


def sessionize(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Return each session's ``key``, ``first`` and ``last`` timestamps and ``events`` count.

    A gap longer than ``gap_seconds`` ends a session. Events are pre-aggregated into time buckets
    of that length, which cannot contain such a gap. Each key's window partition then has at most
    one row per bucket, regardless of its event count.
    """
    buckets = events.groupBy(
        key, floor(unix_seconds(time_col) / gap_seconds).alias("slot")
    ).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("events"),
    )
    return merge_sessions(buckets.drop("slot"), key, gap_seconds)


def merge_sessions(
    partial_sessions: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Merge partial sessions (in the ``sessionize`` schema) at most ``gap_seconds`` apart."""
    window = Window.partitionBy(key).orderBy("first", "last")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_micros = micros_between(previous_end, "first")
    return (
        partial_sessions.withColumn(
            "after_pause", gap_micros > gap_seconds * MICROS_PER_SECOND
        )
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(key, "session")
        .agg(F.min("first"), F.max("last"), F.sum("events"))
        .drop("session")
        .toDF(key, "first", "last", "events")
    )
