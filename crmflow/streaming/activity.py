"""Streaming deal edit metrics. An edit is a distinct (deal, version) pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, isnotnull
from pyspark.sql.types import DateType

from crmflow.functions.dates import to_day
from crmflow.operators.records import parse_versioned_records
from crmflow.operators.sessions import merge_sessions, sessionize
from crmflow.schemas import LONG, STRING, TIMESTAMP, build_schema
from crmflow.scratch import cached, temporary_table
from crmflow.sources.inputs import Inputs
from crmflow.streaming.runner import StreamJob

BURST_GAP_SECONDS = 30 * 60
MIN_BURST_EDITS = 3

_DAY_KEY = ("account_id", "edit_day")
_COUNT_COLUMNS = ("edits", "edited_deals", "archived_deals")
_ACTIVITY_SCHEMA = build_schema(
    account_id=LONG, edit_day=DateType(), **dict.fromkeys(_COUNT_COLUMNS, LONG)
)
_EDIT_SCHEMA = build_schema(id=STRING, updated_at=TIMESTAMP)
_BURST_SCHEMA = build_schema(
    id=STRING, first_edit=TIMESTAMP, last_edit=TIMESTAMP, edits=LONG
)


class DailyActivityStream(StreamJob):
    """Maintains exact daily distinct counts, using Spark's state store for deduplication.

    Each micro-batch increments the counts of the affected days and upserts only those rows.
    """

    name = "daily_activity"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._activity = self.warehouse.keyed_table(
            "daily_activity", _DAY_KEY, _ACTIVITY_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        counters_expr = """inline(array(
            struct('edits' AS counter, updated_at AS version),
            struct('edited_deals' AS counter, NULL AS version),
            struct(if(archived, 'archived_deals', NULL) AS counter, NULL AS version)
        ))"""
        # Unlike dropDuplicates, groupBy partially aggregates a hot key's rows before the shuffle.
        # It emits every group the batch updated, so keep only those not seen in an earlier batch.
        return (
            parse_versioned_records(stream_df)
            .select(
                "account_id",
                to_day("updated_at").alias("edit_day"),
                "id",
                expr(counters_expr),
            )
            .filter(isnotnull("counter"))
            .withColumn("batch_time", current_timestamp())
            .groupBy("account_id", "edit_day", "id", "counter", "version")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        if self._activity.has(tag):
            # The state store only commits a fully evaluated batch, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()
            return
        increments_df = batch_df.selectExpr(
            "account_id",
            "edit_day",
            *[f"bigint(counter = '{c}') AS {c}" for c in _COUNT_COLUMNS],
        )
        with temporary_table(_sum_daily_activity(increments_df)) as batch_counts_df:
            day_keys = self._activity.keys_of(batch_counts_df)
            counts_df = _sum_daily_activity(
                self._activity.lookup(day_keys).unionByName(batch_counts_df)
            )
            self._activity.update(counts_df, day_keys.count, tag)

    def result(self) -> DataFrame:
        return self._activity.read(_ACTIVITY_SCHEMA)


class EditBurstStream(StreamJob):
    """Incrementally sessionizes edits per deal, keeping sessions below the burst threshold in state.

    This lets a late-arriving edit extend or merge bursts without rescanning the deal's history.
    """

    name = "edit_bursts"

    def __init__(
        self, spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._bursts = self.warehouse.keyed_table("edit_bursts", ["id"], _BURST_SCHEMA)
        self._sessions = self.warehouse.keyed_table(
            "state/edit_sessions", ["id"], _BURST_SCHEMA
        )
        self._edits = self.warehouse.keyed_table(
            "state/deal_edits", _EDIT_SCHEMA.names, _EDIT_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_versioned_records(stream_df).select(*_EDIT_SCHEMA.names)

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            edit_keys = self._edits.keys_of(batch_df)
            seen_df = self._edits.lookup(edit_keys, before=tag)
            unseen_df = batch_df.distinct().join(
                seen_df, _EDIT_SCHEMA.names, "left_anti"
            )
            new_edits_df = self._edits.update(unseen_df, edit_keys.count, tag)
        deal_keys = self._sessions.keys_of(new_edits_df)
        unmerged_df = sessionize(new_edits_df, "id", "updated_at", BURST_GAP_SECONDS)
        unmerged_df = unmerged_df.union(self._sessions.lookup(deal_keys, before=tag))
        merged_df = merge_sessions(unmerged_df, "id", BURST_GAP_SECONDS).toDF(
            *_BURST_SCHEMA.names
        )
        sessions_df = self._sessions.update(merged_df, deal_keys.count, tag)
        # Sessions only grow, so a deal's existing bursts are always replaced and need no delete.
        self._bursts.update(
            sessions_df.filter(col("edits") >= MIN_BURST_EDITS), deal_keys.count, tag
        )

    def result(self) -> DataFrame:
        return self._bursts.read(_BURST_SCHEMA)


def stream_daily_activity(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``daily_activity``: counts of edits and edited deals per account and edit date."""
    return DailyActivityStream(spark, input_dir, output_dir).run(
        every, max_files_per_batch
    )


def stream_edit_bursts(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``edit_bursts``: three or more edits to a deal with gaps of at most 30 minutes."""
    return EditBurstStream(spark, input_dir, output_dir).run(every, max_files_per_batch)


def _sum_daily_activity(activity_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return activity_df.groupBy(*_DAY_KEY).agg(*sum_exprs)
