"""Monthly loads of the deal feed that can resume after an interruption at any point."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, max_by, struct
from pyspark.sql.types import DateType

from crmflow.concurrency import run_concurrently
from crmflow.schemas import LONG, DECIMAL, build_schema
from crmflow.scratch import resolve_output_dir
from crmflow.sinks.warehouse import Warehouse, get_null_key_rejects
from crmflow.sources.feeds import (
    FEED_ARRIVAL_ORDER,
    MonthlyBatch,
    get_pending_batches,
    read_feed,
)
from crmflow.sources.inputs import Inputs

_COUNT_COLUMNS = ("staged", "rejected", "inserted", "updated")
LOAD_LOG_SCHEMA = build_schema(
    load_month=DateType(),
    last_delivery_no=LONG,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    final_rows=LONG,
    final_amount=DECIMAL,
)


class MonthlyLoader:
    """Load deliveries in batches by UTC month of receipt, with extra batches for later arrivals.

    Every write is tagged with its batch name, which makes it idempotent. A load is complete once
    it appears in ``deal_load_log``, which is written last and records the last delivery loaded.
    """

    def __init__(self, spark: SparkSession, input_dir: Inputs, output_dir: str) -> None:
        self._spark = spark
        self._feed = read_feed(spark, input_dir, "deals")
        self._warehouse = Warehouse(spark, input_dir, output_dir)
        self._log = self._warehouse.table("deal_load_log")

    def pending(self, until: date | None = None) -> list[MonthlyBatch]:
        """Return the pending batches, in order, for months that start before ``until``."""
        monthly_offsets = (
            self._log.read(LOAD_LOG_SCHEMA)
            .groupBy("load_month")
            .agg(F.max("last_delivery_no"))
        )
        pending_batches = get_pending_batches(
            self._feed, dict(monthly_offsets.collect())
        )
        return [
            batch for batch in pending_batches if until is None or batch.month < until
        ]

    def is_staged(self, batch: MonthlyBatch) -> bool:
        """Return whether a previous run staged the batch, even if more data has arrived since."""
        return self._warehouse.staging.has(batch.name)

    def stage(self, batch: MonthlyBatch) -> DataFrame:
        """Append the batch to staging unless it is already staged, and return its staged rows."""
        return self._warehouse.append_staging(batch.deliveries(self._feed), batch.name)

    def load(self, batch: MonthlyBatch) -> None:
        """Stage, publish and log one batch, skipping steps completed by a previous run."""
        tag, warehouse = batch.name, self._warehouse
        staged_df, _ = run_concurrently(
            self._spark, lambda: self.stage(batch), warehouse.adopt_final
        )
        changes, _ = run_concurrently(
            self._spark,
            lambda: warehouse.publish_changes(staged_df, FEED_ARRIVAL_ORDER, tag),
            lambda: warehouse.rejects.append(get_null_key_rejects(staged_df), tag),
        )
        before_df = warehouse.current_final(before=tag)
        after_df = warehouse.current_final()
        self._log.append(
            _build_log_entry(batch.month, staged_df, changes, before_df, after_df), tag
        )

    def log(self) -> DataFrame:
        """Return each month's summed load counts and the final table totals after its last load."""
        load_order = struct("last_delivery_no")
        return (
            self._log.read(LOAD_LOG_SCHEMA)
            .groupBy("load_month")
            .agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
                *[
                    max_by(name, load_order).alias(name)
                    for name in ("final_rows", "final_amount")
                ],
            )
        )


def load_deals_monthly(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    until: date | None = None,
) -> DataFrame:
    """Run the pending monthly loads of the deal feed in order and return the log for all months.

    Late-arriving deliveries for an already loaded month are picked up by the next run.
    """
    loader = MonthlyLoader(spark, input_dir, resolve_output_dir(spark, output_dir))
    pending_batches = loader.pending(until)
    # Finish interrupted loads from their staged rows first, then check for newer deliveries.
    if interrupted_batches := [
        batch for batch in pending_batches if loader.is_staged(batch)
    ]:
        for batch in interrupted_batches:
            loader.load(batch)
        pending_batches = loader.pending(until)
    for batch in pending_batches:
        loader.load(batch)
    return loader.log()


def resume_stopped_load(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure between staging and publishing the last monthly load, then restart.

    The restarted job recovers its state only from the output directory. Returns the log for all
    months.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    interrupted_loader = MonthlyLoader(spark, input_dir, base_dir)
    if pending_batches := interrupted_loader.pending():
        load_deals_monthly(spark, input_dir, base_dir, until=pending_batches[-1].month)
        interrupted_loader.stage(pending_batches[-1])
    return load_deals_monthly(spark, input_dir, base_dir)


def _build_log_entry(
    month: date,
    staged_df: DataFrame,
    changes: DataFrame,
    before_df: DataFrame,
    after_df: DataFrame,
) -> DataFrame:
    """Build the load log row for one batch.

    The merge never deletes rows, so the insert count equals the increase in the final table's row
    count. The remaining changes are updates.
    """
    final_totals = after_df.selectExpr(
        "struct(count(*) AS final_rows, sum(amount) AS final_amount)"
    )
    batch_stats = staged_df.agg(
        F.max("delivery_no").alias("last_delivery_no"),
        count("*").alias("staged"),
        count_if(isnull("id")).alias("rejected"),
    )
    return (
        batch_stats.withColumns(
            {"load_month": lit(month), "final": final_totals.scalar()}
        )
        .select("*", "final.*")
        .withColumn("inserted", col("final_rows") - before_df.agg(count("*")).scalar())
        .withColumn("updated", changes.agg(count("*")).scalar() - col("inserted"))
        .select(*LOAD_LOG_SCHEMA.names)
    )
