"""Streaming deal totals per sales pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from crmflow.operators.conform import conform, conform_records
from crmflow.operators.merge import upsert_by_arrival
from crmflow.operators.records import filter_active, union_by_name
from crmflow.operators.summaries import pipeline_summary
from crmflow.schemas import LONG, DECIMAL, STRING, TIMESTAMP, build_schema
from crmflow.scratch import cached, temporary_table
from crmflow.sources.feeds import FEED_ARRIVAL_ORDER
from crmflow.sources.inputs import Inputs
from crmflow.streaming.runner import StreamJob

_DEAL_STATE_SCHEMA = build_schema(
    id=STRING, amount=DECIMAL, pipeline=STRING, updated_at=TIMESTAMP, delivery_no=LONG
)
_TOTALS_SCHEMA = build_schema(
    pipeline=STRING, deals=LONG, priced_deals=LONG, total_amount=DECIMAL
)


class DealTotalsStream(StreamJob):
    """Updates totals by retracting each affected deal's previous values and adding its new ones."""

    name = "deal_totals"

    def __init__(
        self, spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._totals = self.warehouse.table("deal_totals")
        self._counted = self.warehouse.keyed_table(
            "state/counted_deals", ["id"], _DEAL_STATE_SCHEMA
        )

    def set_up(self) -> None:
        if not self._totals.exists():
            initial_df = conform(self.warehouse.initial_final(), _DEAL_STATE_SCHEMA)
            self._totals.replace(
                pipeline_summary(self._counted.rebuild(initial_df, initial_df.count()))
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return conform_records(filter_active(stream_df), _DEAL_STATE_SCHEMA)

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            keys = self._counted.keys_of(batch_df)
            with temporary_table(
                self._counted.lookup(keys, before=tag)
            ) as old_deals_df:
                new_deals_df = self._counted.update(
                    upsert_by_arrival(old_deals_df, batch_df, FEED_ARRIVAL_ORDER),
                    keys.count,
                    tag,
                )
                totals_df = self._totals.read(_TOTALS_SCHEMA, before=tag)
                self._totals.replace(
                    _update_totals(totals_df, old_deals_df, new_deals_df), tag
                )

    def result(self) -> DataFrame:
        return self._totals.read(_TOTALS_SCHEMA)


def stream_deal_totals(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``deal_totals`` as deliveries update deals or move them between pipelines."""
    return DealTotalsStream(spark, input_dir, output_dir).run(
        every, max_files_per_batch
    )


def _update_totals(
    totals_df: DataFrame, old_deals_df: DataFrame, new_deals_df: DataFrame
) -> DataFrame:
    """Return the totals after subtracting the old deal rows and adding the new ones."""
    measure_cols = totals_df.drop("pipeline").columns
    retractions_df = pipeline_summary(old_deals_df).withColumns(
        {name: -col(name) for name in measure_cols}
    )
    return (
        union_by_name([totals_df, retractions_df, pipeline_summary(new_deals_df)])
        .groupBy("pipeline")
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
        .filter("deals > 0")
        .withColumn("total_amount", expr("if(priced_deals > 0, total_amount, NULL)"))
    )
