"""Streaming loads of deals into staging and the final table."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from crmflow.concurrency import run_concurrently
from crmflow.functions.coerce import coerce_timestamp
from crmflow.operators.conform import conform_records
from crmflow.operators.merge import upsert_by_arrival
from crmflow.operators.records import (
    filter_active,
    filter_versioned,
    tag_object_type,
    parse_versioned_records,
)
from crmflow.operators.versions import earliest_per_key
from crmflow.schemas import (
    FINAL_DEAL_SCHEMA,
    LINEAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from crmflow.scratch import cached
from crmflow.sinks.warehouse import to_rejects, get_null_key_rejects
from crmflow.sources.feeds import FEED_ARRIVAL_ORDER, deduplicate_deliveries
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import (
    PAGE_ARRIVAL_ORDER,
    parse_pages,
    scan_records,
    get_field_mappings,
    get_unreadable_pages,
)
from crmflow.streaming.runner import PageStreamJob, StreamJob

_VERSION_SCHEMA = build_schema(id=STRING, updated_at=TIMESTAMP)


class DealLoadStream(PageStreamJob):
    """Stages and upserts every readable page. Upserts never delete, so page chains need no check."""

    name = "load_deals"
    input_name = "deal_pages"

    def set_up(self) -> None:
        self.warehouse.adopt_final()

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        pages_df = parse_pages(
            tag_object_type(batch_df, "deals"),
            spellings=get_field_mappings(self.input_dir),
        )
        with cached(pages_df):
            records_df = filter_active(scan_records(pages_df))
            staged_df, row_count, loaded_at = self._stage(records_df, tag)
            # Recasting only the null-id records is cheaper than reading all staged rows back.
            typed_df = conform_records(
                records_df.withColumn("loaded_at", loaded_at), staged_df.schema
            )
            unreadable_df = to_rejects(
                get_unreadable_pages(pages_df), "unreadable_page"
            )
            rejects_df = get_null_key_rejects(typed_df).union(unreadable_df)
            run_concurrently(
                self.spark,
                lambda: self.warehouse.rejects.append(rejects_df, tag),
                lambda: self._publish_changes(staged_df, row_count, tag),
            )

    def result(self) -> DataFrame:
        return self.warehouse.current_final()

    def _stage(self, records_df: DataFrame, tag: str) -> tuple[DataFrame, int, Column]:
        """Append the records to staging and return the staged rows, row count and ``loaded_at``.

        Both metrics are observed during the write, or read back if the batch was staged before a
        restart.
        """
        metric_exprs = count("*").alias("rows"), unix_micros(F.max("loaded_at")).alias(
            "micros"
        )
        already_staged = self.warehouse.staging.has(tag)
        observation = Observation()
        # current_timestamp() is constant within a query, so this matches the value staging stores.
        timestamped_df = records_df.withColumn("loaded_at", current_timestamp())
        staged_df = self.warehouse.append_staging(
            timestamped_df.observe(observation, *metric_exprs), tag
        )
        metrics = (
            staged_df.agg(*metric_exprs).first() if already_staged else observation.get
        )
        return (
            staged_df,
            metrics["rows"],
            timestamp_micros(lit(metrics["micros"]).cast("long")),
        )

    def _publish_changes(self, staged_df: DataFrame, row_count: int, tag: str) -> None:
        # The final table stores each row's page lineage, so ties between two pages resolve the
        # same way whether or not the pages arrive in the same batch.
        final_table = self.warehouse.final
        schema = build_schema(FINAL_DEAL_SCHEMA, LINEAGE_SCHEMA)
        keys = final_table.keys_of(staged_df, row_count)
        target_df = final_table.lookup(keys, tag, schema).withColumn(
            "is_offer", lit(False)
        )
        source_df = staged_df.select(*schema.names, lit(True).alias("is_offer"))
        changes_df = (
            upsert_by_arrival(target_df, source_df, PAGE_ARRIVAL_ORDER)
            .filter("is_offer")
            .drop("is_offer")
        )
        final_table.update(changes_df, keys.count, tag)


class DeduplicatedStagingStream(StreamJob):
    """Appends deal versions to staging, skipping those in its initial data or an earlier batch."""

    name = "stage_once"

    def __init__(
        self, spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._seen = self.warehouse.keyed_table(
            "state/staged_versions", _VERSION_SCHEMA.names, _VERSION_SCHEMA
        )

    def set_up(self) -> None:
        if not self._seen.exists() and self.warehouse.staging.exists():
            versions_df = filter_versioned(self.result()).select(*_VERSION_SCHEMA.names)
            self._seen.rebuild(versions_df.distinct(), versions_df.count())

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        with cached(filter_active(batch_df)) as deliveries_df:
            invalid_df = deliveries_df.filter(
                isnull("id") | isnull(coerce_timestamp(col("updated_at")))
            )
            reason = when(isnull("id"), "null_id").otherwise("no_version")
            rejects_df = to_rejects(deduplicate_deliveries(invalid_df), reason)
            run_concurrently(
                self.spark,
                lambda: self._stage_unseen(parse_versioned_records(deliveries_df), tag),
                lambda: self.warehouse.rejects.append(rejects_df, tag),
            )

    def result(self) -> DataFrame:
        staged_df = self.warehouse.staging.read(self.warehouse.staging_schema)
        return staged_df.select(
            *_VERSION_SCHEMA.names, "delivery_no", "dealname", "amount", "pipeline"
        )

    def _stage_unseen(self, deliveries_df: DataFrame, tag: str) -> None:
        keys = self._seen.keys_of(deliveries_df)
        versions_df = earliest_per_key(
            deliveries_df, _VERSION_SCHEMA.names, FEED_ARRIVAL_ORDER
        )
        unseen_df = versions_df.join(
            self._seen.lookup(keys, before=tag), _VERSION_SCHEMA.names, "left_anti"
        )
        staged_df = self.warehouse.append_staging(unseen_df, tag)
        self._seen.update(staged_df.select(*_VERSION_SCHEMA.names), keys.count, tag)


def stream_load_deals(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert deals into the final table as API pages land, and return the table."""
    return DealLoadStream(spark, input_dir, output_dir).run(every, max_files_per_batch)


def stream_stage_once(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate the feed into staging, keeping the first delivery of each deal version."""
    return DeduplicatedStagingStream(spark, input_dir, output_dir).run(
        every, max_files_per_batch
    )
