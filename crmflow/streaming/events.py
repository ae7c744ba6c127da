"""Extract completion and deal stage change events for downstream automation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from crmflow.concurrency import run_concurrently
from crmflow.operators.conform import conform, conform_records
from crmflow.operators.joins import lookup_join
from crmflow.operators.records import (
    filter_active,
    tag_object_type,
    parse_versioned_records,
)
from crmflow.operators.timeline import Timeline, greatest_before
from crmflow.operators.versions import drop_identical_duplicates, latest_per_key
from crmflow.schemas import (
    BOOLEAN,
    LONG,
    DECIMAL,
    STRING,
    TIMESTAMP,
    prune_record_schema,
    build_schema,
)
from crmflow.scratch import cached, temporary_table
from crmflow.sources.extracts import check_page_chain, reached_pages
from crmflow.sources.feeds import MIN_DELIVERY_NO, deduplicate_deliveries
from crmflow.sources.inputs import Inputs
from crmflow.sources.pages import (
    PAGE_KEY,
    active_record_count,
    parse_pages,
    get_field_mappings,
)
from crmflow.streaming.runner import PageStreamJob, StreamJob

_EXTRACT_KEY = ["account_id", "extract_id"]
_PAGE_HEADER_SCHEMA = build_schema(
    object_type=STRING,
    account_id=LONG,
    extract_id=STRING,
    page_no=LONG,
    landed_at=TIMESTAMP,
    readable=BOOLEAN,
    after_cursor=STRING,
    next_cursor=STRING,
    active_records=LONG,
    announced=BOOLEAN,
)
_COMPLETION_EVENT_SCHEMA = build_schema(
    account_id=LONG,
    extract_id=STRING,
    page_count=LONG,
    active_records=LONG,
    completed_at=TIMESTAMP,
)

_DEAL_STATE_SCHEMA = build_schema(
    delivery_no=LONG, id=STRING, updated_at=TIMESTAMP, dealstage=STRING, amount=DECIMAL
)
_STAGE_CHANGE_SCHEMA = build_schema(
    delivery_no=LONG,
    id=STRING,
    updated_at=TIMESTAMP,
    from_stage=STRING,
    to_stage=STRING,
    amount=DECIMAL,
)


class ExtractCompletionStream(PageStreamJob):
    """Tracks the pages of incomplete extracts and revalidates the page chains a batch affects.

    State holds page metadata only. Once its event is emitted, an extract keeps a single marker row.
    """

    name = "extract_completion"
    input_name = "contact_pages"

    def __init__(
        self, spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._announcements = self.warehouse.table("completed_contact_extracts")
        self._headers = self.warehouse.keyed_table(
            "state/contact_headers", _EXTRACT_KEY, _PAGE_HEADER_SCHEMA
        )

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        raw_pages_df = tag_object_type(batch_df, "contacts")
        parsed_df = parse_pages(
            raw_pages_df, prune_record_schema(), get_field_mappings(self.input_dir)
        )
        headers_df = conform(
            parsed_df.withColumn("active_records", active_record_count()),
            _PAGE_HEADER_SCHEMA,
        )
        with cached(headers_df):
            keys = self._headers.keys_of(headers_df)
            state_df = self._headers.lookup(keys, before=tag)
            all_pages_df = drop_identical_duplicates(
                state_df.unionByName(headers_df), PAGE_KEY
            )
            emitted_df = state_df.filter("announced").select(*_EXTRACT_KEY)
            with temporary_table(
                lookup_join(all_pages_df, emitted_df, _EXTRACT_KEY, "left_anti")
            ) as pages_df:
                completed_df = self._announcements.append(
                    _summarize_completed_extracts(pages_df), tag
                ).select(*_EXTRACT_KEY)
                markers_df = conform(
                    completed_df.withColumn("announced", lit(True)), _PAGE_HEADER_SCHEMA
                )
                pending_df = lookup_join(
                    pages_df, completed_df, _EXTRACT_KEY, "left_anti"
                )
                self._headers.update(
                    markers_df.unionByName(pending_df), keys.count, tag
                )

    def result(self) -> DataFrame:
        return self._announcements.read(_COMPLETION_EVENT_SCHEMA)


class StageChangeStream(StreamJob):
    """Detects stage changes, carrying each deal's last accepted delivery across batches as state."""

    name = "stage_changes"

    def __init__(
        self, spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._changes = self.warehouse.table("stage_changes")
        self._held = self.warehouse.keyed_table(
            "state/accepted_deliveries", ["id"], _DEAL_STATE_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return conform_records(
            parse_versioned_records(filter_active(stream_df)), _DEAL_STATE_SCHEMA
        )

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            keys = self._held.keys_of(batch_df)
            with temporary_table(
                self._accept(batch_df, self._held.lookup(keys, tag))
            ) as accepted_df:
                transitions_df = accepted_df.filter(
                    "NOT is_first AND NOT dealstage <=> from_stage"
                )
                changes_df = conform(
                    transitions_df.withColumnRenamed("dealstage", "to_stage"),
                    _STAGE_CHANGE_SCHEMA,
                )
                latest_df = latest_per_key(
                    accepted_df.select(*batch_df.columns), ["id"], ["updated_at"]
                )
                run_concurrently(
                    self.spark,
                    lambda: self._changes.append(changes_df, tag),
                    lambda: self._held.update(latest_df, keys.count, tag),
                )

    def result(self) -> DataFrame:
        return self._changes.read(_STAGE_CHANGE_SCHEMA)

    @staticmethod
    def _accept(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the deliveries that advance their deal's version, each with the previous stage."""
        # Sort state from earlier batches first, even ahead of a late duplicate of an old delivery.
        state_df = state_df.withColumn("delivery_no", lit(MIN_DELIVERY_NO))
        # A deal's current delivery has the highest version; the earliest delivery breaks ties.
        ranking_key = expr("struct(updated_at, ~delivery_no AS precedence, dealstage)")
        deliveries_df = state_df.unionByName(
            deduplicate_deliveries(batch_df)
        ).withColumn("claim", ranking_key)
        annotated_df = Timeline(batch_df, ["id"], "delivery_no").annotate(
            deliveries_df, held=greatest_before("claim")
        )
        incoming_df = annotated_df.filter(col("delivery_no") > MIN_DELIVERY_NO)
        return incoming_df.filter(
            "held IS NULL OR updated_at > held.updated_at"
        ).selectExpr("*", "held IS NULL AS is_first", "held.dealstage AS from_stage")


def stream_extract_completion(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one event per contact extract, in the batch where its last missing page arrives."""
    return ExtractCompletionStream(spark, input_dir, output_dir).run(
        every, max_files_per_batch
    )


def stream_stage_changes(
    spark: SparkSession,
    input_dir: Inputs,
    output_dir: str | None = None,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Append an event for each deal stage change, ignoring stale and tied versions."""
    return StageChangeStream(spark, input_dir, output_dir).run(
        every, max_files_per_batch
    )


def _summarize_completed_extracts(pages_df: DataFrame) -> DataFrame:
    return (
        reached_pages(pages_df, check_page_chain(pages_df).filter("complete"))
        .groupBy(*_EXTRACT_KEY)
        .agg(count("*"), F.sum("active_records"), F.max("landed_at"))
        .toDF(*_COMPLETION_EVENT_SCHEMA.names)
    )
