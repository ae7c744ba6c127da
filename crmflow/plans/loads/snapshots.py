"""Load deals from JSON snapshots, either saved documents or deal export output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when, zeroifnull

from crmflow.functions.coerce import coerce_timestamp
from crmflow.operators.records import filter_active
from crmflow.plans.exports.records import write_deal_export
from crmflow.scratch import cached
from crmflow.sinks.warehouse import Warehouse, to_rejects
from crmflow.sources.documents import (
    DOCUMENT_ARRIVAL_ORDER,
    read_exported_records,
    read_records_json,
)
from crmflow.sources.extracts import read_extracts
from crmflow.sources.inputs import Inputs

# Exported snapshots have no version or arrival order, so deduplication breaks ties by content.
_DEDUP_ORDER = ("last_modified", "amount", "dealname", "pipeline")


def load_deals_from_json(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load deals from pretty-printed JSON snapshots and return the final table.

    Malformed documents are rejected. A snapshot without ``updated_at`` can insert a deal but
    never update one.
    """
    documents = read_records_json(spark, input_dir)
    return _load(
        documents, Warehouse(spark, input_dir, output_dir), DOCUMENT_ARRIVAL_ORDER
    )


def load_deal_snapshots(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load exported snapshots from a directory and return the final table.

    Reads the current outputs of ``export_deals`` and ``last_deal_snapshots``.
    Snapshots lack ``updated_at``, so the load is insert-only.
    """
    documents = read_exported_records(spark, input_dir)
    if documents is None:
        raise FileNotFoundError(f"No export has left snapshots in {input_dir}")
    return _load(documents, Warehouse(spark, input_dir, output_dir), _DEDUP_ORDER)


def load_exported_deals(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export the active deals, load only those snapshot files, and return the final table.

    The added ``snapshots`` column holds each deal's row count in staging.
    """
    extracts = read_extracts(spark, input_dir, "deals")
    warehouse = Warehouse(spark, input_dir, output_dir)
    if write_deal_export(extracts, warehouse.folder).record_count:
        documents = read_exported_records(spark, warehouse.folder, with_samples=False)
        _load(documents, warehouse, _DEDUP_ORDER)
    counts = warehouse.staging.read(warehouse.staging_schema).groupBy("id").count()
    final = warehouse.current_final()
    return final.join(counts, "id", "left").select(
        *final.columns, zeroifnull("count").alias("snapshots")
    )


def _load(
    documents: DataFrame, warehouse: Warehouse, tiebreakers: Sequence[str]
) -> DataFrame:
    """Stage and merge documents, parsing them once. Raw text is cached only for rejects."""
    parsed = documents.withColumn("content", when(isnull("record"), col("content")))
    with cached(parsed):
        records = parsed.filter(isnotnull("record")).select("*", "record.*")
        malformed = parsed.filter(isnull("record")).drop("record")
        staged = warehouse.append_staging(filter_active(records))
        source = staged.withColumn(
            "last_modified", coerce_timestamp(col("hs_lastmodifieddate"))
        )
        return warehouse.merge(
            source, tiebreakers, to_rejects(malformed, "unreadable_document")
        )
