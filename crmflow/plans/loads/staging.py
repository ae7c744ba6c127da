"""Load, merge and compact the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, to_json, xxhash64

from crmflow.concurrency import run_concurrently
from crmflow.operators.conform import add_missing_columns
from crmflow.operators.records import filter_active, filter_keyed
from crmflow.operators.versions import latest_per_key
from crmflow.schemas import LONG, STAGED_DEAL_SCHEMA, TIMESTAMP, build_schema
from crmflow.sinks.warehouse import Warehouse, get_null_key_rejects
from crmflow.sources.feeds import deduplicate_deliveries, read_feed
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import STAGING_ARRIVAL_ORDER

# Columns that a merge writes to the final table, in addition to the key and the version.
_MERGE_VALUE_COLUMNS = ("dealname", "amount", "pipeline")
_DUPLICATE_STATS_SCHEMA = build_schema(
    times_staged=LONG, first_loaded_at=TIMESTAMP, variants=LONG
)


def stage_deal_updates(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Cast active deal deliveries to the staging schema, append them, and return the new rows.

    Invalid values become null; their rows are not dropped.
    """
    deliveries = deduplicate_deliveries(
        filter_active(read_feed(spark, input_dir, "deals"))
    )
    staged = Warehouse(spark, input_dir, output_dir).append_staging(deliveries)
    return staged.select("delivery_no", *STAGED_DEAL_SCHEMA.names)


def merge_staging_to_final(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Upsert all staged deals into the final table, keeping the latest version, and return it."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.merge(warehouse.all_staged_deals(), STAGING_ARRIVAL_ORDER)


def compact_staging(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate staging to the latest row per deal version, without affecting merge results.

    Reads the input staging table plus all rows appended in the output directory, and overwrites
    staging in the output directory. ``times_staged`` is the cumulative row count per version;
    ``variants`` above 1 means that the version was staged with conflicting values.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    staged = warehouse.staging_copy()
    # Wrap the version in a struct to make the join key null-safe.
    keyed = filter_keyed(staged).withColumn("version", struct("updated_at"))
    keyed = add_missing_columns(
        keyed, build_schema(warehouse.staging_schema, _DUPLICATE_STATS_SCHEMA)
    )
    keys = ["id", "version"]

    # Store content hashes, even for dropped rows, so later compactions don't double-count variants.
    variant_state = warehouse.table("state/staged_variants")
    hashes = keyed.select(
        *keys, xxhash64(to_json(struct(*_MERGE_VALUE_COLUMNS))).alias("content")
    )
    hashes, _ = run_concurrently(
        spark,
        lambda: variant_state.replace(
            hashes.union(variant_state.read(hashes.schema)).distinct()
        ),
        lambda: warehouse.rejects.append(get_null_key_rejects(staged)),
    )
    duplicate_stats = keyed.groupBy(*keys).agg(
        F.sum(coalesce("times_staged", lit(1))).alias("times_staged"),
        F.min(coalesce("first_loaded_at", "loaded_at")).alias("first_loaded_at"),
    )
    variants = hashes.groupBy(*keys).agg(count("*").alias("variants"))
    latest = latest_per_key(
        keyed.drop(*_DUPLICATE_STATS_SCHEMA.names), keys, STAGING_ARRIVAL_ORDER
    )
    compacted = latest.join(duplicate_stats.join(variants, keys), keys).drop(
        "version", *STAGING_ARRIVAL_ORDER
    )
    written = warehouse.staging.replace(compacted)
    return written.select(
        "staged_no",
        "id",
        "updated_at",
        *_MERGE_VALUE_COLUMNS,
        *_DUPLICATE_STATS_SCHEMA.names
    )
