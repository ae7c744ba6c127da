"""Rebuild a lost final table from staging.

Merging loads sequentially would rewrite the table hundreds of times. Whether an upsert is applied
depends only on the same deal's earlier upsert candidates, so all loads are replayed at once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    zeroifnull,
)

from crmflow.concurrency import run_concurrently
from crmflow.operators.records import filter_keyed
from crmflow.operators.timeline import (
    Timeline,
    first_value,
    next_value,
    greatest_before,
    previous_value,
    running_total,
)
from crmflow.operators.versions import latest_per_key
from crmflow.schemas import FINAL_DEAL_SCHEMA
from crmflow.scratch import materialize
from crmflow.sinks.warehouse import Warehouse
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import STAGING_ARRIVAL_ORDER, read_staging


def replay_staged_loads(
    spark: SparkSession, input_dir: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the final table as if staged loads were merged in order; return per-load metrics."""
    staged = read_staging(spark, input_dir)
    upserts = materialize(_get_applied_upserts(staged))
    final = upserts.filter(isnull("replaced_at")).select(*FINAL_DEAL_SCHEMA.names)
    _, load_metrics = run_concurrently(
        spark,
        lambda: Warehouse(spark, input_dir, output_dir).final.rebuild(
            final, final.count()
        ),
        lambda: materialize(_count_changes_per_load(staged, upserts)),
    )
    totals = Timeline(load_metrics, [], "loaded_at").annotate(
        load_metrics,
        final_rows=running_total(col("inserted")),
        final_amount=running_total(col("amount_change")),
    )
    return totals.selectExpr(
        "loaded_at",
        "staged",
        "rejected",
        "inserted",
        "updated",
        "offers - inserted - updated AS ignored",
        "final_rows",
        "final_amount",
    )


def _get_applied_upserts(staged: DataFrame) -> DataFrame:
    """Return each applied upsert with the previous amount and the time it was superseded."""
    keyed = filter_keyed(staged).select(
        *FINAL_DEAL_SCHEMA.names, "loaded_at", *STAGING_ARRIVAL_ORDER
    )
    timeline = Timeline(keyed, ["id"], "loaded_at")
    candidates = timeline.annotate(
        latest_per_key(
            keyed, ["id", "loaded_at"], ["updated_at", *STAGING_ARRIVAL_ORDER]
        ),
        first_load=first_value("loaded_at"),
        first_version=first_value("updated_at"),
        held_version=greatest_before("updated_at"),
    )
    # A deal inserted with a null version can never be updated.
    upserts = candidates.filter(
        "loaded_at = first_load OR (first_version IS NOT NULL AND updated_at > held_version)"
    )
    return timeline.annotate(
        upserts,
        replaced_amount=previous_value("amount"),
        replaced_at=next_value("loaded_at"),
    )


def _count_changes_per_load(staged: DataFrame, upserts: DataFrame) -> DataFrame:
    staged_counts = staged.groupBy("loaded_at").agg(
        count("*").alias("staged"),
        count_if(isnull("id")).alias("rejected"),
        count_distinct("id").alias("offers"),
    )
    changes = upserts.groupBy("loaded_at").agg(
        expr("count_if(loaded_at = first_load) AS inserted"),
        expr("count_if(loaded_at > first_load) AS updated"),
        F.sum(zeroifnull("amount") - zeroifnull("replaced_amount")).alias(
            "amount_change"
        ),
    )
    return staged_counts.join(changes, "loaded_at", "left").fillna(
        0, ["inserted", "updated"]
    )
