"""Counts, totals and amount quantiles of the current deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from crmflow.operators.quantiles import approximate_quantiles
from crmflow.operators.records import union_by_name
from crmflow.operators.summaries import deal_totals, pipeline_summary
from crmflow.sources.inputs import Inputs, read_input
from crmflow.sources.staging import get_current_deals, read_staging

AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def final_deal_totals(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Report deal counts and amounts per sales pipeline from the current final table."""
    return pipeline_summary(read_input(spark, input_dir, "deals_final"))


def stage_totals_rollup(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Report deals and amounts by sales pipeline and stage, with subtotals and a grand total."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'stage' WHEN 1 THEN 'subtotal' ELSE 'total' END"
    )
    # Spark's rollup emits no grand total for empty input, so always add a placeholder row.
    placeholder_row = spark.range(1, numPartitions=1).drop("id")
    return (
        union_by_name(
            [get_current_deals(read_staging(spark, input_dir)), placeholder_row]
        )
        .rollup("pipeline", "dealstage")
        .agg(level.alias("level"), *deal_totals())
        .filter("deals > 0 OR level = 'total'")
        .selectExpr(
            "level",
            "pipeline",
            "dealstage",
            "deals",
            "priced_deals",
            "total_amount",
            "try_divide(double(total_amount), priced_deals) AS mean_amount",
        )
    )


def approx_amount_quantiles(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Estimate amount quantiles per deal type and stage; these are robust to mistyped amounts."""
    priced_deals = get_current_deals(read_staging(spark, input_dir)).filter(
        isnotnull("amount")
    )
    quantiles = approximate_quantiles(
        priced_deals, ["dealtype", "dealstage"], "amount", AMOUNT_QUANTILES
    )
    return quantiles.withColumnRenamed("count", "deals")
