"""Reports on open deals (neither won nor lost)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    max_by,
    min_by,
    zeroifnull,
)

from crmflow.functions import stages
from crmflow.functions.coerce import coerce_timestamp
from crmflow.functions.dates import to_day, to_month
from crmflow.functions.evaluation import with_column_no_pushdown
from crmflow.operators.joins import group_join, lookup_join
from crmflow.operators.records import filter_keyed
from crmflow.operators.timeline import previous_value
from crmflow.operators.versions import top_per_key
from crmflow.scratch import materialize
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import (
    get_current_deals,
    build_deal_timeline,
    get_deal_versions,
    read_staging,
)

IDLE_DAYS = 30
TOP_DEALS = 10


def idle_open_deals(
    spark: SparkSession, input_dir: Inputs, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """List open deals that have not been updated for ``idle_days`` or are past their close date.

    Day counts are as of the latest load date, which keeps the report reproducible.
    """
    staged = read_staging(spark, input_dir)
    as_of_date = lit(staged.agg(to_day(F.max("loaded_at"))).first()[0])
    start_times = {
        "idle_days": col("updated_at"),
        "overdue_days": coerce_timestamp(col("closedate")),
        "age_days": col("createdate"),
    }
    return (
        get_current_deals(staged)
        .filter(stages.is_open())
        .withColumns(
            {name: datediff(as_of_date, to_day(ts)) for name, ts in start_times.items()}
        )
        .filter((col("idle_days") >= idle_days) | (col("overdue_days") > 0))
        .select("id", "pipeline", "dealstage", "amount", *start_times)
    )


def top_open_deals(
    spark: SparkSession, input_dir: Inputs, count: int = TOP_DEALS
) -> DataFrame:
    """List the largest open deals per sales pipeline, with the pipeline's total open amount."""
    deal_columns = ("id", "dealname", "dealstage", "amount")
    priced_deals = materialize(
        get_current_deals(read_staging(spark, input_dir))
        .filter(stages.is_open() & isnotnull("amount"))
        .select("pipeline", *deal_columns)
    )
    top_deals = top_per_key(
        priced_deals, ["pipeline"], [desc("amount"), "id"], count, "place"
    )
    totals = priced_deals.groupBy("pipeline").agg(F.sum("amount").alias("open_amount"))
    joined = group_join(top_deals, totals, ["pipeline"])
    return joined.select("pipeline", "place", *deal_columns, "open_amount")


def weighted_open_forecast(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Forecast bookings per expected close month, weighting each stage by its historical win rate.

    A stage's win rate is the share of won deals among the closed deals that passed through it.
    """
    staged = read_staging(spark, input_dir)
    deals = materialize(
        get_current_deals(staged).select("id", "dealstage", "closedate", "amount")
    )
    outcomes = deals.filter(stages.is_closed()).select(
        "id", stages.is_won().alias("won")
    )
    stage_history = filter_keyed(staged).select("id", "dealstage").distinct()
    win_rates = (
        lookup_join(stage_history, outcomes, ["id"], "inner")
        .groupBy("dealstage")
        .agg((count_if("won") / F.count("*")).alias("win_rate"))
    )
    close_month = to_month(coerce_timestamp(col("closedate"))).alias("close_month")
    return (
        deals.filter(stages.is_open())
        .groupBy(close_month, "dealstage")
        .agg(
            F.count("*").alias("open_deals"),
            zeroifnull(F.sum("amount")).alias("open_amount"),
        )
        .join(win_rates, "dealstage", "left")
        .selectExpr(
            "close_month",
            "dealstage",
            "open_deals",
            "open_amount",
            "win_rate",
            "open_amount * win_rate AS expected_amount",
        )
    )


def close_date_slippage(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """List deals whose expected close date slipped, with the number and length of the delays."""
    staged = read_staging(spark, input_dir)
    open_versions = get_deal_versions(staged).filter(stages.is_open())
    with_close_day = with_column_no_pushdown(
        open_versions, "close_day", to_day(coerce_timestamp(col("closedate")))
    )
    close_date_history = build_deal_timeline(staged).annotate(
        with_close_day.filter(isnotnull("close_day")),
        day_before=previous_value("close_day"),
    )
    slippage_days = datediff("close_day", "day_before")
    return (
        close_date_history.groupBy("id")
        .agg(
            count_if(slippage_days > 0).alias("pushes"),
            F.max(slippage_days).alias("longest_push"),
            min_by("close_day", "updated_at").alias("first_close_day"),
            max_by("close_day", "updated_at").alias("last_close_day"),
        )
        .filter("pushes > 0")
        .withColumn("net_days", datediff("last_close_day", "first_close_day"))
    )
