"""Monthly sales reports."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    last_day,
    lead,
    when,
    year,
    zeroifnull,
)

from crmflow.functions import stages
from crmflow.functions.coerce import coerce_number, coerce_timestamp
from crmflow.functions.dates import to_month
from crmflow.operators.joins import group_join
from crmflow.operators.quantiles import exact_median
from crmflow.operators.records import filter_versioned
from crmflow.operators.versions import latest_per_key
from crmflow.scratch import materialize
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import (
    STAGING_ARRIVAL_ORDER,
    get_current_deals,
    read_staging,
)

_MOVEMENT_SQL = """CASE
    WHEN status != 'open' THEN if(was = 'open', status, NULL)
    WHEN was IS NULL THEN 'new'
    WHEN was != 'open' THEN 'reopened'
    WHEN change > 0 THEN 'raised'
    WHEN change < 0 THEN 'lowered'
END"""


def monthly_won_lost(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Report wins, losses, bookings and the median sales cycle per close month and deal type."""
    keys = ["close_month", "dealtype"]
    is_won = stages.is_won()
    # Pre-aggregate by cycle length so that the median only has to sort a small histogram.
    histogram = materialize(
        get_current_deals(read_staging(spark, input_dir))
        .filter(stages.is_closed())
        .withColumn("close_month", to_month(coerce_timestamp(col("closedate"))))
        .groupBy(*keys, when(is_won, coerce_number(col("days_to_close"))).alias("days"))
        .agg(
            count_if(is_won).alias("won"),
            count_if(stages.is_lost()).alias("lost"),
            F.sum(when(is_won, col("amount"))).alias("won_amount"),
        )
    )
    totals = histogram.groupBy(*keys).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("won", "lost", "won_amount")]
    )
    ytd_window = Window.partitionBy("dealtype", year("close_month")).orderBy(
        "close_month"
    )
    year_to_date = when(isnotnull("close_month"), F.sum("won_amount").over(ytd_window))
    return group_join(
        totals, exact_median(histogram, keys, "days", "won"), keys, "left"
    ).select(
        *keys,
        "won",
        "lost",
        expr("won / (won + lost) AS win_rate"),
        "won_amount",
        col("median").alias("median_days"),
        year_to_date.alias("year_to_date"),
    )


def month_end_open_deals(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Reconstruct the open deal count and amount per stage as of each month end."""
    versions = filter_versioned(read_staging(spark, input_dir))
    last_month = versions.agg(to_month(F.max("updated_at"))).scalar()
    # Aggregate states with the same validity interval before exploding to one row per month.
    intervals = (
        _get_month_end_states(versions)
        .withColumn("until", add_months(lead("month").over(_deal_month_window()), -1))
        .filter(stages.is_open())
        .groupBy("dealstage", "month", "until")
        .agg(count("*").alias("deals"), F.sum("amount").alias("amount"))
    )
    return (
        intervals.withColumn("until", coalesce("until", last_month))
        .withColumn("month", expr("explode(sequence(month, until, INTERVAL 1 MONTH))"))
        .groupBy(last_day("month").alias("month_end"), "dealstage")
        .agg(
            F.sum("deals").alias("open_deals"),
            zeroifnull(F.sum("amount")).alias("open_amount"),
        )
    )


def open_amount_bridge(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Break down the month-over-month change in open amount by movement type.

    A deal's ``movement`` is ``new``, ``reopened``, ``raised``, ``lowered``, ``won`` or ``lost``.
    The cumulative change through a month equals that month's total in ``month_end_open_deals``.
    """
    states = _get_month_end_states(
        filter_versioned(read_staging(spark, input_dir))
    ).select(
        "id",
        "month",
        stages.deal_status().alias("status"),
        zeroifnull(when(stages.is_open(), col("amount"))).alias("open_amount"),
    )
    previous = {
        name: lag(name).over(_deal_month_window()) for name in ("status", "open_amount")
    }
    change = col("open_amount") - zeroifnull(previous["open_amount"])
    return (
        states.withColumns({"was": previous["status"], "change": change})
        .withColumn("movement", expr(_MOVEMENT_SQL))
        .filter(isnotnull("movement"))
        .groupBy(last_day("month").alias("month_end"), "movement")
        .agg(count("*").alias("deals"), F.sum("change").alias("amount_change"))
    )


def _get_month_end_states(versions: DataFrame) -> DataFrame:
    """Return each deal's latest version for every ``month`` in which it changed."""
    monthly = versions.withColumn("month", to_month("updated_at"))
    return latest_per_key(
        monthly, ["id", "month"], ["updated_at", *STAGING_ARRIVAL_ORDER]
    )


def _deal_month_window() -> WindowSpec:
    """Return a window over ``_get_month_end_states``. Even hot keys have only one row per month."""
    return Window.partitionBy("id").orderBy("month")
