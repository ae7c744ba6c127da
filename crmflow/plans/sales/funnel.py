"""Funnel conversion and stage transition reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
)

from crmflow.functions import stages
from crmflow.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, micros_between
from crmflow.operators.records import filter_keyed
from crmflow.operators.timeline import previous_value
from crmflow.sources.inputs import Inputs
from crmflow.sources.staging import (
    STAGING_ARRIVAL_ORDER,
    build_deal_timeline,
    get_deal_versions,
    read_staging,
)


def stage_funnel(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Count the deals that reached or passed each stage, per sales pipeline."""
    progress = (
        filter_keyed(read_staging(spark, input_dir))
        .groupBy("id")
        .agg(
            F.max(stages.funnel_step()).alias("progress"),
            max_by("pipeline", struct("updated_at", *STAGING_ARRIVAL_ORDER)).alias(
                "pipeline"
            ),
        )
        .filter(isnotnull("progress"))
    )
    stage_counts = [
        count_if(col("progress") > i) for i in range(len(stages.FUNNEL_STAGES))
    ]
    return (
        progress.groupBy("pipeline")
        .agg(array(*stage_counts).alias("counts"))
        .select(
            "*", posexplode(lit(list(stages.FUNNEL_STAGES))).alias("place", "dealstage")
        )
        .selectExpr(
            "pipeline",
            "place + 1 AS stage_no",
            "dealstage",
            "counts[place] AS reached",
            "try_divide(counts[place], get(counts, place - 1)) AS conversion",
        )
    )


def stage_moves(spark: SparkSession, input_dir: Inputs) -> DataFrame:
    """Count stage transitions and measure the time spent in the preceding stage."""
    staged = read_staging(spark, input_dir)
    timeline = build_deal_timeline(staged)
    versions = get_deal_versions(staged).filter(isnotnull("dealstage"))
    stage_entries = timeline.annotate(
        versions, from_stage=previous_value("dealstage")
    ).filter("NOT dealstage <=> from_stage")
    transitions = timeline.annotate(
        stage_entries, since=previous_value("updated_at")
    ).filter(isnotnull("since"))
    days_in_stage = micros_between("since", "updated_at") / (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return transitions.groupBy("from_stage", col("dealstage").alias("to_stage")).agg(
        count("*").alias("moves"),
        count_distinct("id").alias("deals"),
        avg(days_in_stage).alias("mean_days"),
        F.max(days_in_stage).alias("longest_days"),
    )
