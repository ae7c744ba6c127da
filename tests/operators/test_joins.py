import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from crmflow.operators.joins import BatchKeys, group_join, lookup_join
from crmflow.settings import BROADCAST_KEYS_SETTING
from tests.builders import make_df, collect_rows, collect_values
from tests.plans import get_physical_plan

# Lower the AQE skew join thresholds from hundreds of megabytes so test-sized data exceeds them.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_applies_when_lookup_is_grouped_by_join_key(spark, configure, how):
    configure(SMALL_CLUSTER_SETTINGS)
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(90_000).groupBy((col("id") % 90_000).alias("key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    totals_df = joined_df.groupBy("key").agg(
        F.sum("count").alias("total"), F.max("text")
    )
    hot_key_df = totals_df.orderBy(desc("total")).limit(1)
    assert hot_key_df.collect()[0][:2] == (0, 30_000)
    assert "skew=true" in get_physical_plan(hot_key_df)


def test_exploded_rows_are_not_broadcast_despite_small_size_estimate(spark):
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 1000)) AS id")
    joined_df = lookup_join(
        exploded_df, spark.range(500).withColumn("value", col("id")), ["id"], "inner"
    )
    filtered_df = joined_df.filter("value > 497")
    assert "BuildLeft" not in get_physical_plan(filtered_df)
    assert collect_rows(filtered_df) == [(498, 498), (499, 499)]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(4, True), (3, False)])
def test_batch_keys_are_broadcast_only_up_to_the_limit(
    spark, configure, limit, is_broadcast
):
    configure({**SMALL_CLUSTER_SETTINGS, BROADCAST_KEYS_SETTING: limit})
    batch_keys = BatchKeys(
        make_df(spark, "id bigint", [(1,), (1,), (3,), (9,)]), ["id"]
    )
    matched_df = batch_keys.touched(spark.range(5))
    assert ("Broadcast" in get_physical_plan(matched_df)) == is_broadcast
    assert ("hashpartitioning" in get_physical_plan(matched_df)) != is_broadcast
    assert collect_values(matched_df, "id") == [1, 3]


def test_null_keys_match_only_in_group_join(spark):
    df = make_df(spark, "key string", [("a",), (None,)])
    counts_df = df.groupBy("key").count()
    assert collect_rows(lookup_join(df, counts_df, ["key"])) == [(None, None), ("a", 1)]
    assert collect_rows(group_join(df, counts_df, ["key"])) == [(None, 1), ("a", 1)]


def test_preserves_input_columns_named_like_internal_columns(spark):
    column_names = ["_key_hash", "_group", "_batch_key", "_match"]
    keys_df = spark.range(1)
    df = keys_df.withColumns(dict.fromkeys(column_names, lit("mine")))
    for joined_df in (
        group_join(df, keys_df, ["id"], "left"),
        BatchKeys(keys_df, ["id"]).touched(df),
    ):
        assert collect_rows(joined_df, *column_names) == [("mine",) * 4]
    with_counts_df = lookup_join(df, keys_df.groupBy("id").count(), ["id"], "inner")
    assert collect_rows(with_counts_df) == [(0, *["mine"] * 4, 1)]
