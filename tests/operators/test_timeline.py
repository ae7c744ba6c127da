import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crmflow.operators.timeline import (
    Timeline,
    first_value,
    next_value,
    greatest_before,
    previous_value,
    running_total,
)
from crmflow.settings import HOT_KEY_ROWS_SETTING
from tests.builders import day, make_df, collect_rows
from tests.plans import get_physical_plan

ORDER_VALUE_FACTORIES = {
    "bigint": lambda n: n - 100,
    "string": lambda n: f"e{n:04}",
    "timestamp": day,
}


def brute_force_timeline(rows):
    expected = []
    for key in sorted({row[0] for row in rows}):
        partition_rows = sorted(row for row in rows if row[0] == key)
        values = [value for _, _, value in partition_rows]
        for i, row in enumerate(partition_rows):
            preceding = [value for value in values[:i] if value is not None]
            lag_and_lead = ([None, *values][i], [*values, None][i + 1])
            total = sum(preceding) + (row[2] or 0)
            expected.append(
                (*row, *lag_and_lead, values[0], max(preceding, default=None), total)
            )
    return expected


@pytest.mark.parametrize(
    ("kind", "hot_key_rows"),
    [("bigint", 1000), ("bigint", 1), ("string", 7), ("timestamp", 25)],
)
def test_window_results_are_independent_of_hot_key_splitting(
    spark, configure, kind, hot_key_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    rng = random.Random(4)
    keys = ["hot"] * 20 + ["warm"] * 6 + list("abcdefghijkl")
    rows = [
        (
            rng.choice(keys),
            ORDER_VALUE_FACTORIES[kind](n),
            rng.choice([None, rng.randint(-9, n)]),
        )
        for n in range(300)
    ]
    df = make_df(spark, f"key string, at {kind}, value bigint", rows)
    annotated_df = Timeline(df, ["key"], "at").annotate(
        df,
        before=previous_value("value"),
        after=next_value("value"),
        first=first_value("value"),
        greatest=greatest_before("value"),
        total=running_total(col("value")),
    )
    assert ("Join" in get_physical_plan(annotated_df)) == (hot_key_rows < 300)
    assert collect_rows(annotated_df) == brute_force_timeline(rows)


def test_hot_key_is_split_into_bounded_slices(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: 1000})
    # The hot key's rows fall in a narrow range of the ordering column, as in a day of bulk updates.
    skewed_df = spark.range(90_000).selectExpr(
        "if(id < 30000, -1, id) AS key", "id * id * id AS at"
    )
    slice_sizes_df = (
        Timeline(skewed_df, ["key"], "at")
        .with_slice(skewed_df)
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2500


def test_running_total_is_global_without_partition_keys(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: 10})
    df = spark.range(100)
    totals_df = Timeline(df, [], "id").annotate(df, total=running_total(col("id")))
    assert collect_rows(totals_df) == [(n, n * (n + 1) // 2) for n in range(100)]
