"""Test helpers for inspecting physical plans and execution metrics."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from crmflow.sinks.tables import VersionedTable

# Operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def checked_plans() -> Iterator[None]:
    """Fail if a checkpoint, table write or ``toArrow`` call uses an unscalable operator."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(*args: object) -> object:
            plan = get_physical_plan(
                next(arg for arg in args if isinstance(arg, DataFrame))
            )
            assert not [name for name in UNSCALABLE_OPERATORS if name in plan], plan
            return action(*args)

        return wrapper

    actions = [
        (ClassicDataFrame, "checkpoint"),
        (ClassicDataFrame, "toArrow"),
        (VersionedTable, "_write"),
    ]
    with pytest.MonkeyPatch.context() as patch:
        for cls, name in actions:
            patch.setattr(cls, name, with_plan_check(getattr(cls, name)))
        yield


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Collect the DataFrame and return the total shuffle bytes written by its plan."""
    df.collect()
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains("shuffleBytesWritten"):
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
        children = [node.children().apply(n) for n in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total_bytes


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        task_counts += [
            tracker.getStageInfo(stage_id).numTasks
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]


def with_read_counter(
    reader: Callable[..., DataFrame], counter: Accumulator
) -> Callable[..., DataFrame]:
    """Wrap ``reader`` to increment ``counter`` every time one of its rows is read."""
    count_row_udf = udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    return lambda *args, **kwargs: reader(*args, **kwargs).filter(count_row_udf())
