from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from crmflow.llm import tasks
from crmflow.llm.frames import join_materialized, to_sortable_string, working_tables
from crmflow.llm.tasks import map_texts, iter_text_slices
from crmflow.scratch import get_shared_dir
from crmflow.settings import BROADCAST_KEYS_SETTING
from tests.builders import make_df, collect_rows, collect_values
from tests.plans import get_physical_plan


def test_slices_respect_limits_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4)
    slices = iter_text_slices(
        pa.array(["ab", "é", "too long", "", "", "", "a"]), max_rows=3
    )
    assert [batch.to_pylist() for batch in slices] == [
        ["ab", "é"],
        ["too long"],
        ["", "", ""],
        ["a"],
    ]


def test_udf_receives_valid_utf8_and_runs_once_when_filtered(spark):
    # The second text is deliberately invalid UTF-8.
    texts_df = make_df(spark, "raw binary", [(None,), (b"a\xff",)]).selectExpr(
        "string(raw) AS text"
    )
    result_df = texts_df.select(
        map_texts(spark, "text", lambda batch: batch, "string").alias("seen")
    )
    assert collect_values(result_df, "seen") == ["", "a�"]
    assert (
        get_physical_plan(result_df.filter("seen != ''")).count("ArrowEvalPython") == 1
    )


def test_working_tables_use_shared_dir_and_are_deleted_on_exit(spark):
    with working_tables(spark) as materialize:
        materialized_df = materialize(
            spark.range(9).groupBy(col("id") % 2 == 0).count().select("count")
        )
        paths = [Path(urlsplit(uri).path) for uri in materialized_df.inputFiles()]
        assert collect_values(materialized_df, "count") == [4, 5]
    assert Path(urlsplit(get_shared_dir(spark)).path).parent in paths[0].parents
    assert not any(path.exists() for path in paths)


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcast_decision_accounts_for_row_size(
    spark, configure, length, is_broadcast
):
    configure({BROADCAST_KEYS_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_df = make_df(spark, "id long, value string", [(1, "x" * length)])
    joined_df = join_materialized(spark.range(2), lookup_df, ["id"])
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert collect_rows(joined_df) == [(0, None), (1, "x" * length)]


def test_sortable_string_preserves_numeric_order(spark):
    numbers = [-(2**63), -10, -1, 0, 9, 10, 2**63 - 1, None]
    df = make_df(spark, "number long", [(number,) for number in numbers])
    assert [
        row[1]
        for row in collect_rows(df.select(to_sortable_string(col("number")), "number"))
    ] == numbers
