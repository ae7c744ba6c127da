import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from crmflow.settings import BUCKET_ROWS_SETTING
from crmflow.sinks import tables
from crmflow.sinks.keyed import KeyedTable
from crmflow.sinks.tables import VersionedTable
from tests.builders import make_failing_df, make_df, collect_rows, collect_values

COLUMNS = "id long, value long"


@pytest.fixture(params=[False, True], ids=["batch", "streamed"])
def keyed(request, spark, configure, output_dir):
    configure({BUCKET_ROWS_SETTING: 50})
    return KeyedTable(
        spark, output_dir, ["id"], StructType.fromDDL(COLUMNS), request.param
    )


def test_lookup_prunes_buckets_by_key(spark, keyed):
    keyed.rebuild(spark.range(1500).selectExpr("id", "-id AS value"), 1500)
    result_df = keyed.lookup(keyed.keys_of(spark.range(7, 9)))
    assert collect_rows(result_df) == [(7, -7), (8, -8)]
    assert len(result_df.inputFiles()) <= 2 < 32 <= len(keyed.read().inputFiles())


def test_updates_replace_all_rows_for_a_key_across_compactions(
    spark, keyed, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AFTER", 3)
    rng = random.Random(0)
    expected = [(key, 0) for key in range(60)]
    keyed.rebuild(make_df(spark, COLUMNS, expected), 60)
    with pytest.raises(PySparkException):
        keyed.update(make_failing_df(spark), 8, "batch-1")
    for batch_id in range(1, 7):
        previous_rows, changes = expected, [
            (rng.randrange(55, 65), batch_id) for _ in range(5)
        ]
        keyed.update(make_df(spark, COLUMNS, changes), 5, f"batch-{batch_id}")
        expected = sorted(
            [row for row in previous_rows if row[0] not in dict(changes)] + changes
        )
        assert len(keyed.folders()) <= 3
    assert collect_rows(VersionedTable(spark, keyed.path).read()) == expected
    assert (
        collect_rows(keyed.lookup(keyed.keys_of(spark.range(99)), before="batch-6"))
        == previous_rows
    )


def test_streaming_appends_are_compacted_without_relisting_files(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AFTER", 3)
    events_table = VersionedTable(spark, output_dir, streamed=True)
    events_table.append(spark.range(1), "batch-0")
    with monkeypatch.context() as patch:
        patch.delattr(tables.files, "list_names")
        for batch_id in (1, 2, 3, 3, 4, 5, 6):
            events_table.append(
                spark.range(batch_id, batch_id + 1), f"batch-{batch_id}"
            )
    assert collect_values(VersionedTable(spark, output_dir).read(), "id") == list(
        range(7)
    )
    assert len(events_table.folders()) <= 3
