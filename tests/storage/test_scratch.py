from pathlib import Path
from types import SimpleNamespace

import pytest

from crmflow import files
from crmflow.concurrency import run_concurrently
from crmflow.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_dir,
    get_shared_dir,
    temporary_folder,
)


def test_scratch_dirs_are_unique_and_under_configured_dir(spark, tmp_path):
    fake_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: str(tmp_path)}, sparkContext=spark.sparkContext
    )
    first_dir = new_scratch_dir(fake_session, "test")
    second_dir = new_scratch_dir(fake_session, "test")
    assert Path(first_dir).parent == tmp_path
    assert first_dir != second_dir


def test_shared_dir_must_be_configured_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_temporary_folder_is_removed_on_error(spark):
    with pytest.raises(KeyError), temporary_folder(spark, "test") as temp_dir:
        spark.range(1).write.parquet(f"{temp_dir}/rows")
        raise KeyError
    assert not files.exists(spark, temp_dir)
    assert files.exists(spark, get_shared_dir(spark))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
