"""Fault injection for interrupting jobs between writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from crmflow import files


@pytest.fixture
def stopped_at(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Inject and expect a failure just before, or just ``after``, the given table is published."""
    original_create_marker = files.create_marker

    @contextmanager
    def inject_failure(
        table: str, tag: str = "", after: bool = False
    ) -> Iterator[pytest.ExceptionInfo]:
        def create_marker_or_fail(spark: SparkSession, path: str) -> None:
            is_target = f"/{table}/_published/" in path and path.endswith(tag)
            if after or not is_target:
                original_create_marker(spark, path)
            if is_target:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch:
            patch.setattr(files, "create_marker", create_marker_or_fail)
            with pytest.raises(Exception, match="stopped on purpose") as exc_info:
                yield exc_info

    return inject_failure
