"""Replay archived inputs as JSON landing files, for streams, test runs and recovery drills.

Rows are unchanged and follow their original ingestion path, so the jobs read them exactly as they
read a live landing folder.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size

from crmflow import files
from crmflow.operators.records import union_by_name
from crmflow.schemas import INPUT_SCHEMAS, INT, build_schema
from crmflow.scratch import temporary_folder
from crmflow.sinks.formats import JSON
from crmflow.sinks.tables import VersionedTable
from crmflow.sources.inputs import (
    InputFolder,
    Inputs,
    has_input,
    get_input_folders,
    get_input_path,
    read_archive,
    read_input,
    read_landing_stream,
)


@contextmanager
def landed(spark: SparkSession, inputs: Inputs, name: str) -> Iterator[str]:
    """Yield a temporary landing folder containing the input as JSON files."""
    with temporary_folder(spark, "landing") as landing_dir:
        _write_json(read_input(spark, inputs, name), f"{landing_dir}/{name}")
        yield landing_dir


class ArchiveReplay:
    """Replays an input's archives for one stream into a ``folder`` that persists between runs.

    The stream's checkpoint tracks those files, so no archived row is delivered twice.
    """

    def __init__(
        self, spark: SparkSession, inputs: Inputs, name: str, folder: str
    ) -> None:
        self._spark = spark
        self._inputs = get_input_folders(inputs)
        self._name = name
        self._folder = folder

    def stream(self) -> DataFrame:
        """Stream the replayed rows, each with the ``folder_no`` of its source archive."""
        schema = build_schema(INPUT_SCHEMAS[self._name], folder_no=INT)
        return read_landing_stream(self._spark, f"{self._folder}/{self._name}", schema)

    def waves(
        self,
        key_cols: Sequence[str],
        arrival_col: str,
        num_batches: int,
        max_files: int | None = None,
    ) -> Iterator[None]:
        """Replay rows whose key has not landed, in up to ``num_batches`` ranges of ``arrival_col``.

        Uses more batches if one would otherwise hold more rows than ``max_files`` archive files.
        Yields after each batch, and at least once, unless the same archives have already been
        fully replayed.
        """
        spark = self._spark
        archive_dfs = [
            df.withColumn("folder_no", lit(folder_no))
            for folder_no, folder in enumerate(self._inputs)
            for df in self._stored(folder)
        ]
        if not archive_dfs or files.exists(spark, marker_path := self._receipt()):
            return
        df = union_by_name(archive_dfs)
        if max_files:
            num_batches = max(num_batches, math.ceil(len(df.inputFiles()) / max_files))
        if has_input(spark, self._folder, self._name):
            df = df.join(
                read_input(spark, self._folder, self._name), list(key_cols), "left_anti"
            )

        arrival_value = col(arrival_col).cast("double")
        percentiles = [batch_no / num_batches for batch_no in range(1, num_batches)]
        (boundaries,) = df.agg(
            percentile_approx(arrival_value, percentiles, 30 * num_batches)
        ).first()
        if not boundaries:
            yield
        else:
            pending_dir = f"{self._folder}/waiting-{uuid.uuid4().hex}"
            batch_index = size(
                F.filter(lit(boundaries), lambda boundary: boundary < arrival_value)
            )
            _write_json(df.withColumn("wave", batch_index), pending_dir, "wave")
            for batch_no in range(num_batches):
                if files.exists(
                    spark, partition_dir := f"{pending_dir}/wave={batch_no}"
                ):
                    files.move(
                        spark,
                        partition_dir,
                        f"{self._folder}/{self._name}/{uuid.uuid4().hex}",
                    )
                    yield
        files.create_marker(spark, marker_path)

    def _stored(self, folder: InputFolder) -> list[DataFrame]:
        """Read the folder's archive and its published table, whichever exist."""
        table = VersionedTable(
            self._spark, get_input_path(self._spark, folder, self._name)
        )
        published_dfs = (
            [table.read(INPUT_SCHEMAS[self._name])] if table.exists() else []
        )
        return read_archive(self._spark, folder, self._name) + published_dfs

    def _receipt(self) -> str:
        """Return the completion marker path, hashed from archive sizes and modification times."""
        spark, file_stats = self._spark, []
        for folder in self._inputs:
            path = get_input_path(spark, folder, self._name)
            for archive_path in (
                f"{path}.parquet",
                *VersionedTable(spark, path).folders(),
            ):
                if files.exists(spark, archive_path):
                    file_stats.append(
                        (
                            files.size(spark, archive_path),
                            files.get_modification_time(spark, archive_path),
                        )
                    )
        return f"{self._folder}/replayed-{hashlib.sha256(repr(file_stats).encode()).hexdigest()[:32]}"


def _write_json(df: DataFrame, path: str, *partition_by: str) -> None:
    df.write.options(**JSON.write_options).save(
        path, "json", partitionBy=list(partition_by)
    )
