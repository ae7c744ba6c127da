"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crmflow import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="crmflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path."""
    return f"{get_shared_dir(spark).rstrip('/')}/crmflow-{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a new scratch directory for trial runs."""
    return output_dir or new_scratch_dir(spark, "output")


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a temporary directory and delete it when the context exits."""
    temp_dir = new_scratch_dir(spark, purpose)
    fs, hadoop_path = files.resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    succeeded = False
    try:
        yield temp_dir
        succeeded = True
    finally:
        if succeeded or not keep_on_error:
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, which survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet, deleted on exit so it is safe to use in every micro-batch."""
    with temporary_folder(rows.sparkSession, "table") as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
