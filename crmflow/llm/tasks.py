"""Run vectorized Python functions in Spark tasks on size-limited slices."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from crmflow import files
from crmflow.scratch import new_scratch_dir

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20
_PACKAGE = Path(__file__).resolve().parents[1]
_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def write_shared_file(
    spark: SparkSession, purpose: str, suffix: str, content: bytes
) -> str:
    """Write a uniquely named file to the shared scratch directory and return its qualified URI."""
    path = f"{new_scratch_dir(spark, purpose)}/{purpose}-{uuid.uuid4().hex}{suffix}"
    fs, hadoop_path = files.resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size.

    Each batch is buffered several times off-heap, so a size limit is set unless the session already
    has one. The package is not shipped again if it was submitted as an archive.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in _PACKAGE.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE.parent).as_posix(), path.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_shared_file(spark, "library", ".zip", buffer.getvalue())
    )
    _initialized_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_slices(
    texts: pa.Array, max_rows: int = SLICE_ROWS
) -> Iterator[pa.StringArray]:
    """Yield consecutive slices of up to ``SLICE_BYTES``. An oversized text gets its own slice."""
    end_offsets = pc.binary_length(texts).to_numpy().cumsum(dtype=np.int64)
    start = 0
    while start < len(texts):
        stop_by_size = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + SLICE_BYTES, "right"
        )
        stop = int(np.clip(stop_by_size, start + 1, start + max_rows))
        yield texts[start:stop].cast(pa.string())
        start = stop


def map_texts(
    spark: SparkSession,
    text: Column | str,
    function: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of complete, non-null texts."""
    prepare_tasks(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_text_slices(batch, max_rows))
        # Release memory because the Python worker stays alive for reuse by later tasks.
        pa.default_memory_pool().release_unused()

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(sanitize_text(text))
