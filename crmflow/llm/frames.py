"""DataFrame utilities shared by several operators."""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    forall,
    lit,
    lpad,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from crmflow.operators.components import connected_components
from crmflow.operators.joins import lookup_join
from crmflow.scratch import temporary_folder
from crmflow.settings import get_max_broadcast_keys

Materializer = Callable[[DataFrame], DataFrame]

_ROW_OVERHEAD = 32
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    The tables survive executor loss, so upstream shuffle files are cleaned up as soon as each
    table is written. The tables themselves are deleted when the context exits.
    """
    table_ids = itertools.count()
    with temporary_folder(spark, "work") as folder:

        def materialize_table(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            try:
                df.write.parquet(path)
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize_table


def join_materialized(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a materialized table, broadcasting it if small enough and shuffling otherwise.

    Measuring up front avoids the shuffle of ``df`` that adaptive query execution would start
    before it knew the size. The threshold is the session's broadcast key limit times eight bytes.
    """
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD
    (lookup_bytes,) = lookup_df.agg(F.sum(row_bytes)).first()
    if (lookup_bytes or 0) <= 8 * get_max_broadcast_keys(df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return lookup_join(df, lookup_df, join_keys, how)


def find_linked_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``a``-``b`` edge list to its connected component, ``group``."""
    scoped_edges_df = edges_df.select(lit(0).alias("scope"), "a", "b")
    return connected_components(scoped_edges_df).toDF("node", "group")


def private_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    temp_col = private_name("fields")
    extended_df = df.withColumn(temp_col, struct_col)
    field_cols = {
        field: col(temp_col)[field]
        for field in extended_df.schema[temp_col].dataType.names
    }
    return extended_df.withColumns(field_cols).drop(temp_col)


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def is_finite_vector(vector: Column | str) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite elements."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def to_sortable_string(number: Column) -> Column:
    """Encode a 64-bit integer as a fixed-width string that sorts in numeric order, nulls last."""
    hex_digits = lpad(F.hex(number.cast("long").bitwiseXOR(lit(-(1 << 63)))), 16, "0")
    return coalesce(hex_digits, lit("G" * 16))
