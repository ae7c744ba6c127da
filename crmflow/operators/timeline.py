"""Skew-resistant ordered window functions that spread hot keys across tasks.

A standard window sorts each key in a single task, and one deal that two integrations keep
overwriting can account for a third of a table. A ``Timeline`` first counts rows per hash bucket.
Keys in hot buckets are range-partitioned into slices by the order column, and each slice is
windowed independently. Carry-over values between slices are computed from one summary row per
slice and joined back. Every other key forms a single slice, and with no hot keys the plan is
just a standard window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    first,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from crmflow.settings import hot_key_rows, get_shuffle_partitions

# A bucket is hot above this multiple of the average bucket size. With the same number of buckets
# per shuffle partition, that is the point at which it would double a task's workload.
_SKEW_FACTOR = 4
_MIN_BUCKETS = 4096
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged.

    ``scan`` applies the window function, both within a slice and across a key's slice summaries.
    ``summarize`` aggregates a slice, given its values and order column. ``combine`` merges the
    results of the two scans.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, str], Column]
    combine: Callable[[Column, Column], Column]


def previous_value(col_name: str) -> WindowMeasure:
    """Build a lag measure: the value in the previous row, or null for a key's first row."""
    return WindowMeasure(
        value=_wrap_in_struct(col_name),
        scan=lambda value, window: lag(value).over(window),
        summarize=max_by,
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


def next_value(col_name: str) -> WindowMeasure:
    """Build a lead measure: the value in the next row, or null for a key's last row."""
    return WindowMeasure(
        value=_wrap_in_struct(col_name),
        scan=lambda value, window: lead(value).over(window),
        summarize=min_by,
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


def first_value(col_name: str) -> WindowMeasure:
    """Build a measure for the column's value in each key's first row."""
    return WindowMeasure(
        value=_wrap_in_struct(col_name),
        scan=lambda value, window: first(value).over(_preceding_rows(window)),
        summarize=min_by,
        combine=lambda local, carried: coalesce(
            carried, local, _wrap_in_struct(col_name)
        )["value"],
    )


def greatest_before(col_name: str) -> WindowMeasure:
    """Build a measure for the maximum over a key's preceding rows, or null if there is none."""
    return WindowMeasure(
        value=col(col_name),
        scan=lambda value, window: F.max(value).over(_preceding_rows(window)),
        summarize=lambda value, _: F.max(value),
        combine=greatest,
    )


def running_total(amount: Column) -> WindowMeasure:
    """Build a per-key cumulative sum of ``amount``, including the current row. Nulls count as 0."""
    return WindowMeasure(
        value=amount,
        scan=lambda value, window: F.sum(value).over(_preceding_rows(window)),
        summarize=lambda value, _: F.sum(value),
        combine=lambda local, carried: (
            zeroifnull(carried) + zeroifnull(local) + zeroifnull(amount)
        ),
    )


class Timeline:
    """A per-key row ordering that splits hot keys into slices.

    ``df`` is only used to choose slice boundaries, so it can be any cheap superset of the rows
    annotated later. In those rows, ``order_col`` must be non-null and unique within each key.
    Nullable keys must be wrapped in a struct. Keys with at most ``hot_key_rows`` rows (by default,
    the session's hot key threshold) are never split.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        hot_key_rows: int | None = None,
    ) -> None:
        self._keys = list(keys)
        self.order = order_col
        self._bucket_count = max(
            _MIN_BUCKETS, _SKEW_FACTOR * get_shuffle_partitions(df.sparkSession)
        )
        self._bucket = pmod(xxhash64(lit(0), *keys), lit(self._bucket_count))
        hot_bucket_sizes, rows_per_slice = self._find_hot_buckets(df, hot_key_rows)
        self._is_hot = self._bucket.isin(sorted(hot_bucket_sizes))
        self._cuts = self._find_cuts(df, rows_per_slice) if hot_bucket_sizes else []

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add a column for each named measure."""
        if not self._cuts:
            return self._scan(df, self._keys, measures, carried=lambda _: lit(None))

        slice_key = [*self._keys, "_slice"]
        summaries = (
            self.with_slice(df.filter(self._is_hot))
            .groupBy(*slice_key)
            .agg(
                *[
                    m.summarize(m.value, self.order).alias(name)
                    for name, m in measures.items()
                ]
            )
        )
        cross_slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carryover = summaries.select(
            *slice_key,
            *[
                m.scan(col(name), cross_slice_window).alias(_carry_column_name(name))
                for name, m in measures.items()
            ],
        )
        # The join and the window use the same partition keys, so the rows are shuffled only once.
        joined = self.with_slice(df).join(carryover, slice_key, "left")
        annotated = self._scan(
            joined,
            slice_key,
            measures,
            carried=lambda name: col(_carry_column_name(name)),
        )
        return annotated.select(*df.columns, *measures)

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the ``_slice`` index. Each (key, slice) group is sorted by a single task."""
        order_type = df.schema[self.order].dataType.simpleString()
        boundaries = lit(self._cuts).cast(f"array<{order_type}>")
        # Binary search for the number of boundaries at or below the row's order value.
        strides = [2**power for power in range(len(self._cuts).bit_length(), -1, -1)]
        slice_index = aggregate(
            lit(strides),
            lit(0),
            lambda index, stride: when(
                try_element_at(boundaries, index + stride) <= col(self.order),
                index + stride,
            ).otherwise(index),
        )
        return df.withColumn("_slice", zeroifnull(when(self._is_hot, slice_index)))

    def _scan(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        measures: dict[str, WindowMeasure],
        carried: Callable[[str], Column],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(self.order)
        return df.withColumns(
            {
                name: measure.combine(
                    measure.scan(measure.value, window), carried(name)
                )
                for name, measure in measures.items()
            }
        )

    def _find_hot_buckets(
        self, df: DataFrame, min_rows: int | None
    ) -> tuple[dict[int, int], int]:
        """Return the row count of each hot bucket and the threshold above which a bucket is hot."""
        min_rows = min_rows or hot_key_rows(df.sparkSession)
        counts = df.groupBy(self._bucket).count().filter(col("count") > min_rows)
        sizes = dict(counts.collect())
        threshold = max(
            min_rows, math.ceil(_SKEW_FACTOR * sum(sizes.values()) / self._bucket_count)
        )
        return {
            bucket: size for bucket, size in sizes.items() if size > threshold
        }, threshold

    def _find_cuts(self, df: DataFrame, rows_per_slice: int) -> list[str]:
        """Sample the hot buckets for slice boundaries about ``rows_per_slice`` rows apart.

        The choice of boundaries does not affect the results.
        """
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample = (
            df.filter(self._is_hot)
            .select(self.order)
            .sample(samples_per_slice / rows_per_slice, seed=0)
        )
        # There are fewer slices than buckets, so the sample does not grow with the table.
        (sorted_values,) = sample.agg(
            sort_array(collect_list(self.order)).cast("array<string>")
        ).first()
        return list(dict.fromkeys(sorted_values[samples_per_slice::samples_per_slice]))


def _wrap_in_struct(col_name: str) -> Column:
    """Wrap the column in a struct to distinguish a null value from a missing row."""
    return struct(col(col_name).alias("value"))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _carry_column_name(measure_name: str) -> str:
    return f"_carried_{measure_name}"
