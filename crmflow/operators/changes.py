"""Change detection between property maps and between consecutive full listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    equal_null,
    inline,
    isnull,
    lit,
    map_keys,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from crmflow.operators.timeline import Timeline, next_value, previous_value

NEIGHBOURS = ("previous_listing", "next_listing")


def changed_keys(old: Column, new: Column) -> Column:
    """Return the sorted keys whose values differ. A missing key or map is treated as null."""
    empty_keys = array().cast("array<string>")
    keys = array_union(
        *[coalesce(map_keys(map_col), empty_keys) for map_col in (old, new)]
    )
    return sort_array(F.filter(keys, lambda key: ~equal_null(old[key], new[key])))


def with_neighbours(listings: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the ``NEIGHBOURS`` columns: the previous and next listing, or null if there is none."""
    return timeline.annotate(
        listings,
        previous_listing=previous_value(timeline.order),
        next_listing=next_value(timeline.order),
    )


def diff_listings(
    entries: DataFrame,
    series: Sequence[str],
    listing: str,
    item: str,
    arrival: Sequence[str],
) -> DataFrame:
    """Pair each item in a listing with the same item in the previous listing.

    Each entry has an ``item``, a ``content``, a ``listing`` and that listing's ``NEIGHBOURS``.
    Duplicates resolve to the latest entry by ``arrival``. The result has ``previous_listing`` and
    the ``old`` and ``new`` content, which is null on the side where the item is missing. The first
    listing of a ``series`` produces no rows.
    """
    # An entry is the new side of its own listing's diff and the old side of the next listing's.
    sides = array(
        _comparison_side(earlier="previous_listing", later=listing, is_new=True),
        _comparison_side(earlier=listing, later="next_listing", is_new=False),
    )
    exploded = entries.select(
        *series, item, "content", struct(*arrival).alias("arrival"), inline(sides)
    ).dropna(subset=["earlier", "later"])
    is_new = col("is_new")
    arrival_order = col("arrival")
    return (
        exploded.groupBy(*series, "later", "earlier", item)
        .agg(
            max_by("content", when(~is_new, arrival_order)).alias("old"),
            max_by("content", when(is_new, arrival_order)).alias("new"),
        )
        .withColumnsRenamed({"later": listing, "earlier": "previous_listing"})
    )


def label_changes(df: DataFrame, differences: Column, output_col: str) -> DataFrame:
    """Label items as ``added``, ``removed`` or ``changed``, and drop unchanged items.

    ``differences`` lists what differs between ``old`` and ``new``; it is stored in ``output_col``.
    """
    added_or_removed = when(isnull("old"), "added").when(isnull("new"), "removed")
    return df.withColumns(
        {
            "change": added_or_removed.otherwise("changed"),
            output_col: when(isnull(added_or_removed), differences).otherwise(array()),
        }
    ).filter((col("change") != "changed") | (size(output_col) > 0))


def _comparison_side(earlier: str, later: str, is_new: bool) -> Column:
    return struct(
        col(earlier).alias("earlier"),
        col(later).alias("later"),
        lit(is_new).alias("is_new"),
    )
