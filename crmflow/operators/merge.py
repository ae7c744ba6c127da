"""Version-based upserts into a current-state table.

The target and source must each have one row per key; use ``deduplicate_by_version`` to prepare the
source. An update overwrites the entire target row, even with nulls. Rows are never deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from crmflow.operators.versions import latest_per_key

_IS_CHANGE = "action IN ('insert', 'update')"


def deduplicate_by_version(
    df: DataFrame,
    arrival_cols: Sequence[str],
    key: str = "id",
    version_col: str = "updated_at",
) -> DataFrame:
    """Return the latest row for each non-null key, breaking version ties by latest arrival."""
    return latest_per_key(
        df.filter(isnotnull(key)), [key], [version_col, *arrival_cols]
    )


def plan_merge(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    version_col: str = "updated_at",
) -> DataFrame:
    """Full outer join target and source as ``old`` and ``new`` structs, and add an ``action``.

    ``insert``: the key is only in the source. ``keep``: it is only in the target. ``update``,
    ``same``, ``older``: the source is newer, equal or older. ``blocked``: either version is null.
    """
    old = target.select(key, struct(*target.columns).alias("old"))
    new = source.select(key, struct(*target.columns).alias("new"))
    target_version = col("old")[version_col]
    source_version = col("new")[version_col]
    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "keep")
        .when(source_version > target_version, "update")
        .when(source_version == target_version, "same")
        .when(source_version < target_version, "older")
        .otherwise("blocked")
    )
    return old.join(new, key, "full").withColumn("action", action)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    version_col: str = "updated_at",
) -> DataFrame:
    """Return the target with new keys inserted and rows replaced by strictly newer versions.

    Ties keep the target row, so the merge is idempotent.
    """
    plan = plan_merge(target, source, key, version_col)
    return plan.selectExpr(f"if({_IS_CHANGE}, new, old) AS merged").select("merged.*")


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    version_col: str = "updated_at",
) -> DataFrame:
    """Return only the source rows that ``upsert`` would apply as inserts or updates."""
    return (
        plan_merge(target, source, key, version_col).filter(_IS_CHANGE).select("new.*")
    )


def upsert_by_arrival(
    target: DataFrame,
    source: DataFrame,
    arrival_cols: Sequence[str],
    key: str = "id",
    version_col: str = "updated_at",
) -> DataFrame:
    """Upsert so that the result does not depend on how the source is split into batches.

    Target rows retain their ``arrival_cols``, which are null for rows that predate the first
    batch. Only those initial rows win version ties, and they block all updates if unversioned.
    """
    combined = target.unionByName(source)
    is_initial = isnull(arrival_cols[-1])
    candidates = combined.filter(isnotnull(key)).withColumns(
        {"_frozen": is_initial & isnull(version_col), "_original": is_initial}
    )
    latest = latest_per_key(
        candidates, [key], ["_frozen", version_col, "_original", *arrival_cols]
    )
    return latest.drop("_frozen", "_original")


def select_updates(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    version_col: str = "updated_at",
) -> DataFrame:
    """Return the source rows that are newer than the matching target row."""
    target_versions = target.select(key, version_col).toDF("_held_key", "_held_version")
    is_newer = (col(key) == col("_held_key")) & (
        col(version_col) > col("_held_version")
    )
    return source.join(target_versions, is_newer, "left_semi")


def select_inserts(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source.join(target, key, "left_anti")
