"""Audit replicas of WARC files against each other with Merkle trees.

Records that start in the same offset range are hashed, in order, into a node. Adjacent nodes are
hashed into their parent, up to one root per file and replica. Nodes are keyed by offset, so trees
stay aligned across replicas even when records are missing. The audit compares the roots and
traverses only the mismatched subtrees, down to their records.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    nullif,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from crmflow.llm.frames import Materializer, join_materialized, working_tables
from crmflow.llm.warc import hash_warc_folder
from crmflow.operators.joins import lookup_join
from crmflow.scratch import materialize

# Size of a node's byte range at each tree level below the root.
RANGE_BYTES = (1 << 16, 1 << 21, 1 << 26)

_LOCATION_COLUMNS = ("replica", "file", "offset")
_ABSENT = "absent"
_UNREADABLE = "unreadable"


def audit_replicas(
    leaves_df: DataFrame,
    replicas: Sequence[str],
    range_bytes: Sequence[int] = RANGE_BYTES,
) -> DataFrame:
    """Report each file as intact, or list the records that differ between its replicas.

    ``leaves_df`` comes from ``hash_records`` or ``hash_warc_folder``. The result has ``file``,
    ``status``, ``replica``, ``offset``, ``length``, and the ``found`` and ``expected`` digests.
    ``expected`` is the digest that a strict majority of replicas have at that offset. Statuses:

    - ``intact``: all roots match. The file gets a single row, with the root as both digests.
    - ``corrupt``, ``missing``, ``extra``: the replica's record differs from the majority's, is
      absent, or exists where the majority has none.
    - ``shifted``: the records are valid, but their offsets in the replica differ from the
      majority's. This affects every record after deleted or inserted bytes.
    - ``disputed``: there is no majority, so all replicas are listed.
    - ``unreadable``: the content was null, which never counts as a match.
    - ``unplaced``: the file or offset is null, or the replica is not in ``replicas``.

    Input rows are deduplicated. Different records at the same offset are treated as one, with
    their digests concatenated. Content may be empty or of any length, extra columns are ignored,
    and empty input produces an empty result. Each size in ``range_bytes`` must be a multiple of
    the previous one; the sizes affect only the root digests in the result.
    """
    replicas = sorted(set(replicas))
    if len(replicas) < 2:
        raise ValueError("An audit needs at least two replicas")
    if any(
        wider % narrower
        for narrower, wider in zip(range_bytes, range_bytes[1:], strict=False)
    ):
        raise ValueError("Each range must be a multiple of the one before")
    has_valid_location = col("replica").isin(replicas) & expr(
        "file IS NOT NULL AND offset IS NOT NULL"
    )

    with working_tables(leaves_df.sparkSession) as materializer:
        leaves_df = materializer(
            leaves_df.select(*_LOCATION_COLUMNS, "length", "digest").distinct()
        )
        valid_leaves_df = leaves_df.filter(has_valid_location)
        *branch_levels, roots_df = build_merkle_levels(
            valid_leaves_df, range_bytes, materializer
        )
        comparison_df = roots_df = materializer(_compare(roots_df, len(replicas)))
        parent_width = None
        for nodes, level_width in reversed(
            list(zip(branch_levels, range_bytes, strict=True))
        ):
            comparison_df = _compare(
                _filter_children_of_mismatches(
                    nodes, comparison_df, parent_width, materializer
                ),
                len(replicas),
            )
            parent_width = level_width
        candidates_df = _filter_children_of_mismatches(
            valid_leaves_df, comparison_df, parent_width, materializer
        )

        intact_df = roots_df.filter("agreed").selectExpr(
            "file", "'intact' AS status", "digest AS found", "digest AS expected"
        )
        unplaced_df = leaves_df.filter(~has_valid_location.eqNullSafe(True)).selectExpr(
            *_LOCATION_COLUMNS, "'unplaced' AS status", "length", "digest AS found"
        )
        mismatches_df = _relabel_shifted_records(
            materializer(_find_minority_records(candidates_df, replicas))
        )
        report_df = mismatches_df.unionByName(intact_df, allowMissingColumns=True)
        return materialize(report_df.unionByName(unplaced_df, allowMissingColumns=True))


def audit_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Run ``audit_replicas`` on the WARC files in ``folders``, which is keyed by replica name."""
    leaf_dfs = [
        hash_warc_folder(spark, folder, replica) for replica, folder in folders.items()
    ]
    return audit_replicas(reduce(DataFrame.unionByName, leaf_dfs), list(folders))


def build_merkle_levels(
    leaves_df: DataFrame,
    range_bytes: Sequence[int] = RANGE_BYTES,
    materializer: Materializer = materialize,
) -> list[DataFrame]:
    """Build all Merkle trees bottom-up and return one DataFrame per level, with the roots last.

    Each node has ``replica``, ``file``, the start ``offset`` of its range, and a ``digest`` of
    its children's offsets and digests. The digest is null if any child digest is null.
    """
    levels = []
    for width in (*range_bytes, None):
        children = sort_array(collect_list(struct("offset", "digest")))
        serialized_children = transform(
            children, lambda child: concat_ws(" ", child.offset, child.digest)
        )
        digest = sha2(
            concat_ws("\n", lit(f"level {len(levels)}"), serialized_children), 256
        )
        nodes = (
            (levels[-1] if levels else leaves_df)
            .groupBy("replica", "file", _range_start(width).alias("start"))
            .agg(when(count("digest") == count("*"), digest).alias("digest"))
        )
        levels.append(materializer(nodes.withColumnRenamed("start", "offset")))
    return levels


def _range_start(width: int | None) -> Column:
    """Round ``offset`` down to the start of its range. The root has no width and starts at 0."""
    return col("offset") - pmod("offset", lit(width)) if width else lit(0).cast("long")


def _compare(nodes: DataFrame, replica_count: int) -> DataFrame:
    has_all_digests = (count("*") == replica_count) & (count("digest") == replica_count)
    digests_match = has_all_digests & (F.min("digest") == F.max("digest"))
    agg_exprs = [digests_match.alias("agreed"), F.min("digest").alias("digest")]
    return nodes.groupBy("file", "offset").agg(*agg_exprs)


def _filter_children_of_mismatches(
    nodes: DataFrame,
    parents: DataFrame,
    parent_width: int | None,
    materializer: Materializer,
) -> DataFrame:
    mismatches_df = materializer(
        parents.filter("NOT agreed").selectExpr("file", "offset AS parent")
    )
    children_df = nodes.withColumn("parent", _range_start(parent_width))
    return join_materialized(
        children_df, mismatches_df, ["file", "parent"], "left_semi"
    )


def _find_minority_records(records_df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Take a majority vote on the digest at each offset and report replicas not in a majority."""
    digests = sort_array(collect_set(coalesce("digest", lit(_UNREADABLE))))
    record = struct(
        array_join(digests, "+").alias("digest"), F.max("length").alias("length")
    )
    records_by_offset_df = (
        records_df.groupBy(*_LOCATION_COLUMNS)
        .agg(record.alias("record"))
        .groupBy("file", "offset")
        .agg(map_from_entries(collect_list(struct("replica", "record"))).alias("held"))
    )

    def get_digest(replica: Column) -> Column:
        return coalesce(col("held")[replica]["digest"], lit(_ABSENT))

    def has_majority(candidate: Column) -> Column:
        matching_replicas = F.filter(
            lit(replicas), lambda replica: get_digest(replica) == get_digest(candidate)
        )
        return (2 * size(matching_replicas) > len(replicas)) & (
            get_digest(candidate) != _UNREADABLE
        )

    replica = col("replica")
    majority_replica = col("winner")
    status = (
        when(get_digest(replica).contains(_UNREADABLE), _UNREADABLE)
        .when(majority_replica.isNull(), "disputed")
        .when(get_digest(replica) == get_digest(majority_replica), None)
        .when(get_digest(replica) == _ABSENT, "missing")
        .when(get_digest(majority_replica) == _ABSENT, "extra")
        .otherwise("corrupt")
    )
    actual = col("held")[replica]
    expected = col("held")[majority_replica]
    return (
        records_by_offset_df.withColumn(
            "winner", get(F.filter(lit(replicas), has_majority), 0)
        )
        .withColumn("replica", explode(lit(replicas)))
        .select(
            "file",
            status.alias("status"),
            "replica",
            "offset",
            coalesce(actual["length"], expected["length"]).alias("length"),
            nullif(actual["digest"], lit(_UNREADABLE)).alias("found"),
            expected["digest"].alias("expected"),
        )
        .filter("status IS NOT NULL")
    )


def _relabel_shifted_records(mismatches_df: DataFrame) -> DataFrame:
    """Mark a mismatch ``shifted`` if all its records appear on the other side at another offset."""
    found_df, expected_df = (
        mismatches_df.select("file", "replica", digest_col)
        for digest_col in ("found", "expected")
    )
    moved_df = found_df.intersect(expected_df).withColumn("moved", lit(True))
    flagged_df = mismatches_df
    is_shifted = col("status").isin("corrupt", "missing", "extra")
    for digest_col in ("found", "expected"):
        join_keys = ["file", "replica", digest_col]
        flagged_df = lookup_join(
            flagged_df, moved_df.toDF(*join_keys, f"{digest_col}_moved"), join_keys
        )
        is_shifted &= col(digest_col).isNull() | col(f"{digest_col}_moved")
    status = when(is_shifted, "shifted").otherwise(col("status"))
    return flagged_df.withColumn("status", status).select(*mismatches_df.columns)
