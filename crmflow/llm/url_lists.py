"""Filter captured URLs against the blocklists and allowlists in effect at fetch time.

Timestamped list entries are converted to validity intervals. Each capture is exploded into the
patterns that could match it, and an as-of join finds the interval active at fetch time for each
pattern. The join sorts captures and intervals into one timeline per pattern, so its cost scales
with their sum rather than their product. Timelines of hot hosts are split to mitigate skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    unix_micros,
    when,
    xxhash64,
)

from crmflow.llm.frames import (
    join_materialized,
    private_name,
    to_sortable_string,
    working_tables,
)
from crmflow.operators.joins import lookup_join
from crmflow.operators.timeline import Timeline, next_value, greatest_before
from crmflow.operators.versions import latest_per_key
from crmflow.scratch import materialize
from crmflow.settings import hot_key_rows, get_shuffle_partitions

# In increasing order of precedence for entries with the same list, pattern and timestamp.
ACTIONS = ("block", "allow", "remove")

_URL = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"  # scheme and user
    r"(\[[^\]/]*\]|[^/:?#\s]*)[^/?#]*([^?#]*)"  # host, port and path
)
_IP_ADDRESS = r"^(\[.*|[0-9.]+)$"
_LIST_KEY = ("list_name", "pattern")
# A timeline is split if its row count exceeds both this value and the average rows per partition.
_MIN_ROWS_TO_SPLIT = 64


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log of list entries into validity intervals.

    Each entry has ``list_name``, ``pattern``, ``action``, ``listed_at`` and ``expires_at``. A
    pattern is a host, which also matches its subdomains, and an optional path, which also matches
    its subpaths. An entry is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    ``valid_to`` is the earlier of its expiry and the list's next entry for the pattern, or null if
    neither exists. A ``remove`` entry only closes the previous interval.

    A null ``listed_at`` means an unbounded start, and a null list name is treated as "". Entries
    with no host or an unknown action are ignored. Timestamp ties are broken by action (``remove``
    over ``allow`` over ``block``) and then by latest expiry, so duplicate rows count once.
    """
    host = _host_labels(col("pattern"))
    path = _path_segments(col("pattern"))
    changes = entries.filter(col("action").isin(*ACTIONS) & (size(host) > 0)).select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_pattern(host, path).alias("pattern"),
        size(host).alias("labels"),
        size(path).alias("segments"),
        "action",
        col("listed_at").cast("timestamp").alias("valid_from"),
        col("expires_at").cast("timestamp").alias("expires_at"),
    )
    ranked = changes.withColumns(
        {
            "moment": _time_sort_key("valid_from"),
            "strength": array_position(lit(list(ACTIONS)), col("action")),
            "endless": col("expires_at").isNull(),
        }
    )
    deduplicated = latest_per_key(
        ranked, [*_LIST_KEY, "moment"], ["strength", "endless", "expires_at"]
    )
    with_next_start = Timeline(ranked, _LIST_KEY, "moment").annotate(
        deduplicated, next_at=next_value("valid_from")
    )
    intervals = with_next_start.select(
        *changes.drop("expires_at").columns,
        least("next_at", "expires_at").alias("valid_to"),
    )
    return intervals.filter(
        "action != 'remove' AND coalesce(valid_from < valid_to, true)"
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add a ``blocked`` flag and the applied ``rule``, an interval from ``build_validity_intervals``.

    Among the matching entries active at fetch time, precedence goes to the longest host, then the
    longest path, then ``allow`` over ``block``, then the list name that sorts last. Matching
    ignores the scheme, user, port, query, fragment, host case and percent-encoding.

    Captures with no matching entry, or with no timestamp, URL or host, get a null rule and are not
    blocked. URLs may be of any length. Duplicate rows are preserved. Existing ``blocked`` and
    ``rule`` columns are overwritten, and all others pass through. Empty input produces empty output.
    """
    capture = struct(
        col(url_column).alias("url"), col(time_column).cast("timestamp").alias("at")
    )
    timestamped = captures.select(capture.alias("capture")).filter(
        "capture.at IS NOT NULL"
    )
    with working_tables(captures.sparkSession) as store:
        intervals = store(build_validity_intervals(entries))
        list_keys = store(intervals.select(*_LIST_KEY).distinct())
        max_depths = intervals.agg(F.max("labels"), F.max("segments")).first()
        patterns = _covering_patterns(
            col("capture.url"), max_depths[0] or 1, max_depths[1] or 0
        )
        probes = timestamped.withColumn("pattern", explode(patterns))
        active_rules = _as_of_join(
            store(join_materialized(probes, list_keys, ["pattern"], "inner")), intervals
        )
        ranked = active_rules.withColumn("allows", col("action") == "allow")
        precedence = ["labels", "segments", "allows", "list_name"]
        best_matches = latest_per_key(ranked, ["capture"], precedence)
        interval = struct(*_LIST_KEY, "action", "valid_from", "valid_to")
        rules = materialize(best_matches.select("capture", interval))
    join_key = private_name("capture")
    rule_column = private_name("rule")
    joined = lookup_join(
        captures.withColumn(join_key, capture),
        rules.toDF(join_key, rule_column),
        [join_key],
    )
    output_columns = {
        "blocked": col(rule_column)["action"].eqNullSafe("block"),
        "rule": col(rule_column),
    }
    return joined.withColumns(output_columns).drop(join_key, rule_column)


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe's ``capture`` to the interval active at fetch time for its list and pattern."""
    spark = probes.sparkSession
    # An interval sorts before captures at its start time; a hash breaks ties between captures.
    interval_starts = intervals.select(
        *_LIST_KEY,
        _time_sort_key("valid_from").alias("moment"),
        struct("valid_from", "valid_to", "action", "labels", "segments").alias(
            "interval"
        ),
    )
    sort_key = concat(
        _time_sort_key("capture.at"), to_sortable_string(xxhash64("capture"))
    )
    events = probes.withColumn("moment", sort_key).unionByName(
        interval_starts, allowMissingColumns=True
    )
    split_threshold = max(
        _MIN_ROWS_TO_SPLIT, events.count() // get_shuffle_partitions(spark)
    )
    timeline = Timeline(
        events, _LIST_KEY, "moment", min(split_threshold, hot_key_rows(spark))
    )
    return (
        timeline.annotate(events.distinct(), latest=greatest_before("interval"))
        .filter("capture IS NOT NULL AND latest IS NOT NULL")
        .filter("coalesce(capture.at < latest.valid_to, true)")
        .select("capture", *_LIST_KEY, "latest.*")
    )


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every combination of host suffix and path prefix, up to the given maximum depths."""

    def expand_patterns(parts: Column) -> Column:
        host, path = parts["host"], parts["path"]
        depths = sequence(lit(0), least(size(path), lit(max_segments)))

        def expand_host_suffix(num_labels: Column) -> Column:
            host_suffix = F.slice(host, -num_labels, num_labels)
            return transform(
                depths,
                lambda depth: _build_pattern(host_suffix, F.slice(path, 1, depth)),
            )

        label_counts = sequence(lit(1), least(size(host), lit(max_labels)))
        return when(
            size(host) > 0, flatten(transform(label_counts, expand_host_suffix))
        )

    # Bind the parts to a lambda argument so the URL is parsed once rather than once per pattern.
    parts = struct(_host_labels(url).alias("host"), _path_segments(url).alias("path"))
    return transform(array(parts), expand_patterns)[0]


def _host_labels(url: Column) -> Column:
    """Split the hostname into labels. An IP address has no subdomains and is a single label."""
    host = lower(regexp_extract(url, _URL, 1))
    labels = when(host.rlike(_IP_ADDRESS), array(host)).otherwise(split(host, r"\."))
    return array_remove(labels, "")


def _path_segments(url: Column) -> Column:
    path = replace(rtrim(regexp_extract(url, _URL, 2)), lit("+"), lit("%2B"))
    return array_remove(split(coalesce(try_url_decode(path), path), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _time_sort_key(time_column: str) -> Column:
    """Encode a timestamp as a string that sorts chronologically, with nulls first."""
    return when(
        col(time_column).isNotNull(), to_sortable_string(unix_micros(time_column))
    ).otherwise("")
